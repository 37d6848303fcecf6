"""The k best-scoring vectors for each query, exactly, from sorted lists.

The score is the inner product, a sum with one term for each component. So each component has a
list of all candidates sorted by its value, read from the top where the query's own component is
positive and from the bottom where it is negative. The lists are read in stretches, the ones with
the largest terms first. What is read gives every candidate a lower and an upper bound: an unread
term is at most as large as the largest one still ahead. Reading stops when few
candidates can still reach the k-th best score, and only their scores are worked out.

Queries and candidates are dealt into blocks of bounded size; each block of queries meets
each block of candidates in one task, whose lists are built once for all its queries, and the
best scores found in one part of the block raise the bar for the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.sources.staging import stored

# Vectors of a block: what a task holds of each side.
BLOCK = 16_384
# Candidates whose lists are read together, stretches that a list is cut into, and looks at the bounds.
LIST_ROWS = 2048
STRETCHES = 16
LOOKS = 16
# Candidates left at which their scores are worked out instead of reading on.
FEW = 64


class SortedLists:
    """The sorted lists of some candidates (integers as float64, one row each)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size, width = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable").T
        cut = -(-size // STRETCHES)
        # Lists of unequal stretches are filled up with a candidate that doesn't exist.
        short = cut * STRETCHES - size
        sorted_values = np.take_along_axis(vectors.T, order, 1)
        self.members = np.pad(order, ((0, 0), (0, short)), constant_values=size).reshape(width, STRETCHES, cut)
        self.values = np.pad(sorted_values, ((0, 0), (0, short)), mode="edge").reshape(width, STRETCHES, cut)

    def best(self, query: np.ndarray, own: int, k: int, bar: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of candidates among which are all that are in the best ``k`` and score at least ``bar``."""
        size, width = self.vectors.shape
        # The largest and the least term in each stretch of each list.
        ends = query[:, None, None] * self.values[:, :, [0, -1]]
        largest = ends.max(axis=2).ravel()
        least = ends.min(initial=0.0)
        first = np.argsort(-largest, kind="stable")
        read, seen = np.zeros(size + 1), np.zeros(size + 1, np.int64)
        left = np.flatnonzero(self.ids != own)
        looks = np.linspace(0, len(first), LOOKS + 1).astype(int)
        for at, end in zip(looks, looks[1:], strict=False):
            if len(left) <= max(FEW, k):
                break
            lists, stretch = np.divmod(first[at:end], STRETCHES)
            members = self.members[lists, stretch].ravel()
            read += np.bincount(members, (query[lists, None] * self.values[lists, stretch]).ravel(), size + 1)
            seen += np.bincount(members, minlength=size + 1)
            ahead = largest[first[end]] if end < len(first) else 0.0
            unseen = width - seen[left]
            lower = np.partition(read[left] + unseen * least, len(left) - k)[len(left) - k]
            bar = max(bar, lower)
            left = left[read[left] + unseen * ahead >= bar]
        return self.ids[left], self.vectors[left] @ query


def _best_in_block(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, scores, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if queries.num_rows and candidates.num_rows:
            (asked, wanted), (offered, vectors) = _matrix(queries), _matrix(candidates)
            lists = [SortedLists(offered[a : a + LIST_ROWS], vectors[a : a + LIST_ROWS]) for a in range(0, len(offered), LIST_ROWS)]
            for own, query in zip(asked.tolist(), wanted, strict=True):
                best_ids, best = np.zeros(0, np.int64), np.zeros(0)
                for part in lists:
                    bar = best[-1] if len(best) == k else -np.inf
                    new_ids, new = part.best(query, own, k, bar)
                    best_ids, best = np.concatenate((best_ids, new_ids)), np.concatenate((best, new))
                    order = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[order], best[order]
                owners.append(np.full(len(best), own))
                ids.append(best_ids)
                scores.append(best.astype(np.int64))
        columns = [np.concatenate(owners), np.concatenate(ids), np.concatenate(scores)]
        return pa.table(dict(zip(("query", "id", "score"), columns, strict=True)))

    return search


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.column("id").to_numpy()
    values = pa.concat_arrays([c.flatten() for c in rows.column("vector").chunks]).to_numpy(zero_copy_only=False)
    return ids, values.astype(np.float64).reshape(len(ids), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col``, ``score``: the ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has long ids and arrays of long; ``is_query``, a condition on the id, names the queries. Equal scores
    rank by the smaller id. A query with fewer than ``k`` others gets all of them. Rows without an id,
    and vectors that are null or hold a null, take no part; vectors of different lengths are not
    compared. Rows that repeat an id count as one, the largest in order. Scores are exact while sums of products stay below 2**53.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    whole = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(F.forall(vector_col, F.isnotnull), F.lit(False)))
    rows = stored(whole.groupBy(F.col(id_col).alias("id")).agg(F.max(vector_col).alias("vector")).withColumn("size", F.size("vector")), "vectors")
    asked = rows.where(is_query) if id_col == "id" else rows.withColumn(id_col, F.col("id")).where(is_query).drop(id_col)
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(-(-rows.count() // block), tasks)
    query_blocks = max(-(-asked.count() // block), 1)

    def dealt(side: DataFrame, own: int, own_name: str, other: int, other_name: str) -> DataFrame:
        """Each vector in one block of its own side, and once for every block of the other."""
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).alias(own_name)
        return side.select("id", "vector", "size", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(other_name))

    cell = ["size", "query_block", "block"]
    queries = dealt(asked, query_blocks, "query_block", n_blocks, "block").groupBy(*cell)
    candidates = dealt(rows, n_blocks, "block", query_blocks, "query_block").groupBy(*cell)
    found = queries.cogroup(candidates).applyInArrow(_best_in_block(k), "query long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
