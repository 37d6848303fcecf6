"""Near-duplicate documents: banded MinHash candidates, checked by sequential Bayesian verification.

1. Every text becomes the set of its distinct five-word shingles (hashed), and
   a MinHash signature of that set. Documents with equal sets fall together in
   one aggregation, so a thousand copies cost one row from here on.
2. Signatures are cut into bands; sets that agree on a whole band share a
   bucket. Buckets with the same members count once, however many bands they
   agree on.
3. Inside a bucket the signatures are compared a batch of values at a time. A
   pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold falls below the chosen miss probability. Pairs left at
   the end are compared on their full sets.
4. Verified links are joined up to components.

A bucket is compared inside a task and only a spanning forest of its verified
links leaves it, so no group is ever expanded into all its pairs. A bucket that
is too large for one task is dealt out in blocks: first each block on its own,
then, only where the bucket's members do not yet belong to one component, every
two blocks together. No bucket is capped or skipped.
"""

from __future__ import annotations

import hashlib
import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.llm.components import components
from loadcurve.llm.text import shingle_set, with_text_columns
from loadcurve.sources.staging import stored

SHINGLE_WORDS = 5
# Values of a signature, and the largest chance with which its bands may miss a pair at the threshold.
VALUES = 144
BAND_MISS = 2e-5
# Values compared before each look at the posterior.
BATCH = 24
# Shingles (8 bytes each) of a bucket that one task holds at most.
BLOCK_SHINGLES = 1_000_000

_SEEDS = np.random.default_rng(20).integers(0, 1 << 32, (2, VALUES), dtype=np.uint32)
_XOR, _MULTIPLY = _SEEDS[0][:, None], _SEEDS[1][:, None] | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values (uint32) of a non-empty set of 64-bit shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        h = (short[None, at : at + 4096] ^ _XOR) * _MULTIPLY
        np.minimum(least, (h ^ (h >> np.uint32(15))).min(axis=1), out=least)
    return least


def band_rows(percent: int) -> int:
    """The most values in a band with which the bands find a pair at the threshold: 6 for 85, 5 for 80."""
    missed = {rows: (1 - (percent / 100) ** rows) ** (VALUES // rows) for rows in range(1, VALUES + 1)}
    return max((rows for rows, chance in missed.items() if chance <= BAND_MISS), default=1)


@cache
def fewest_matches(n: int, threshold: float, miss: float) -> int:
    """The fewest matches among ``n`` compared values at which a pair stays a candidate.

    With a uniform prior the similarity's posterior after m matches is
    Beta(m + 1, n - m + 1), whose mass above the threshold is that of a
    Binomial(n + 1, threshold) at or below m.
    """
    mass = 0.0
    for m in range(n + 1):
        mass += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if mass >= miss:
            return m
    return n


def _verified(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def spanning_links(
    ids: np.ndarray, groups: np.ndarray, blocks: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], percent: int, miss: float
) -> list[tuple[int, int]]:
    """Links that join the members of one bucket as all its verified pairs would.

    ``groups`` holds what is already known to be joined, ``blocks`` the part of
    the bucket a member belongs to: with two parts only pairs across them are
    compared.
    """
    _, group = np.unique(groups, return_inverse=True)
    across = len(np.unique(blocks)) > 1
    least = [(n, fewest_matches(n, percent / 100, miss)) for n in range(BATCH, signatures.shape[1] + 1, BATCH)]
    links = []
    for i in range(len(ids) - 1):
        rest = i + 1 + np.flatnonzero((group[i + 1 :] != group[i]) & ((blocks[i + 1 :] != blocks[i]) | (not across)))
        matches = np.zeros(len(rest), np.int64)
        for n, fewest in least:
            if not len(rest):
                break
            matches += (signatures[rest, n - BATCH : n] == signatures[i, n - BATCH : n]).sum(axis=1)
            rest, matches = rest[matches >= fewest], matches[matches >= fewest]
        for j in rest[np.argsort(-matches, kind="stable")]:
            if group[j] != group[i] and _verified(sets[i], sets[j], percent):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def shingle_table(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` and, per text, ``n_shingles``, ``digest`` (of the set) and ``signature``; both null without words."""
    def make(texts: list[bytes]) -> dict[str, list]:
        sets = [shingle_set(t, SHINGLE_WORDS) for t in texts]
        return {
            "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "signature": [signature(s).tobytes() if len(s) else None for s in sets],
        }

    added = T.StructType().add("n_shingles", "long").add("digest", "binary").add("signature", "binary")
    return with_text_columns(docs, [text_col], added, make, keep)


def _buckets(sets: DataFrame, percent: int) -> DataFrame:
    """``bucket``, ``node``, ``n_shingles``: members of every distinct bucket of two or more sets."""
    rows_each = band_rows(percent)
    width = 4 * rows_each
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(VALUES // rows_each)])
    rows = stored(sets.select("node", "n_shingles", F.explode(bands).alias("bucket")), "bands")
    member = F.xxhash64("node")
    sizes = rows.groupBy("bucket").agg(
        F.count("node").alias("n"), F.min("node").alias("first"), F.max("node").alias("last"), F.bit_xor(member).alias("x"), F.sum("n_shingles").alias("weight")
    )
    same = sizes.where("n > 1").groupBy("n", "first", "last", "x", "weight").agg(F.min("bucket").alias("bucket"))
    return rows.join(same.select("bucket", "weight"), "bucket")


def _linked(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """Verified links (``a``, ``b``) inside each ``bucket``, ``part`` of ``members``."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node")
        signatures = np.frombuffer(b"".join(part["signature"]), np.uint32).reshape(len(part), -1)
        sets = [np.frombuffer(x, np.uint64) for x in part["shingles"]]
        links = spanning_links(part["node"].to_numpy(), part["component"].to_numpy(), part["block"].to_numpy(), signatures, sets, percent, miss)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.groupBy("bucket", "part").applyInPandas(compare, "a long, b long")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component that ``links`` give each node, in buckets that hold several."""
    found = components(links).withColumnRenamed("component", "found")
    named = members.join(found, "node", "left").withColumn("component", F.coalesce("found", "node")).drop("found")
    open_ones = named.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return named.join(open_ones.select("bucket"), "bucket")


def near_duplicates(
    docs: DataFrame,
    percent: int = 85,
    miss: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of distinct five-word shingles
    have ``100 * intersection >= percent * union``; ``component_id`` is the
    least id reachable over links and ``kept`` marks the document that has it.
    A text of fewer than five words has one shingle, all its words. Texts
    without words, and nulls, have no shingles and are linked with nothing.
    Rows that repeat an id count as one document. Rows with a null id keep
    a null component and are kept, but link nothing. ``miss`` is the posterior
    probability at which a candidate is given up before the exact comparison.
    """
    table = stored(shingle_table(docs, text_col, [id_col]).withColumnRenamed(id_col, "id"), "shingles")
    with_id = table.where("n_shingles > 0 AND id IS NOT NULL")
    # Written first, so that the rows of one very frequent set can be spread over tasks in the joins.
    nodes = stored(with_id.groupBy("digest").agg(F.min("id").alias("node")), "nodes")
    repeated = with_id.select("id", "digest").join(nodes, "digest").where("id != node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    sets = with_id.join(nodes.select("digest", F.col("node").alias("id")), ["digest", "id"], "left_semi")
    sets = stored(sets.dropDuplicates(["digest"]).select(F.col("id").alias("node"), "n_shingles", "signature"), "sets")

    members = _buckets(sets, percent)
    # A bucket is cut by weight into as many blocks as tasks can hold.
    count = F.ceil(F.col("weight") / F.lit(block_shingles)).cast("int")
    members = members.withColumn("blocks", count).withColumn("block", F.pmod(F.xxhash64(F.lit(7), "node"), count).cast("int"))
    members = stored(members.select("bucket", "node", "blocks", "block"), "buckets")

    wanted = stored(members.select("node").distinct(), "candidates")
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).join(wanted, "node", "left_semi")
    full = with_text_columns(
        texts, ["text"], T.StructType().add("shingles", "binary"), lambda t: {"shingles": [shingle_set(x, SHINGLE_WORDS).tobytes() for x in t]}, ["node"]
    )
    full = stored(full.join(sets.select("node", "signature"), "node"), "candidate_sets")

    alone = members.withColumn("part", F.col("block")).withColumn("component", F.col("node"))
    links = stored(_linked(alone.join(full, "node"), percent, miss), "links")
    split = members.where("blocks > 1")
    if not split.isEmpty():
        # Every two blocks of a bucket: block i goes to the parts {i, j} for all j.
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        both = _labelled(split, links).select("*", other).where("other != block")
        part = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
        links = links.unionByName(stored(_linked(both.withColumn("part", part).join(full, "node"), percent, miss), "links"))

    found = components(links.unionByName(repeated))
    out = table.select("id", "n_shingles").join(found, table["id"] == found["node"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
