"""Uniform shuffle of rows into shards whose sizes are exact.

Rows first fall into blocks by a hash. How many rows each block sends to each
shard is drawn beforehand: a communication matrix with the law that a uniform
permutation of all rows would give it (multivariate hypergeometric), whose
columns add up to the shard sizes. Each block permutes its rows and deals them out by its row
of the matrix; after the exchange each shard permutes what it got. Every
permutation sorts by a seeded hash of the row's content, so a task that runs again
gives the same rows the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.sources.staging import stored

# Blocks whose part of the matrix one task draws at a time.
GROUP = 1_000


def drawn(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows drawn without replacement are among the ``good`` ones, for totals of any size.

    Inverts the distribution over a window around its mean; less than 1e-30 lies outside.
    """
    low, high = max(0, taken - bad), min(taken, good)
    if low == high:
        return low
    share = good / (good + bad)
    mean, spread = taken * share, (taken * share * (1 - share)) ** 0.5
    low, high = max(low, int(mean - 12 * spread - 40)), min(high, int(mean + 12 * spread + 40))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (bad - taken + k + 1))
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def drawn_together(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """``drawn`` for many independent draws."""
    out = np.zeros(len(good), np.int64)
    # The library's own draws hold for totals below a billion.
    small = good + bad < 10**9
    out[small] = rng.hypergeometric(good[small], bad[small], taken[small])
    for i in np.flatnonzero(~small):
        out[i] = drawn(rng, int(good[i]), int(bad[i]), int(taken[i]))
    return out


def communication_matrix(blocks: list[int], shards: list[int], seed: int | list[int]) -> np.ndarray:
    """Rows that each block (of the given sizes) sends to each shard; rows and columns add up to the sizes.

    The blocks are halved again and again: how many rows the left half of some blocks sends to each shard is
    one draw from what all of them send, and what then happens in the two halves is independent.
    """
    rng = np.random.default_rng(seed)
    before = np.concatenate(([0], np.cumsum(np.array(blocks, np.int64))))
    firsts, ends = np.array([0]), np.array([len(blocks)])
    room = np.array([shards], np.int64)
    while len(firsts) < len(blocks):
        middle = (firsts + ends + 1) // 2
        left, rest = before[middle] - before[firsts], room.sum(axis=1)
        sent = np.zeros_like(room)
        for j in range(len(shards)):
            rest = rest - room[:, j]
            sent[:, j] = drawn_together(rng, room[:, j], rest, left)
            left = left - sent[:, j]
        # Left and right halves side by side, without the empty right half of a single block.
        room = np.stack([sent, room - sent], axis=1).reshape(-1, len(shards))
        firsts, ends = np.stack([firsts, middle], axis=1).ravel(), np.stack([middle, ends], axis=1).ravel()
        used = firsts < ends
        room, firsts, ends = room[used], firsts[used], ends[used]
    return room if blocks else np.zeros((0, len(shards)), np.int64)


def shard_ends(spark: SparkSession, sizes: dict[int, int], wanted: list[int], seed: int) -> DataFrame:
    """``_block`` and ``_ends``: up to which place in a block its rows go to each shard.

    The matrix is drawn for groups of blocks first; the rows of a group are then drawn in a task.
    """
    order = sorted(sizes)
    groups = [order[i : i + GROUP] for i in range(0, len(order), GROUP)]
    rooms = communication_matrix([sum(sizes[b] for b in g) for g in groups], wanted, seed)
    given = [(i, g, [sizes[b] for b in g], room.tolist()) for i, (g, room) in enumerate(zip(groups, rooms, strict=True))]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, members, counts, room in batch.itertuples(index=False):
                matrix = communication_matrix(list(counts), list(room), [seed, 1 + i])
                yield pd.DataFrame({"_block": members, "_ends": list(matrix.cumsum(axis=1))})

    rows = spark.createDataFrame(given, "part long, members array<long>, counts array<long>, room array<long>")
    # Written, so that both uses read the same and Spark knows the size when it picks the join.
    return stored(rows.mapInPandas(draw, "_block long, _ends array<long>"), "shard_ends")


def shuffled_into_shards(df: DataFrame, shards: int, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    Shard sizes differ by one row at most, and every arrangement of the rows is equally
    likely over seeds. Nulls, repeated rows and any column types but maps are fine: rows equal
    in all columns are interchangeable. Columns of ``df`` named like the new ones give way to them. No rows give no rows. ``blocks`` (default: the
    session's shuffle partitions) sets how many tasks share each exchange. The driver
    holds one number for each block, and one for each shard and ``GROUP`` blocks.
    """
    spark = df.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A shard is permuted in pieces, by the leading part of the second hash, so that no task holds a shard.
    pieces = -(-blocks // shards)
    names = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    # Plain names for the time being, so that none can clash with those used here.
    df = df.select(*[df[c].alias(f"c{i}") for i, c in enumerate(names)])
    rows = df.withColumn("_row", F.xxhash64(F.lit(seed), *df.columns))
    block = F.pmod(F.xxhash64("_row", F.lit(1)), F.lit(blocks))
    last = F.xxhash64("_row", F.lit(3))
    piece = F.floor((last / F.lit(2.0**64) + 0.5) * pieces)

    sizes = dict(rows.select(block.alias("block")).groupBy("block").count().collect())
    total = sum(sizes.values())
    wanted = [total // shards + (j < total % shards) for j in range(shards)]
    ends = shard_ends(spark, sizes, wanted, seed)

    def dealt(part: DataFrame) -> DataFrame:
        in_block = Window.partitionBy("_block").orderBy(F.xxhash64("_row", F.lit(2)), "_row")
        placed = part.withColumn("_block", block).withColumn("_place", F.row_number().over(in_block)).join(ends, "_block")
        return placed.withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))

    # Where each piece of a shard begins follows from the rows' hashes alone.
    held = dealt(rows.select("_row")).groupBy("shard", piece.alias("_piece")).count()
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    begin = held.select("shard", "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    in_piece = Window.partitionBy("shard", "_piece").orderBy(last, "_row")
    out = dealt(rows).withColumn("_piece", piece).withColumn("_place", F.row_number().over(in_piece))
    out = out.join(begin, ["shard", "_piece"])
    return out.select(*df.columns, "shard", (F.col("_begin") + F.col("_place") - 1).alias("slot")).toDF(*names, "shard", "slot")
