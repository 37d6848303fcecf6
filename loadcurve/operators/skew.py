"""Turning copy counts back into rows without building a hot group in one task.

Copies are first counted by an aggregation (combined on the map side, so a row
repeated a billion times costs one partial count per task), then expanded in
chunks that are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_copies(counted: DataFrame, count_col: str, copy_col: str = "copy_no", chunk: int = 100_000) -> DataFrame:
    """One row per copy, numbered 1..n, from rows carrying a copy count ``n``.

    Rows with at most ``chunk`` copies are expanded where they are. A row with
    more is cut into chunks of ``chunk`` copies, which are shuffled by (row
    hash, chunk) so that many tasks write it. ``counted`` is read twice (once
    per branch), so pass a stored table.
    """
    n = F.col(count_col)
    one = F.lit(1).cast("long")
    few = counted.where(n <= F.lit(chunk)).withColumn(copy_col, F.explode(F.sequence(one, n.cast("long"))))
    many = counted.where(n > F.lit(chunk))
    chunks = many.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1)))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in counted.columns], F.col("_c")))
    lo = F.col("_c") * F.lit(chunk) + 1
    hi = F.least(n.cast("long"), (F.col("_c") + 1) * F.lit(chunk))
    many_rows = spread.withColumn(copy_col, F.explode(F.sequence(lo, hi))).drop("_c")
    return few.unionByName(many_rows).drop(count_col)


# Rows of a partition that is aggregated in memory.
GATHERED_ROWS = 500_000


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition, in as many partitions as the number of rows asks for.

    Several aggregations and joins by these keys (or more) then share one shuffle, and a task's memory doesn't grow with the
    table. Use it where nearly every row is a group of its own, so that combining before the shuffle would only fill memory.
    """
    session = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(session, 1 + df.count() // GATHERED_ROWS), *keys)
