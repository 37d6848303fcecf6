"""Compaction of per-batch stream outputs.

The streaming jobs write one folder per micro-batch (``batch_id=N``), and the
current table folds all of them (a sum for held bookings, a minimum for
fares). Over months that is thousands of folders read on every query.
Compaction folds every batch up to the latest into one table written under
``<compacted>/upto=N`` and records it in a small log after the write has
succeeded; the current table is then the latest compaction folded with the
batches after it, which the reader finds by partition pruning on
``batch_id``. Both folds are associative, so the result equals folding every
batch. A compaction that stops part-way leaves no log entry and is simply
run again; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.sources.staging import read_staged

Fold = Callable[[DataFrame], DataFrame]


def _log_path(compacted_dir: str) -> str:
    return f"{compacted_dir.rstrip('/')}/log"


def latest_compaction(spark: SparkSession, compacted_dir: str) -> int | None:
    """The highest batch id folded into a finished compaction, or None."""
    log = read_staged(spark, _log_path(compacted_dir))
    if log is None:
        return None
    return log.agg(F.max("upto")).first()[0]


def current_table(spark: SparkSession, batches_dir: str, compacted_dir: str | None, fold: Fold) -> DataFrame:
    """The folded table: the latest compaction (if any) with the batches after it."""
    upto = latest_compaction(spark, compacted_dir) if compacted_dir else None
    batches = read_staged(spark, batches_dir)
    if upto is None:
        return fold(batches.drop("batch_id"))
    base = spark.read.parquet(f"{compacted_dir.rstrip('/')}/upto={upto}")
    if batches is None:
        return fold(base)
    rest = batches.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
    return fold(base.unionByName(rest))


def compact(spark: SparkSession, batches_dir: str, compacted_dir: str, fold: Fold) -> int | None:
    """Fold every batch so far into one table; returns the last batch id folded (None if no batch)."""
    batches = read_staged(spark, batches_dir)
    if batches is None:
        return latest_compaction(spark, compacted_dir)
    # Batch ids are partition values: one per micro-batch.
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None or last == latest_compaction(spark, compacted_dir):
        return last
    table = current_table(spark, batches_dir, compacted_dir, fold)
    table.write.mode("overwrite").parquet(f"{compacted_dir.rstrip('/')}/upto={last}")
    spark.createDataFrame([(int(last),)], "upto long").write.mode("append").parquet(_log_path(compacted_dir))
    return last
