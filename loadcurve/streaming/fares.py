"""Lowest own and competitor fares kept up to date from a stream of fare scrapes.

A minimum ignores repeated rows and is order-free, so each micro-batch is
folded on its own into per-key minima written under its batch id (a replay
overwrites them) and the current table is the minimum over the batches. No
streaming state is kept, so the job's memory does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadcurve.functions.columns import MONEY
from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators.market import hub_route_fares
from loadcurve.streaming.compaction import compact, current_table

FARE_KEY = ("upl_stn_cd", "dsg_stn_cd", "dep_dt", "observation_dt")


def batch_minima(fares: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Lowest own and competitor price per route, departure and observation day."""
    own = F.col("aln_cd") == carrier
    comp = F.col("aln_cd") != carrier
    return fares.groupBy(
        F.col("dep_stn_cd").alias("upl_stn_cd"), F.col("arr_stn_cd").alias("dsg_stn_cd"), "dep_dt", "observation_dt"
    ).agg(
        F.min(F.when(own, F.col("price_vlu"))).cast(MONEY).alias("min_own_price"),
        F.min(F.when(comp, F.col("price_vlu"))).cast(MONEY).alias("min_comp_price"),
    )


def start_fare_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    pairs: DataFrame,
    checkpoint_dir: str,
    minima_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming fare roll-up (hub short-haul routes, fare window); returns the query."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    routed = hub_route_fares(stream, pairs)

    def write_minima(batch: DataFrame, batch_id: int) -> None:
        batch_minima(batch).write.mode("overwrite").parquet(f"{minima_dir}/batch_id={batch_id}")

    writer = routed.writeStream.foreachBatch(write_minima).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def min_of_minima(minima: DataFrame) -> DataFrame:
    """Per-batch (or compacted) minima folded to the minimum per key."""
    return minima.groupBy(*FARE_KEY).agg(
        F.min("min_own_price").cast(MONEY).alias("min_own_price"),
        F.min("min_comp_price").cast(MONEY).alias("min_comp_price"),
    )


def fares_from_minima(spark: SparkSession, minima_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """The current table: the latest compaction (if any) and the minima after it, folded per key."""
    return current_table(spark, minima_dir, compacted_dir, min_of_minima)


def compact_fares(spark: SparkSession, minima_dir: str, compacted_dir: str) -> int | None:
    """Fold every batch's minima so far into one table under ``compacted_dir``; returns the last batch folded."""
    return compact(spark, minima_dir, compacted_dir, min_of_minima)
