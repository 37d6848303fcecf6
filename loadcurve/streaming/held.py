"""Held bookings maintained from a stream of booking snapshot rows.

Rows land as Parquet files in load order. The job keeps only own rows with a
cabin and folds each micro-batch into per-group deltas written under the batch
id. Rows repeated whole are found by the rows of earlier batches, which are kept:
a row counts once however late its file arrives, and no row is ever too late. A replayed batch overwrites its own deltas and rows
and looks only at earlier batches, so a restart from the checkpoint counts no
row twice. The current held table is the sum of the deltas per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadcurve.functions.columns import MONEY
from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators.bookings import HELD_KEY, held_sums, own_booking_rows
from loadcurve.sources.staging import read_staged
from loadcurve.streaming.compaction import compact, current_table

DELTA_COLUMNS = ("bus_psjs", "leis_psjs", "psjs", "net_rev_otx")


def score_batch(batch: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """Booking rows of one micro-batch with their business flag; a missing or null score is leisure."""
    joined = batch.join(scores, "bkg_order_id", "left")
    return joined.withColumn("is_bus", F.coalesce(F.col("bus_leis_score") > F.lit(threshold), F.lit(False)))


def unseen_rows(batch: DataFrame, batch_id: int, seen_dir: str, loaded: str | None = None) -> DataFrame:
    """The distinct rows of the batch that no earlier batch has; nulls equal each other.

    The batch is first kept as it came. Copies of a row have the same load time, so with the column ``loaded`` only
    the kept rows from the batch's span of load times are read: few of other batches while files land in load order.
    """
    spark, columns = batch.sparkSession, batch.columns
    time = F.unix_micros(F.col(loaded).cast("timestamp")) if loaded else F.lit(None).cast("long")
    span = Observation()
    ends = [end(c).alias(f"{name}_{c}") for c in ("_loaded", "snapshot_dt") for name, end in (("first", F.min), ("last", F.max))]
    # A whole number, because Parquet readers skip row groups by it and not by every kind of timestamp.
    kept = batch.withColumn("_loaded", time).observe(span, *ends)
    kept.write.mode("overwrite").parquet(f"{seen_dir}/_rows/batch_id={batch_id}")
    found = span.get

    def in_span(column: str) -> Column:
        value = F.col(column)
        return value.isNull() | value.between(found[f"first_{column}"], found[f"last_{column}"])

    rows = read_staged(spark, f"{seen_dir}/_rows").where(in_span("_loaded")).select(*columns, "batch_id")
    # Streams from before kept their rows in a folder for each snapshot day.
    folder = spark._jvm.org.apache.hadoop.fs.Path(seen_dir)
    folders = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    if any(status.getPath().getName().startswith("batch_id=") for status in folders):
        former = read_staged(spark, seen_dir).where((F.col("batch_id") < batch_id) & in_span("snapshot_dt"))
        rows = rows.unionByName(former.select(*columns, "batch_id"))
    firsts = rows.where(F.col("batch_id") <= batch_id).groupBy(*columns).agg(F.min("batch_id").alias("_first"))
    return firsts.where(F.col("_first") == batch_id).select(*columns)


def start_held_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    scores: DataFrame,
    checkpoint_dir: str,
    deltas_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    carrier: str = DEFAULTS.carrier,
    threshold: float = DEFAULTS.business_threshold,
) -> StreamingQuery:
    """Start the streaming roll-up; returns the running query."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    rows = own_booking_rows(stream, carrier)
    sc = scores.select("bkg_order_id", "bus_leis_score")

    def write_deltas(batch: DataFrame, batch_id: int) -> None:
        scored = score_batch(unseen_rows(batch, batch_id, f"{deltas_dir}_keys", "load_ts"), sc, threshold)
        deltas = held_sums(scored).select(*HELD_KEY, *DELTA_COLUMNS)
        deltas.write.mode("overwrite").parquet(f"{deltas_dir}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write_deltas).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sum_deltas(deltas: DataFrame) -> DataFrame:
    """Deltas (or compacted sums) summed per snapshot, flight date, leg and cabin."""
    return deltas.groupBy(*HELD_KEY).agg(
        F.sum("bus_psjs").alias("bus_psjs"),
        F.sum("leis_psjs").alias("leis_psjs"),
        F.sum("psjs").alias("psjs"),
        F.sum("net_rev_otx").cast(MONEY).alias("net_rev_otx"),
    )


def held_from_deltas(spark: SparkSession, deltas_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """The held table: the latest compaction (if any) plus the deltas after it, summed per group."""
    return current_table(spark, deltas_dir, compacted_dir, sum_deltas)


def compact_held(spark: SparkSession, deltas_dir: str, compacted_dir: str) -> int | None:
    """Fold every delta so far into one table under ``compacted_dir``; returns the last batch folded."""
    return compact(spark, deltas_dir, compacted_dir, sum_deltas)
