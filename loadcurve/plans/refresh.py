"""Keep a stored snapshot panel current as booking snapshot days are loaded.

The panel is stored as Parquet partitioned by snapshot day. Beside it, a
one-row state table holds the load watermark: the latest booking ``load_ts``
the stored panel has seen. A refresh reads only booking rows loaded at or after the
watermark, since more rows may have come with that same time. The booking file is in
arrival order, so the filter on ``load_ts`` skips whole row groups by their
statistics. It takes the snapshot days those rows
belong to, and rebuilds just the panel days whose measures read one of them:
the day itself, a week and four weeks later, and the same days a year on.
Those partitions are overwritten in place; every other partition stays as it
is. New snapshot days and late rows that restate an old day are both handled,
so the refreshed panel equals a full rebuild from the same tables.

The watermark moves only after the partitions are written, so a refresh that
stops part-way is simply run again: it recomputes the same days and writes
the same rows.

Changes in the other tables (a retimed flight, a new aircraft, coupons that came later) are
found by comparing the stored panel with a new one made without the bookings, the
largest table by far: a digest per snapshot day of all columns but the booking measures tells
which days differ, and those are rebuilt too. A changed booking score is not
noticed; it calls for ``store_panel``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators import panel as pn
from loadcurve.plans.panel import build_snapshot_panel
from loadcurve.sources.staging import read_staged
from loadcurve.sources.tables import Tables


def state_path(panel_path: str) -> str:
    """Folder of the panel's state table, beside the panel."""
    return panel_path.rstrip("/") + "_state"


def _write_state(spark: SparkSession, panel_path: str, watermark: str | None) -> None:
    state = spark.createDataFrame([(watermark,)], "load_watermark string")
    state.coalesce(1).write.mode("overwrite").parquet(state_path(panel_path))


def read_watermark(spark: SparkSession, panel_path: str) -> str | None:
    """The stored load watermark as text, or None when no panel was stored."""
    state = read_staged(spark, state_path(panel_path))
    if state is None:
        return None
    row = state.first()
    return None if row is None else row[0]


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The stored panel with its columns in panel order."""
    stored = spark.read.parquet(panel_path)
    return stored.select(
        *[F.col(c).cast("date").alias(c) if c == "snapshot_dt" else F.col(c) for c in pn.PANEL_COLUMNS]
    )


def _write_partitions(panel: DataFrame, panel_path: str, dynamic: bool) -> None:
    # Few files for each snapshot day; a large day is spread over several tasks.
    out = panel.hint("rebalance", "snapshot_dt").write.mode("overwrite").partitionBy("snapshot_dt")
    if dynamic:
        out = out.option("partitionOverwriteMode", "dynamic")
    out.parquet(panel_path)


def store_panel(t: Tables, panel_path: str, offset: int = DEFAULTS.hist_offset_days) -> DataFrame:
    """Build the whole panel, store it by snapshot day with its load watermark, and return it."""
    spark = t.spark
    watermark = t.booking_legs.agg(F.max("load_ts").cast("string")).first()[0]
    _write_partitions(build_snapshot_panel(t, offset=offset), panel_path, dynamic=False)
    _write_state(spark, panel_path, watermark)
    return read_panel(spark, panel_path)


def day_digests(panel: DataFrame) -> DataFrame:
    """``snapshot_dt``, ``n`` and ``digest`` of a panel's rows, over all columns but the booking measures."""
    columns = [c for c in pn.PANEL_COLUMNS if c not in pn.MEASURES]
    # The hash passes over nulls, so it also takes which columns are null.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    return panel.groupBy("snapshot_dt").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest"))


def changed_days(t: Tables, panel_path: str, offset: int = DEFAULTS.hist_offset_days) -> dict[dt.date, bool]:
    """Snapshot days whose schedule, capacity or flown values differ from the stored panel, and whether they still have rows."""
    unbooked = build_snapshot_panel(t.replaced(booking_legs=t.booking_legs.where(F.lit(False))), offset=offset)
    now, before = day_digests(unbooked).alias("now"), day_digests(read_panel(t.spark, panel_path)).alias("before")
    same = F.col("now.n").eqNullSafe(F.col("before.n")) & F.col("now.digest").eqNullSafe(F.col("before.digest"))
    both = now.join(before, F.col("now.snapshot_dt") == F.col("before.snapshot_dt"), "full").where(~same)
    day = F.coalesce("now.snapshot_dt", "before.snapshot_dt")
    return {r[0]: r[1] for r in both.select(day, F.col("now.n").isNotNull()).collect()}


def refresh_panel(t: Tables, panel_path: str, offset: int = DEFAULTS.hist_offset_days) -> DataFrame:
    """Bring the stored panel up to date with all tables.

    Only the touched snapshot days reach the driver (one row per calendar
    day, with the latest load time among its new rows); the rows themselves
    stay on the executors. Without a stored panel, or when a stored day has lost its last row, this is ``store_panel``.
    """
    spark = t.spark
    watermark = read_watermark(spark, panel_path)
    if watermark is None:
        return store_panel(t, panel_path)
    load_type = t.booking_legs.schema["load_ts"].dataType
    fresh = t.booking_legs.where(F.col("load_ts") >= F.lit(watermark).cast(load_type))
    touched = fresh.groupBy("snapshot_dt").agg(F.max("load_ts").cast("string").alias("last_load")).collect()
    changed = changed_days(t, panel_path, offset)
    if not all(changed.values()):
        return store_panel(t, panel_path, offset)
    days = pn.reading_days({r["snapshot_dt"] for r in touched}, offset=offset) | set(changed)
    if not days:
        return read_panel(spark, panel_path)
    _write_partitions(build_snapshot_panel(t, snapshot_days=days, offset=offset), panel_path, dynamic=True)
    _write_state(spark, panel_path, max([watermark, *(r["last_load"] for r in touched)]))
    return read_panel(spark, panel_path)
