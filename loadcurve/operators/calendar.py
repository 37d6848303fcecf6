"""Snapshot calendar and incremental-load ranges.

A model of departures in a period needs, for each departure ``d``, every
snapshot day of ``[d - hi - L, d - lo]`` (this year, with the lookback ``L``
for pickups) and of ``[d - 365 - hi - L, d - 365]`` (last year). For a
contiguous period the union over its departures is two date ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS


def snapshot_ranges(
    period_start: dt.date,
    period_end: dt.date,
    lo: int = DEFAULTS.dtd_lo,
    hi: int = DEFAULTS.dtd_hi,
    lookback: int = DEFAULTS.lookback_days,
    offset: int = DEFAULTS.hist_offset_days,
) -> list[tuple[dt.date, dt.date]]:
    """The two snapshot-day ranges needed by departures in the period (inclusive)."""
    day = dt.timedelta
    return [
        (period_start - day(hi + lookback), period_end - day(lo)),
        (period_start - day(offset + hi + lookback), period_end - day(offset)),
    ]


def departure_snapshot_dates(
    d: dt.date,
    lo: int = DEFAULTS.dtd_lo,
    hi: int = DEFAULTS.dtd_hi,
    lookback: int = DEFAULTS.lookback_days,
    offset: int = DEFAULTS.hist_offset_days,
) -> list[dt.date]:
    """Snapshot days needed by one departure, ascending (64 + 71 days by default)."""
    days = set()
    for a, b in snapshot_ranges(d, d, lo, hi, lookback, offset):
        x = a
        while x <= b:
            days.add(x)
            x += dt.timedelta(days=1)
    return sorted(days)


def required_snapshots(spark: SparkSession, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct snapshot days covered by the ranges, as a one-column DataFrame.

    The result has one row per calendar day, a bound set by the period, not
    by the data volume.
    """
    parts = None
    for a, b in ranges:
        if a > b:
            continue
        df = spark.range(1).select(F.explode(F.sequence(F.lit(a), F.lit(b))).alias("snapshot_dt"))
        parts = df if parts is None else parts.unionByName(df)
    if parts is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("snapshot_dt"))
    return parts.distinct()


def wanted_departures(snapshots: DataFrame, lo: int = DEFAULTS.dtd_lo, hi: int = DEFAULTS.dtd_hi,
                      lookback: int = DEFAULTS.lookback_days, week: int = 7) -> DataFrame:
    """Per snapshot ``s``, the departures to hold: ``[s + lo - 7, s + hi + L]``."""
    return snapshots.select(
        "snapshot_dt",
        F.date_add("snapshot_dt", lo - week).alias("want_from"),
        F.date_add("snapshot_dt", hi + lookback).alias("want_to"),
    )


def backfill_ranges(wanted: DataFrame, coverage: DataFrame) -> DataFrame:
    """Departure ranges still to load per needed snapshot, given what is held.

    A snapshot with no coverage gets its whole wanted range. Otherwise only
    the two ends are extended: ``[start, min - 1]`` when ``min > start`` and
    ``[max + 1, end]`` when ``max < end``; interior holes are not looked for
    and ranges are not clipped. Nothing missing gives no row.
    """
    cov = coverage.select("snapshot_dt", "min_dep_dt", "max_dep_dt")
    j = wanted.join(cov, "snapshot_dt", "left")
    none = F.col("min_dep_dt").isNull()
    ranges = F.array(
        F.when(none, F.struct(F.col("want_from").alias("from_dt"), F.col("want_to").alias("to_dt"))),
        F.when(
            ~none & (F.col("min_dep_dt") > F.col("want_from")),
            F.struct(F.col("want_from").alias("from_dt"), F.date_sub("min_dep_dt", 1).alias("to_dt")),
        ),
        F.when(
            ~none & (F.col("max_dep_dt") < F.col("want_to")),
            F.struct(F.date_add("max_dep_dt", 1).alias("from_dt"), F.col("want_to").alias("to_dt")),
        ),
    )
    out = j.select("snapshot_dt", F.explode(F.filter(ranges, lambda r: r.isNotNull())).alias("r"))
    return out.select("snapshot_dt", F.col("r.from_dt").alias("from_dt"), F.col("r.to_dt").alias("to_dt"))
