"""One job that fills all staging tables for a period of departures."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators import calendar as cal
from loadcurve.operators import flown as fl
from loadcurve.operators.flown import FLOWN_KEY
from loadcurve.operators.schedule import CAPACITY_KEY
from loadcurve.plans.bookings import load_held_snapshots
from loadcurve.plans.schedule import SCHEDULE_KEY, staged_capacity, staged_schedule
from loadcurve.sources.staging import loaded_rows, replace_days
from loadcurve.sources.tables import Tables, fresh_dir

# Day column of each staging table and the column whose total is reported.
STAGED = {
    "held": ("snapshot_dt", "psjs"),
    "schedule": ("snapshot_dt", None),
    "capacity": ("local_upl_dt", "capacity"),
    "flown_pax": ("local_upl_dt", "pax"),
    "flown_capacity": ("gmt_flt_dt", "capacity"),
}


def scheduled_period(t: Tables, carrier: str = DEFAULTS.carrier) -> tuple[dt.date, dt.date]:
    """First and last own flight date of the schedule."""
    own = t.schedule_versions.where(F.col("operating_airline_cd") == carrier)
    return tuple(own.agg(F.min("local_flt_dt"), F.max("local_flt_dt")).first())


def staging_tables_load(
    spark: SparkSession,
    base_dir: str,
    period: tuple[dt.date, dt.date] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Stage held bookings, schedule, capacity, flown passengers and flown capacity for departures in ``period``.

    Returns the rows and total of every day that the five tables under ``path`` hold. Each day
    needed for the period, including those of last year, is replaced or added and all others stay, so
    later periods extend earlier ones and staging a period again changes nothing. Where a
    table's key is not unique the load fails and leaves that table as it was. The period is
    by default that of the own schedule.
    """
    t = Tables(spark, base_dir)
    first, last = period or scheduled_period(t)
    path = path or fresh_dir(spark, "staging-tables")
    ranges = cal.snapshot_ranges(first, last)
    start = min(a for a, _ in ranges)

    load_held_snapshots(spark, t.booking_legs, t.booking_scores, f"{path}/held", (first, last))
    snapshots = cal.required_snapshots(spark, ranges)
    schedule = staged_schedule(t, start, last).join(snapshots, "snapshot_dt", "left_semi")
    flown = fl.flown_pax(t.coupons, t.ticket_docs, start, last).where(F.col("opg_aln_cd") == DEFAULTS.carrier)
    leg = ("gmt_flt_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd")
    tables = {
        "held": loaded_rows(spark, f"{path}/held", "snapshot_dt"),
        "schedule": replace_days(schedule, f"{path}/schedule", "snapshot_dt", SCHEDULE_KEY, "schedule"),
        "capacity": replace_days(staged_capacity(t, start, last), f"{path}/capacity", "local_upl_dt", CAPACITY_KEY, "capacity"),
        "flown_pax": replace_days(flown, f"{path}/flown_pax", "local_upl_dt", FLOWN_KEY, "flown passengers"),
        "flown_capacity": replace_days(
            fl.flown_capacity(t.operated_legs, start, last), f"{path}/flown_capacity", "gmt_flt_dt", leg, "flown capacity"
        ),
    }
    return reduce(DataFrame.unionByName, [_by_day(tables[name], name, *STAGED[name]) for name in STAGED])


def _by_day(rows: DataFrame, name: str, day: str, value: str | None) -> DataFrame:
    total = F.sum(value).cast("long") if value else F.lit(None).cast("long")
    counts = rows.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("n_rows"), total.alias("total"))
    return counts.select(F.lit(name).alias("staging_table"), "day", "n_rows", "total")
