"""Schedule, capacity and route staging.

Schedule and capacity come as validity-interval tables: each version of a leg
is valid from ``effective_dt`` to ``expiry_dt``, both ends inclusive. A
snapshot reads the version valid on its day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.columns import trimmed_suffix_ok, weekday_sunday_first
from loadcurve.functions.constants import DEFAULTS

SCHEDULE_COLUMNS = (
    "snapshot_dt",
    "local_flt_dt",
    "local_dep_dt",
    "gmt_flt_dt",
    "sched_dep_tm",
    "dow_no",
    "opg_flt_no",
    "upl_stn_cd",
    "dsg_stn_cd",
    "haul_cd",
    "hub_stn_cd",
    "oer_stn_cd",
)

CAPACITY_KEY = ("local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd", "effective_dt", "expiry_dt")


def station_routes(pairs: DataFrame) -> DataFrame:
    """Hub, outstation and haul per (departure, arrival) station pair.

    The pair table has a few hundred rows, so Spark broadcasts it in joins by its size.
    """
    return pairs.select(
        F.col("dep_stn_cd").alias("upl_stn_cd"),
        F.col("arr_stn_cd").alias("dsg_stn_cd"),
        "hub_stn_cd",
        "oer_stn_cd",
        "haul_cd",
    )


def controlling_legs(control: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Legs whose inventory the carrier controls: flight number, local date, stations."""
    return control.where((F.col("mktg_aln_cd") == carrier) & (F.col("or_inv_cntrl_ind") == 1)).select(
        F.col("mktg_flt_no").alias("opg_flt_no"),
        F.col("local_upl_dt").alias("local_dep_dt"),
        "upl_stn_cd",
        "dsg_stn_cd",
    )


def route_attach(schedule: DataFrame, pairs: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Every distinct own scheduled leg with its hub, outstation and haul class."""
    legs = (
        schedule.where(F.col("operating_airline_cd") == carrier)
        .select(
            F.col("operating_flt_no").alias("opg_flt_no"),
            "local_flt_dt",
            F.col("dep_stn_cd").alias("upl_stn_cd"),
            F.col("arr_stn_cd").alias("dsg_stn_cd"),
        )
        .distinct()
    )
    return legs.join(station_routes(pairs), ["upl_stn_cd", "dsg_stn_cd"], "left").select(
        "opg_flt_no", "local_flt_dt", "upl_stn_cd", "dsg_stn_cd", "hub_stn_cd", "oer_stn_cd", "haul_cd"
    )


def _lit_date(d: dt.date | str | None):
    return None if d is None else F.lit(d).cast("date")


def schedule_staging(
    schedule: DataFrame,
    control: DataFrame,
    pairs: DataFrame,
    snap_from: dt.date | str | None = None,
    snap_to: dt.date | str | None = None,
    lo: int = DEFAULTS.dtd_lo,
    hi: int = DEFAULTS.dtd_hi,
    carrier: str = DEFAULTS.carrier,
) -> DataFrame:
    """Own commercial legs valid on each snapshot day and departing lo..hi days later.

    A version is valid on snapshot ``s`` when ``effective_dt <= s <= expiry_dt``
    and it departs in ``[s + lo, s + hi]``; together that is the day range
    ``[max(effective, dep - hi), min(expiry, dep - lo)]``, at most
    ``hi - lo + 1`` days. Each version is exploded over that bounded range
    instead of joining the schedule to a calendar (a keyless range join).
    ``snap_from``/``snap_to`` restrict the snapshot days; None means all.
    """
    versions = schedule.where(
        (F.col("operating_airline_cd") == carrier)
        & (F.col("service_typ") == "J")
        & trimmed_suffix_ok("operating_sfx_cd")
    )
    start = F.greatest(F.col("effective_dt"), F.date_sub("sched_dep_dt", hi))
    end = F.least(F.col("expiry_dt"), F.date_sub("sched_dep_dt", lo))
    if snap_from is not None:
        start = F.greatest(start, _lit_date(snap_from))
    if snap_to is not None:
        end = F.least(end, _lit_date(snap_to))
    versions = versions.withColumn("_s0", start).withColumn("_s1", end).where(F.col("_s0") <= F.col("_s1"))
    days = versions.select(
        F.explode(F.sequence("_s0", "_s1")).alias("snapshot_dt"),
        "local_flt_dt",
        F.col("sched_dep_dt").alias("local_dep_dt"),
        "gmt_flt_dt",
        "sched_dep_tm",
        weekday_sunday_first("local_flt_dt").alias("dow_no"),
        F.col("operating_flt_no").alias("opg_flt_no"),
        F.col("dep_stn_cd").alias("upl_stn_cd"),
        F.col("arr_stn_cd").alias("dsg_stn_cd"),
    )
    controlled = days.join(
        controlling_legs(control, carrier), ["opg_flt_no", "local_dep_dt", "upl_stn_cd", "dsg_stn_cd"], "left_semi"
    )
    routed = controlled.join(station_routes(pairs), ["upl_stn_cd", "dsg_stn_cd"], "left")
    return routed.select(*SCHEDULE_COLUMNS).distinct()


def capacity_staging(
    capacity: DataFrame,
    control: DataFrame,
    dep_from: dt.date | str | None = None,
    dep_to: dt.date | str | None = None,
    carrier: str = DEFAULTS.carrier,
) -> DataFrame:
    """The controlling capacity version per own leg, cabin and validity interval.

    Among versions equal in leg, cabin and interval the lowest trimmed suffix
    wins, ties going to the lower capacity; only then is the winner required
    to have an empty or ``Z`` suffix, so an ``A`` beside a ``Z`` leaves no
    row. The pick is a ``min`` over a struct, which Spark pre-aggregates on the
    map side. ``dep_from``/``dep_to`` bound the departure date and the
    validity overlap; None leaves that side open.
    """
    rows = capacity.where(F.col("operating_airline_cd") == carrier).select(
        F.col("sched_dep_dt").alias("local_upl_dt"),
        F.col("operating_flt_no").alias("opg_flt_no"),
        F.col("dep_stn_cd").alias("upl_stn_cd"),
        F.col("arr_stn_cd").alias("dsg_stn_cd"),
        F.col("cabin_cd").alias("cbn_cd"),
        "effective_dt",
        "expiry_dt",
        F.trim("operating_sfx_cd").alias("sfx"),
        F.col("capacity_qty").alias("capacity"),
    )
    legs = controlling_legs(control, carrier).withColumnRenamed("local_dep_dt", "local_upl_dt")
    rows = rows.join(legs, ["opg_flt_no", "local_upl_dt", "upl_stn_cd", "dsg_stn_cd"], "left_semi")
    best = rows.groupBy(*CAPACITY_KEY).agg(F.min(F.struct("sfx", "capacity")).alias("_best"))
    cond = F.col("_best.sfx").isin("", "Z")
    if dep_from is not None:
        cond = cond & (F.col("local_upl_dt") >= _lit_date(dep_from)) & (F.col("expiry_dt") >= _lit_date(dep_from))
    if dep_to is not None:
        cond = cond & (F.col("local_upl_dt") <= _lit_date(dep_to)) & (F.col("effective_dt") <= _lit_date(dep_to))
    return best.where(cond).select(*CAPACITY_KEY, F.col("_best.capacity").alias("capacity"))


def scheduled_capacity(staged_schedule: DataFrame, staged_capacity: DataFrame) -> DataFrame:
    """Schedule rows with the capacity per cabin of the version valid on the snapshot.

    An equi-join on the leg (flight number, stations, local departure date)
    with the interval test as a residual condition; the cabin is added to the
    grain. A leg with no valid version has no row.
    """
    cap = staged_capacity.withColumnRenamed("local_upl_dt", "local_dep_dt").alias("cap")
    sch = staged_schedule.alias("sch")
    cond = [
        F.col("sch.local_dep_dt") == F.col("cap.local_dep_dt"),
        F.col("sch.opg_flt_no") == F.col("cap.opg_flt_no"),
        F.col("sch.upl_stn_cd") == F.col("cap.upl_stn_cd"),
        F.col("sch.dsg_stn_cd") == F.col("cap.dsg_stn_cd"),
        F.col("sch.snapshot_dt").between(F.col("cap.effective_dt"), F.col("cap.expiry_dt")),
    ]
    return sch.join(cap, cond, "inner").select(
        *[F.col(f"sch.{c}") for c in SCHEDULE_COLUMNS], F.col("cap.cbn_cd"), F.col("cap.capacity")
    )


CAPACITY_AS_OF_COLUMNS = ("snapshot_dt", "local_dep_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd", "capacity")


def capacity_as_of(staged_schedule: DataFrame, staged_capacity: DataFrame) -> DataFrame:
    """Capacity per snapshot, scheduled leg and cabin, one row per distinct value."""
    return scheduled_capacity(staged_schedule, staged_capacity).select(*CAPACITY_AS_OF_COLUMNS).distinct()


def capacity_changes(staged_capacity: DataFrame) -> DataFrame:
    """Days up to departure on which the seats of a leg and cabin differ from the day before.

    A day's capacity is that of the version valid on it, the lowest where several are. It can only change where
    a version begins or the day after one ends, so only those days are compared, not every day of each version.
    A day without capacity on either side is no change.
    """
    leg = ["local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"]
    turns = F.explode(F.array("effective_dt", F.date_add("expiry_dt", 1))).alias("change_dt")
    days = staged_capacity.select(*leg, turns).where(F.col("change_dt") <= F.col("local_upl_dt")).distinct()

    def capacity_on(day):
        return F.min(F.when(day.between(F.col("effective_dt"), F.col("expiry_dt")), F.col("capacity")))

    day = F.col("change_dt")
    both = days.join(staged_capacity, leg).groupBy(*leg, "change_dt").agg(
        capacity_on(F.date_sub(day, 1)).alias("old_capacity"), capacity_on(day).alias("new_capacity")
    )
    return both.where(F.col("old_capacity") != F.col("new_capacity"))
