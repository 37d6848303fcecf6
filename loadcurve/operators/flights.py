"""Flight-level operators: completeness, constants, splits, seeded draws, curves.

A flight is a flight number and local departure date; its rows are the
panel rows at each DTD and cabin. Groups are per flight or per flight number,
so their size is bounded by the DTD grid or by the calendar, never by the
booking volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadcurve.functions.columns import weekday_sunday_first
from loadcurve.functions.constants import DEFAULTS
from loadcurve.sources.staging import stored

FLIGHT = ("opg_flt_no", "local_dep_dt")


def kept_dtds(grid: Sequence[int], horizon: int | None) -> list[int]:
    """Grid DTDs at or above the horizon; a horizon not on the grid is an error."""
    grid = sorted(set(int(d) for d in grid))
    if horizon is None:
        return grid
    if horizon not in grid:
        raise ValueError(f"horizon {horizon} is not one of the DTDs {grid}")
    return [d for d in grid if d >= horizon]


def with_dtd(rows: DataFrame) -> DataFrame:
    return rows.withColumn("dtd", F.datediff("local_dep_dt", "snapshot_dt"))


def complete_flights(rows: DataFrame, dtds: Sequence[int], cabins: Sequence[str] = DEFAULTS.cabins) -> DataFrame:
    """Flights whose rows at the kept DTDs are exactly one per (DTD, cabin).

    Requires ``2D`` rows and ``2D`` distinct (DTD, cabin) pairs, so a
    duplicate cannot hide a gap. ``rows`` needs the flight key, ``dtd`` and
    ``cbn_cd``.
    """
    need = len(dtds) * len(cabins)
    kept = rows.where(F.col("dtd").isin(*dtds) & F.col("cbn_cd").isin(*cabins))
    agg = kept.groupBy(*FLIGHT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("dtd", "cbn_cd").alias("_pairs"),
    )
    return agg.where((F.col("n_rows") == need) & (F.col("_pairs") == need)).select(*FLIGHT, "n_rows")


def flight_constants(rows: DataFrame, by_cabin: bool = False, cabins: tuple[str, str] = ("C", "M")) -> DataFrame:
    """Weekday and cabin capacities and last-year loads per flight.

    Literal rule (``by_cabin=False``): C and M are the minimum and maximum
    over all the flight's rows. With ``by_cabin`` each cabin's value is read
    at the flight's smallest DTD.
    """
    c, m = cabins
    if by_cabin:
        def at_min_dtd(col: str, cab: str) -> Column:
            return F.min_by(F.when(F.col("cbn_cd") == cab, F.col(col)), F.when(F.col("cbn_cd") == cab, F.col("dtd")))

        aggs = [
            at_min_dtd("capacity", c).cast("int").alias("capacity_c"),
            at_min_dtd("capacity", m).cast("int").alias("capacity_m"),
            at_min_dtd("psjs_ly", c).cast("long").alias("psjs_ly_c"),
            at_min_dtd("psjs_ly", m).cast("long").alias("psjs_ly_m"),
        ]
    else:
        aggs = [
            F.min("capacity").cast("int").alias("capacity_c"),
            F.max("capacity").cast("int").alias("capacity_m"),
            F.min("psjs_ly").cast("long").alias("psjs_ly_c"),
            F.max("psjs_ly").cast("long").alias("psjs_ly_m"),
        ]
    agg = rows.groupBy(*FLIGHT).agg(*aggs)
    return agg.select(
        *FLIGHT,
        weekday_sunday_first("local_dep_dt").alias("dow_no"),
        "capacity_c",
        "capacity_m",
        "psjs_ly_c",
        "psjs_ly_m",
    )


def split_bounds(dates: list[dt.date], test_fraction: float = DEFAULTS.test_fraction) -> dict:
    """Chronological train and test ranges over sorted distinct dates.

    The first ``floor((1 - test_fraction) n)`` dates span the train range and
    the rest the test range. The date list is bounded by the calendar.
    """
    dates = sorted(set(d for d in dates if d is not None))
    n = len(dates)
    k = int(n * (1 - test_fraction))
    if n == 0 or k == 0 or k >= n:
        raise ValueError(f"cannot split {n} distinct dates chronologically")
    return {"train": (dates[0], dates[k - 1]), "test": (dates[k], dates[-1])}


def split_of(date_col: str | Column, bounds: dict) -> Column:
    """'train' or 'test' for a date inside the respective range (ends included), else null."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    tr, te = bounds["train"], bounds["test"]
    return F.when(c.between(F.lit(tr[0]), F.lit(tr[1])), "train").when(c.between(F.lit(te[0]), F.lit(te[1])), "test")


def eligible(date_col: str | Column, bounds: dict, closed: bool = False) -> Column:
    """True when the date is strictly inside its range (or inside, with ``closed``)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    conds = []
    for lo, hi in bounds.values():
        conds.append(c.between(F.lit(lo), F.lit(hi)) if closed else (c > F.lit(lo)) & (c < F.lit(hi)))
    return conds[0] | conds[1]


def uniform(seed: int, *cols: Column | str) -> Column:
    """A reproducible uniform number in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def seeded_draws(
    spark: SparkSession,
    candidates: DataFrame,
    accepted: DataFrame | None,
    size: int,
    seed: int,
) -> DataFrame:
    """Draw ``size`` flights with replacement: a flight number, then one of its dates.

    ``candidates`` lists (flight number, date) pairs a draw may land on; a
    draw landing on a pair not in ``accepted`` is redrawn. That procedure
    picks number ``n`` with probability proportional to accepted / candidate
    dates of ``n`` and then an accepted date of ``n`` uniformly, which is what
    is computed here, without any loop: the per-number table, bounded by the
    flight-number space, becomes cumulative ranges of the unit interval; each draw
    is joined to the ranges that touch its thousandth of the interval, and finds its
    date by position among the number's dates (a window per flight number, bounded by
    the calendar).
    """
    cand = candidates.select(*FLIGHT).distinct()
    acc = cand if accepted is None else cand.join(accepted.select(*FLIGHT).distinct(), list(FLIGHT), "left_semi")
    per_num = (
        cand.groupBy("opg_flt_no").agg(F.count(F.lit(1)).alias("_n_cand"))
        .join(acc.groupBy("opg_flt_no").agg(F.count(F.lit(1)).alias("_n_acc")), "opg_flt_no", "inner")
        .withColumn("_w", F.col("_n_acc") / F.col("_n_cand"))
    )
    if per_num.limit(1).count() == 0:
        raise ValueError("no candidate flight to draw from")
    # One row per flight number: bounded by the flight-number space.
    w_all = Window.orderBy("opg_flt_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_w").over(Window.partitionBy())
    ranges = per_num.withColumn("_hi", F.sum("_w").over(w_all) / total).withColumn(
        "_lo", F.col("_hi") - F.col("_w") / total
    )
    draws = spark.range(size).select(F.col("id").cast("int").alias("draw"))
    draws = draws.withColumn("_u1", uniform(seed, "draw", F.lit(1))).withColumn("_u2", uniform(seed, "draw", F.lit(2)))
    slices = F.sequence(F.floor(F.greatest(F.col("_lo"), F.lit(0.0)) * 1000), F.floor(F.col("_hi") * 1000))
    ranges = ranges.select("opg_flt_no", "_lo", "_hi", "_n_acc", F.explode(slices).alias("_slice"))
    picked = draws.withColumn("_slice", F.floor(F.col("_u1") * 1000)).join(ranges, "_slice").where(
        (F.col("_u1") >= F.col("_lo")) & ((F.col("_u1") < F.col("_hi")) | (F.col("_hi") >= 1.0))
    )
    # A draw on the boundary of two ranges keeps the lower number.
    picked = picked.withColumn("_r", F.row_number().over(Window.partitionBy("draw").orderBy("opg_flt_no"))).where(
        F.col("_r") == 1
    )
    picked = picked.withColumn("_k", F.least(F.floor(F.col("_u2") * F.col("_n_acc")), F.col("_n_acc") - 1).cast("int"))
    numbered = acc.withColumn("_k", (F.row_number().over(Window.partitionBy("opg_flt_no").orderBy("local_dep_dt")) - 1).cast("int"))
    return picked.join(numbered, ["opg_flt_no", "_k"], "inner").select("draw", *FLIGHT)


def dense_index(df: DataFrame, order: Sequence[str], buckets: int = 1000) -> DataFrame:
    """Number rows 0..n-1 in a stable order without a single-partition window.

    Rows are hashed into ``buckets``, numbered inside each bucket, and offset by
    the cumulative bucket sizes (one row per bucket).
    """
    b = df.withColumn("_b", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    b = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(*order)) - 1)
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_sz"))
    offs = sizes.withColumn(
        "_off", F.sum("_sz").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).fillna(0, ["_off"])
    return b.join(offs.select("_b", "_off"), "_b").withColumn(
        "idx", (F.col("_off") + F.col("_rn")).cast("long")
    ).drop("_b", "_rn", "_off")


def booking_curve(rows: DataFrame, cabins: tuple[str, str] = ("C", "M")) -> DataFrame:
    """Per flight and DTD: held, four-week pickup and capacity per cabin, and total held.

    One aggregation pivots the cabins for all flights at once; a cabin with
    no row at a DTD leaves its columns null and the total null.
    """
    c, m = cabins
    z = F.lit(None).cast("long")

    def per(cab: str, col: str) -> Column:
        return F.sum(F.when(F.col("cbn_cd") == cab, F.col(col).cast("long")).otherwise(z))

    agg = rows.groupBy(*FLIGHT, "dtd").agg(
        per(c, "held_psjs").alias("held_c"),
        per(m, "held_psjs").alias("held_m"),
        per(c, "held_psjs_vl4w").alias("pickup_4w_c"),
        per(m, "held_psjs_vl4w").alias("pickup_4w_m"),
        per(c, "capacity").alias("capacity_c"),
        per(m, "capacity").alias("capacity_m"),
        F.max((F.col("cbn_cd") == c).cast("int")).alias("_has_c"),
        F.max((F.col("cbn_cd") == m).cast("int")).alias("_has_m"),
    )
    return agg.select(
        *FLIGHT,
        F.col("dtd").cast("int").alias("dtd"),
        "held_c",
        "held_m",
        "pickup_4w_c",
        "pickup_4w_m",
        "capacity_c",
        "capacity_m",
        F.when((F.col("_has_c") == 1) & (F.col("_has_m") == 1), F.col("held_c") + F.col("held_m")).alias("total_held"),
    )


def full_booking_curve(
    curve: DataFrame,
    legs: DataFrame,
    forward_pickup: DataFrame,
    flown_capacity: DataFrame,
    flown: DataFrame,
    last_year: DataFrame,
    fares: DataFrame,
    seats: DataFrame,
    cabins: tuple[str, str] = ("C", "M"),
) -> DataFrame:
    """The booking curve with last year's pickup, flown values, fares and seats for sale; null without a match.

    ``legs`` are capacity-as-of rows with the leg's local and GMT flight dates. Counts are summed over
    a flight's legs for each cabin; fares and seats are the lowest of the flight.
    """
    leg = ["opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"]
    snap = ["snapshot_dt", "local_dep_dt", *leg]
    rows = with_dtd(legs.where(F.col("cbn_cd").isin(*cabins)))
    rows = rows.join(forward_pickup.select(*snap, F.col("held_bus_psjs_vfw_hist").alias("bus_vfw_hist")).distinct(), snap, "left")
    rows = rows.join(flown_capacity.select("gmt_flt_dt", *leg, F.col("capacity").alias("flown_capacity")), ["gmt_flt_dt", *leg], "left")
    local = ["local_flt_dt", *leg]
    rows = rows.join(flown.select(F.col("local_upl_dt").alias("local_flt_dt"), *leg, F.col("pax").alias("flown_pax")), local, "left")
    rows = rows.join(last_year.select(F.col("local_upl_dt").alias("local_flt_dt"), *leg, "psjs_ly"), local, "left")
    on_sale = seats.groupBy("opg_flt_no", "local_flt_dt", "dtd").agg(F.min("seats_avl").alias("seats_avl"))
    rows = rows.join(on_sale, ["opg_flt_no", "local_flt_dt", "dtd"], "left")
    per_cabin = [
        F.sum(F.when(F.col("cbn_cd") == cabin, F.col(name))).cast("long").alias(f"{name}_{cabin.lower()}")
        for name in ("bus_vfw_hist", "flown_capacity", "flown_pax", "psjs_ly")
        for cabin in cabins
    ]
    key = [*FLIGHT, "dtd"]
    story = rows.groupBy(*key).agg(*per_cabin, F.min("seats_avl").alias("seats_avl"))
    prices = fares.groupBy("opg_flt_no", F.to_date("sched_dep_tm").alias("local_dep_dt"), "dtd").agg(
        F.min("min_own_price").alias("min_own_price"), F.min("min_comp_price").alias("min_comp_price")
    )
    out = curve.join(story, key, "left").join(prices, key, "left")
    return out.select(*curve.columns, *[c for c in story.columns if c not in (*key, "seats_avl")],
                      "min_own_price", "min_comp_price", "seats_avl")


def input_coverage(
    flights: DataFrame,
    rows: DataFrame,
    snapshot_days: DataFrame,
    fares: DataFrame,
    seats: DataFrame,
    groups: DataFrame,
    labels: DataFrame,
    dtds: Sequence[int] = DEFAULTS.dtd_grid,
) -> DataFrame:
    """At how many of the ``dtds`` each input of a flight's vector is really there, and whether it can train a model.

    ``rows`` are the flights' capacity-as-of rows with ``local_flt_dt`` and last year's capacity. Last year counts
    at a DTD when every leg and cabin has it; seats and the route group count when any leg has them.
    """
    point = [*FLIGHT, "dtd"]
    rows = with_dtd(rows).where(F.col("dtd").isin(*dtds)).join(flights, list(FLIGHT), "left_semi")
    on_sale = seats.select("opg_flt_no", "local_flt_dt", "dtd", F.lit(True).alias("_seats")).distinct()
    grouped = groups.select(F.col("dest").alias("dsg_stn_cd"), F.lit(True).alias("_group")).distinct()
    rows = rows.join(on_sale, ["opg_flt_no", "local_flt_dt", "dtd"], "left").join(grouped, "dsg_stn_cd", "left")
    points = rows.groupBy(*point, "snapshot_dt").agg(
        F.bool_and(F.col("capacity_ly").isNotNull()).alias("_last_year"),
        F.max("_seats").alias("_seats"),
        F.max("_group").alias("_group"),
    )
    prices = fares.groupBy("opg_flt_no", F.to_date("sched_dep_tm").alias("local_dep_dt"), "dtd").agg(
        (F.count("min_own_price") > 0).alias("_own_fare"), (F.count("min_comp_price") > 0).alias("_comp_fare")
    )
    taken = snapshot_days.withColumn("_snapshots", F.lit(True))
    points = points.join(prices, point, "left").join(taken, "snapshot_dt", "left")
    inputs = ("snapshots", "last_year", "own_fare", "comp_fare", "seats")
    counts = [F.count_if(F.col(f"_{name}")).cast("int").alias(f"n_{name}") for name in inputs]
    found = points.groupBy(*FLIGHT).agg(*counts, F.coalesce(F.max("_group"), F.lit(False)).alias("has_group"))
    found = found.join(labels.select(*FLIGHT, F.lit(True).alias("flown")), list(FLIGHT), "left").fillna(False, ["flown"])
    usable = F.col("has_group") & F.col("flown") & (F.least(*[f"n_{name}" for name in inputs]) == len(dtds))
    return found.withColumn("usable", usable)


def panel_domains(rows: DataFrame) -> DataFrame:
    """Per flight number: distinct dates (count and ascending list), distinct DTDs, row count."""
    return rows.groupBy("opg_flt_no").agg(
        F.count_distinct("local_dep_dt").alias("n_dates"),
        F.array_sort(F.collect_set("local_dep_dt")).alias("dates"),
        F.count_distinct("dtd").alias("n_dtds"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def lookup_flight(rows: DataFrame, flight_no: int, date: dt.date | str) -> DataFrame:
    """Rows of one flight with its route: stations of the row with the smallest DTD.

    The flight filter reaches the scan. An empty result is an error.
    """
    d = dt.date.fromisoformat(date) if isinstance(date, str) else date
    one = stored(rows.where((F.col("opg_flt_no") == flight_no) & (F.col("local_dep_dt") == F.lit(d))), "flight-lookup")
    if one.limit(1).count() == 0:
        raise ValueError(f"no rows for flight {flight_no} on {d.isoformat()}")
    route = one.agg(
        F.min_by(F.struct("upl_stn_cd", "dsg_stn_cd"), F.struct("dtd", "upl_stn_cd", "dsg_stn_cd")).alias("r")
    ).select(F.col("r.upl_stn_cd").alias("origin"), F.col("r.dsg_stn_cd").alias("destination"))
    r = route.first()
    return one.select(
        "snapshot_dt",
        F.col("dtd").cast("int").alias("dtd"),
        "upl_stn_cd",
        "dsg_stn_cd",
        "cbn_cd",
        "capacity",
        F.lit(r["origin"]).alias("origin"),
        F.lit(r["destination"]).alias("destination"),
    )
