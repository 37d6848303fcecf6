"""The snapshot panel: one row per snapshot, scheduled leg and cabin.

Every held-booking measure of the panel is the held value of the same leg
on a shifted snapshot (7 or 28 days earlier, a year earlier, a year earlier
plus a week). Rather than joining the held table once per shift, each held
row is sent to every panel key that reads it and a single aggregation folds
the contributions; the panel then needs one join for all fourteen measures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.columns import MONEY, days_between, in_ranges
from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators.bookings import LEG_KEY
from loadcurve.operators.schedule import SCHEDULE_COLUMNS

PANEL_KEY = ("snapshot_dt", "local_dep_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd")

# The fourteen booking measures of a panel row, in feature order.
MEASURES = (
    "held_bus_psjs",
    "held_psjs",
    "held_bus_psjs_vl4w",
    "held_psjs_vl4w",
    "held_bus_psjs_vlw",
    "held_psjs_vlw",
    "held_bus_psjs_vfw_hist",
    "held_psjs_vfw_hist",
    "held_bus_psjs_hist",
    "held_psjs_hist",
    "held_bus_psjs_vl4w_hist",
    "held_psjs_vl4w_hist",
    "held_bus_psjs_vlw_hist",
    "held_psjs_vlw_hist",
)


def shifted_held(held: DataFrame, shifts: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Held values read through date shifts, keyed by the reading row.

    ``shifts`` maps a name to ``(snapshot_shift, flight_date_shift)``: the row
    at ``(s, d)`` gets, under that name, the held value at
    ``(s - snapshot_shift, d - flight_date_shift)`` of the same leg and cabin.
    Each held row is exploded once per shift and summed in one aggregation
    (pre-aggregated on the map side), so the cost is one shuffle however many
    shifts are read. Absent values are zero; ``n_<name>`` counts held rows.
    """
    names = list(shifts)
    offs = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(s).alias("ds"), F.lit(d).alias("dd"))
            for i, (s, d) in enumerate(shifts[n] for n in names)
        ]
    )
    exploded = held.select(*LEG_KEY, "snapshot_dt", "psjs", "bus_psjs", F.explode(offs).alias("_o")).select(
        F.date_add("snapshot_dt", F.col("_o.ds")).alias("snapshot_dt"),
        F.date_add("local_upl_dt", F.col("_o.dd")).alias("local_upl_dt"),
        *[c for c in LEG_KEY if c != "local_upl_dt"],
        F.col("_o.i").alias("_i"),
        "psjs",
        "bus_psjs",
    )
    zero = F.lit(0).cast("long")
    aggs = []
    for i, n in enumerate(names):
        hit = F.col("_i") == i
        aggs += [
            F.sum(F.when(hit, F.col("psjs")).otherwise(zero)).alias(f"{n}_psjs"),
            F.sum(F.when(hit, F.col("bus_psjs")).otherwise(zero)).alias(f"{n}_bus_psjs"),
            F.sum(hit.cast("long")).alias(f"n_{n}"),
        ]
    return exploded.groupBy("snapshot_dt", *LEG_KEY).agg(*aggs)


def panel_shifts(lags: tuple[int, int] = DEFAULTS.lags, offset: int = DEFAULTS.hist_offset_days) -> dict:
    """The shifts read by the panel: this year, its lags, last year, its lags and next week."""
    lw, l4w = lags
    return {
        "cur": (0, 0),
        "lw": (lw, 0),
        "l4w": (l4w, 0),
        "hist": (offset, offset),
        "hist_lw": (offset + lw, offset),
        "hist_l4w": (offset + l4w, offset),
        "hist_fw": (offset - lw, offset),
    }


def read_days(panel_days, lags: tuple[int, int] = DEFAULTS.lags, offset: int = DEFAULTS.hist_offset_days) -> set:
    """Held snapshot days that panel rows on ``panel_days`` read through their shifts."""
    ds = {s for s, _ in panel_shifts(lags, offset).values()}
    return {d - dt.timedelta(days=k) for d in panel_days for k in ds}


def reading_days(held_days, lags: tuple[int, int] = DEFAULTS.lags, offset: int = DEFAULTS.hist_offset_days) -> set:
    """Panel snapshot days whose measures read a held value on one of ``held_days``."""
    ds = {s for s, _ in panel_shifts(lags, offset).values()}
    return {d + dt.timedelta(days=k) for d in held_days for k in ds}


def measure_columns(has_ly_capacity) -> list:
    """The fourteen measures from the shifted held values.

    Last year's columns are null where last year had no capacity, otherwise
    zero-filled like this year's.
    """

    def v(n, bus=False):
        return F.coalesce(F.col(f"{n}_bus_psjs" if bus else f"{n}_psjs"), F.lit(0).cast("long"))

    def hist(x):
        return F.when(has_ly_capacity, x)

    out = []
    for bus in (True, False):
        tag = "bus_" if bus else ""
        out.append((f"held_{tag}psjs", v("cur", bus)))
    for bus in (True, False):
        tag = "bus_" if bus else ""
        out.append((f"held_{tag}psjs_vl4w", v("cur", bus) - v("l4w", bus)))
    for bus in (True, False):
        tag = "bus_" if bus else ""
        out.append((f"held_{tag}psjs_vlw", v("cur", bus) - v("lw", bus)))
    for bus in (True, False):
        tag = "bus_" if bus else ""
        out.append((f"held_{tag}psjs_vfw_hist", hist(v("hist_fw", bus) - v("hist", bus))))
    for bus in (True, False):
        tag = "bus_" if bus else ""
        out.append((f"held_{tag}psjs_hist", hist(v("hist", bus))))
    for bus in (True, False):
        tag = "bus_" if bus else ""
        out.append((f"held_{tag}psjs_vl4w_hist", hist(v("hist", bus) - v("hist_l4w", bus))))
    for bus in (True, False):
        tag = "bus_" if bus else ""
        out.append((f"held_{tag}psjs_vlw_hist", hist(v("hist", bus) - v("hist_lw", bus))))
    order = {n: i for i, n in enumerate(MEASURES)}
    out.sort(key=lambda t: order[t[0]])
    return [c.alias(n) for n, c in out]


def prior_year_capacity(rows: DataFrame, staged_capacity: DataFrame, offset: int = DEFAULTS.hist_offset_days) -> DataFrame:
    """Attach ``capacity_ly``: the version valid ``offset`` days before the snapshot
    for the same flight, stations and cabin departing ``offset`` days earlier.

    An equi-join on the leg with the interval test as residual; where two
    versions overlap the larger capacity is kept so the panel grain holds.
    """
    cap = staged_capacity.select(
        F.date_add("local_upl_dt", offset).alias("_dep"),
        F.col("opg_flt_no").alias("_flt"),
        F.col("upl_stn_cd").alias("_upl"),
        F.col("dsg_stn_cd").alias("_dsg"),
        F.col("cbn_cd").alias("_cbn"),
        F.date_add("effective_dt", offset).alias("_eff"),
        F.date_add("expiry_dt", offset).alias("_exp"),
        F.col("capacity").alias("_cap"),
    )
    cond = [
        F.col("local_dep_dt") == F.col("_dep"),
        F.col("opg_flt_no") == F.col("_flt"),
        F.col("upl_stn_cd") == F.col("_upl"),
        F.col("dsg_stn_cd") == F.col("_dsg"),
        F.col("cbn_cd") == F.col("_cbn"),
        F.col("snapshot_dt").between(F.col("_eff"), F.col("_exp")),
    ]
    keys = [F.col(c) for c in PANEL_KEY]
    matched = (
        rows.select(*PANEL_KEY)
        .distinct()
        .join(cap, cond, "inner")
        .groupBy(*keys)
        .agg(F.max("_cap").alias("capacity_ly"))
    )
    return rows.join(matched, list(PANEL_KEY), "left")


def prior_year_held(
    as_of: DataFrame,
    held: DataFrame,
    staged_capacity: DataFrame,
    offset: int = DEFAULTS.hist_offset_days,
    lags: tuple[int, int] = DEFAULTS.lags,
) -> DataFrame:
    """Last year's held bookings and pickups for each capacity-as-of row."""
    with_ly = prior_year_capacity(as_of, staged_capacity, offset)
    shifts = {k: v for k, v in panel_shifts(lags, offset).items() if k in ("hist", "hist_lw", "hist_l4w")}
    vals = shifted_held(held, shifts).withColumnRenamed("local_upl_dt", "local_dep_dt")
    rows = with_ly.join(vals, list(PANEL_KEY), "left")
    has = F.col("capacity_ly").isNotNull()
    z = F.lit(0).cast("long")

    def v(n, bus=False):
        return F.coalesce(F.col(f"{n}_bus_psjs" if bus else f"{n}_psjs"), z)

    return rows.select(
        *PANEL_KEY,
        "capacity_ly",
        F.when(has, v("hist")).alias("held_psjs_hist"),
        F.when(has, v("hist", True)).alias("held_bus_psjs_hist"),
        F.when(has, v("hist") - v("hist_lw")).alias("held_psjs_vlw_hist"),
        F.when(has, v("hist", True) - v("hist_lw", True)).alias("held_bus_psjs_vlw_hist"),
        F.when(has, v("hist") - v("hist_l4w")).alias("held_psjs_vl4w_hist"),
        F.when(has, v("hist", True) - v("hist_l4w", True)).alias("held_bus_psjs_vl4w_hist"),
    )


def prior_year_forward_pickup(
    as_of: DataFrame,
    held: DataFrame,
    staged_capacity: DataFrame,
    offset: int = DEFAULTS.hist_offset_days,
    week: int = 7,
) -> DataFrame:
    """Last year's pickup over the following week: held(h + 7) - held(h), h = s - offset."""
    with_ly = prior_year_capacity(as_of, staged_capacity, offset)
    vals = shifted_held(held, {"hist": (offset, offset), "hist_fw": (offset - week, offset)}).withColumnRenamed(
        "local_upl_dt", "local_dep_dt"
    )
    rows = with_ly.join(vals, list(PANEL_KEY), "left")
    has = F.col("capacity_ly").isNotNull()
    z = F.lit(0).cast("long")
    return rows.select(
        *PANEL_KEY,
        F.when(has, F.coalesce("hist_fw_psjs", z) - F.coalesce("hist_psjs", z)).alias("held_psjs_vfw_hist"),
        F.when(has, F.coalesce("hist_fw_bus_psjs", z) - F.coalesce("hist_bus_psjs", z)).alias(
            "held_bus_psjs_vfw_hist"
        ),
    )


def booking_pace(
    as_of: DataFrame,
    held: DataFrame,
    snapshot_days: DataFrame,
    staged_capacity: DataFrame,
    flown: DataFrame,
    offset: int = DEFAULTS.hist_offset_days,
) -> DataFrame:
    """Bookings of each capacity-as-of row beside last year's at the same point and what last year's flight carried.

    ``flown`` are the carrier's flown passengers per leg and cabin. Last year's bookings are null where last
    year had no capacity or no snapshot was taken on that day.
    """
    now = held.select(*[F.col(c) for c in ("snapshot_dt", *LEG_KEY)], "psjs", "net_rev_otx").withColumnRenamed("local_upl_dt", "local_dep_dt")
    past = now.withColumns({c: F.date_add(c, offset) for c in ("snapshot_dt", "local_dep_dt")})
    past = past.withColumnsRenamed({"psjs": "_psjs_ly", "net_rev_otx": "_rev_ly"})
    taken = snapshot_days.select(F.date_add("snapshot_dt", offset).alias("snapshot_dt"), F.lit(True).alias("_taken"))
    carried = flown.withColumn("local_dep_dt", F.date_add("local_upl_dt", offset)).drop("local_upl_dt")
    leg = [c for c in PANEL_KEY if c != "snapshot_dt"]
    rows = prior_year_capacity(as_of, staged_capacity, offset)
    rows = rows.join(now, list(PANEL_KEY), "left").join(past, list(PANEL_KEY), "left")
    rows = rows.join(taken, "snapshot_dt", "left").join(carried, leg, "left")
    known = F.col("capacity_ly").isNotNull() & F.col("_taken")

    def whole(c):
        return F.coalesce(F.col(c), F.lit(0).cast("long"))

    def money(c):
        return F.coalesce(F.col(c), F.lit(0).cast(MONEY))

    return rows.select(
        *leg,
        "capacity",
        whole("psjs").alias("held_psjs"),
        money("net_rev_otx").alias("net_rev_otx"),
        "capacity_ly",
        F.when(known, whole("_psjs_ly")).alias("held_psjs_ly"),
        F.when(known, money("_rev_ly")).alias("net_rev_otx_ly"),
        whole("pax").alias("flown_pax_ly"),
    )


def missing_snapshot_rows(
    as_of: DataFrame,
    snapshot_days: DataFrame,
    staged_capacity: DataFrame,
    offset: int = DEFAULTS.hist_offset_days,
    lags: tuple[int, int] = DEFAULTS.lags,
) -> DataFrame:
    """Capacity-as-of rows with a measure that reads a snapshot day that was never taken, one flag per measure.

    Such a measure counts the missing day as no bookings. Last year's flags are false where last
    year had no capacity, as there is no figure to spoil. Each taken day is sent to the days
    that read it, so the flags come from the calendar and join the rows by snapshot day.
    """
    lw, l4w = lags
    reads = {
        "held": (0,),
        "vlw": (0, lw),
        "vl4w": (0, l4w),
        "hist": (offset,),
        "vfw_hist": (offset, offset - lw),
        "vlw_hist": (offset, offset + lw),
        "vl4w_hist": (offset, offset + l4w),
    }
    backs = sorted({b for days in reads.values() for b in days})
    taken = snapshot_days.select("snapshot_dt", F.explode(F.array(*[F.lit(b) for b in backs])).alias("_back"))
    taken = taken.groupBy(F.date_add("snapshot_dt", F.col("_back")).alias("snapshot_dt")).agg(F.collect_set("_back").alias("_taken"))
    rows = prior_year_capacity(as_of, staged_capacity, offset).join(taken, "snapshot_dt", "left")
    has_ly = F.col("capacity_ly").isNotNull()
    flags = []
    for name, days in reads.items():
        whole = F.size(F.array_intersect("_taken", F.array(*[F.lit(d) for d in days]))) == len(days)
        missing = ~F.coalesce(whole, F.lit(False))
        flags.append((missing & has_ly if name.endswith("hist") else missing).alias(name))
    out = rows.select(*PANEL_KEY, *flags)
    return out.where(F.greatest(*reads))


def bridged_held(held: DataFrame, snapshot_days: DataFrame) -> DataFrame:
    """``held`` with the rows of every taken snapshot repeated on the missing days that follow it.

    ``snapshot_days`` lists the days taken, one row each. Only missing days add rows, so a complete calendar costs one
    small join. What reads ``held`` by day then finds the last state known instead of no bookings.
    """
    following = F.lead("snapshot_dt").over(Window.orderBy("snapshot_dt"))
    gaps = snapshot_days.select("snapshot_dt", F.coalesce(F.datediff(following, "snapshot_dt") - 1, F.lit(0)).alias("_gap"))
    # One row per calendar day.
    rows = held.join(F.broadcast(gaps), "snapshot_dt")
    days = F.explode(F.sequence(F.lit(0), F.col("_gap"))).alias("_k")
    rows = rows.select("*", days).withColumn("snapshot_dt", F.date_add("snapshot_dt", F.col("_k")))
    return rows.select(*held.columns)


def bridged_measures(
    as_of: DataFrame,
    held: DataFrame,
    snapshot_days: DataFrame,
    staged_capacity: DataFrame,
    offset: int = DEFAULTS.hist_offset_days,
    lags: tuple[int, int] = DEFAULTS.lags,
) -> DataFrame:
    """The fourteen measures of each capacity-as-of row, where a missing snapshot day reads as the last one before it.

    Rows are those from the first to the last snapshot day. A measure that reads a day before the first snapshot is
    null, and last year's measures are null where last year had no capacity.
    """
    lw, l4w = lags
    back = {"vlw": lw, "vl4w": l4w, "vfw_hist": offset, "hist": offset, "vlw_hist": offset + lw, "vl4w_hist": offset + l4w}
    span = F.broadcast(snapshot_days.agg(F.min("snapshot_dt").alias("_first"), F.max("snapshot_dt").alias("_last")))
    rows = as_of.select(*PANEL_KEY).distinct().join(span, F.col("snapshot_dt").between(F.col("_first"), F.col("_last")))
    rows = prior_year_capacity(rows, staged_capacity, offset)
    vals = shifted_held(bridged_held(held, snapshot_days), panel_shifts(lags, offset)).withColumnRenamed("local_upl_dt", "local_dep_dt")
    rows = rows.join(vals, list(PANEL_KEY), "left")
    rows = rows.select(*PANEL_KEY, "_first", *measure_columns(F.col("capacity_ly").isNotNull()))
    known = {m: F.date_sub("snapshot_dt", back.get(m.partition("psjs_")[2], 0)) >= F.col("_first") for m in MEASURES}
    return rows.select(*PANEL_KEY, *[F.when(known[m], F.col(m)).alias(m) for m in MEASURES])


PANEL_COLUMNS = (
    *SCHEDULE_COLUMNS,
    "cbn_cd",
    "capacity",
    "capacity_ly",
    "flown_capacity",
    "op_flown_pax",
    "flown_pax",
    *MEASURES,
)


def panel_base(
    sched_capacity: DataFrame,
    held: DataFrame,
    staged_capacity: DataFrame,
    offset: int = DEFAULTS.hist_offset_days,
    lags: tuple[int, int] = DEFAULTS.lags,
    haul: str = DEFAULTS.short_haul,
) -> DataFrame:
    """The panel without flown values: schedule and capacity per snapshot, last year's capacity, held measures.

    ``sched_capacity`` is ``scheduled_capacity`` output. This is the costly
    part of the panel (every held measure, read through its date shifts in
    one aggregation); training and forecasting add the flown values to the
    same base (``attach_flown``).
    """
    rows = sched_capacity.where(F.col("haul_cd") == haul)
    rows = prior_year_capacity(rows, staged_capacity, offset)
    vals = shifted_held(held, panel_shifts(lags, offset)).withColumnRenamed("local_upl_dt", "local_dep_dt")
    rows = rows.join(vals, list(PANEL_KEY), "left")
    return rows.select(
        *SCHEDULE_COLUMNS, "cbn_cd", "capacity", "capacity_ly", *measure_columns(F.col("capacity_ly").isNotNull())
    )


def attach_flown(
    base: DataFrame,
    flown_cap: DataFrame | None,
    flown: DataFrame | None,
    carrier: str = DEFAULTS.carrier,
    flown_date_col: str = "gmt_flt_dt",
) -> DataFrame:
    """The panel: the base with operated seats and counts and the flown label.

    The flown-capacity join is inner and removes cancelled flights; the
    flown-passenger join is left and carries the label, matched on
    ``flown_date_col`` (the GMT date by default). Pass ``flown_cap=None``
    and ``flown=None`` for forecast mode, where future flights have neither;
    those columns are then null.
    """
    rows = base
    leg = ["opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"]
    if flown_cap is not None:
        fc = flown_cap.select("gmt_flt_dt", *leg, F.col("capacity").alias("flown_capacity"), "op_flown_pax")
        rows = rows.join(fc, ["gmt_flt_dt", *leg], "inner")
    else:
        rows = rows.withColumn("flown_capacity", F.lit(None).cast("int")).withColumn(
            "op_flown_pax", F.lit(None).cast("int")
        )
    if flown is not None:
        fp = flown.where(F.col("opg_aln_cd") == carrier).select(
            F.col("local_upl_dt").alias(flown_date_col), *leg, F.col("pax").alias("flown_pax")
        )
        rows = rows.join(fp, [flown_date_col, *leg], "left")
    else:
        rows = rows.withColumn("flown_pax", F.lit(None).cast("long"))
    return rows.select(*PANEL_COLUMNS)


def snapshot_panel(
    sched_capacity: DataFrame,
    held: DataFrame,
    staged_capacity: DataFrame,
    flown_cap: DataFrame | None,
    flown: DataFrame | None,
    offset: int = DEFAULTS.hist_offset_days,
    lags: tuple[int, int] = DEFAULTS.lags,
    haul: str = DEFAULTS.short_haul,
    carrier: str = DEFAULTS.carrier,
    flown_date_col: str = "gmt_flt_dt",
) -> DataFrame:
    """The long panel: ``panel_base`` with ``attach_flown``."""
    base = panel_base(sched_capacity, held, staged_capacity, offset, lags, haul)
    return attach_flown(base, flown_cap, flown, carrier, flown_date_col)


def clean_panel(
    panel: DataFrame,
    ly_loads: DataFrame,
    groups: DataFrame,
    fares: DataFrame,
    availability: DataFrame,
    flight_ranges: tuple[tuple[int, int], ...] = DEFAULTS.flight_ranges,
    drop_incomplete: bool = True,
) -> DataFrame:
    """Enrich the panel and drop incomplete rows (before the DTD thinning).

    Adds days to departure; last year's flown passengers (matched on flight
    date, number, cabin and both stations); the route group of the destination; the
    own and competitor minimum fares on the departure timestamp and DTD; and
    the fewest seats available on the flight date and DTD. No enrichment adds rows.
    A row with a null in any column is dropped, which makes every enrichment a requirement.
    """
    rows = panel.where(in_ranges("opg_flt_no", flight_ranges)).withColumn(
        "dtd", days_between("local_dep_dt", "snapshot_dt")
    )
    ly = ly_loads.select(
        F.col("local_upl_dt").alias("local_dep_dt"), "opg_flt_no", "cbn_cd", "upl_stn_cd", "dsg_stn_cd",
        "local_upl_dt_hist", "psjs_ly",
    )
    rows = rows.join(ly, ["local_dep_dt", "opg_flt_no", "cbn_cd", "upl_stn_cd", "dsg_stn_cd"], "left")
    grp = groups.select(F.col("dest").alias("dsg_stn_cd"), "macro_group_nm")
    rows = rows.join(grp, "dsg_stn_cd", "left")
    fr = fares.select(
        "sched_dep_tm", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "dtd",
        F.col("min_own_price"), F.col("min_comp_price"),
    )
    rows = rows.join(fr, ["sched_dep_tm", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "dtd"], "left")
    # Overlapping inventory versions count once, with the fewer seats.
    av = availability.groupBy("opg_flt_no", "local_flt_dt", "dtd").agg(F.min("seats_avl").alias("seats_avl"))
    rows = rows.join(av, ["opg_flt_no", "local_flt_dt", "dtd"], "left")
    if drop_incomplete:
        rows = rows.dropna(how="any")
    return rows


def downsample_dtd(df: DataFrame, anchor: int, every: int = 7) -> DataFrame:
    """Keep rows whose DTD lies on the grid ``anchor, anchor + every, ...``."""
    return df.where(F.pmod(F.col("dtd") - F.lit(anchor), F.lit(every)) == 0)
