"""Jobs that build the snapshot panel, clean it and turn it into feature vectors."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators import bookings as bk
from loadcurve.operators import features as ft
from loadcurve.operators import flights as fo
from loadcurve.operators import flown as fl
from loadcurve.operators import market as mk
from loadcurve.operators import panel as pn
from loadcurve.operators import schedule as sch
from loadcurve.plans.bookings import HELD_BOOKINGS_SQL
from loadcurve.plans.schedule import CAPACITY_AS_OF_SQL, CAPACITY_STAGING_SQL, staged_capacity, staged_schedule
from loadcurve.sources import exports as ex
from loadcurve.sources import vectors as vector_store
from loadcurve.sources.staging import stored
from loadcurve.sources.tables import Tables, fresh_dir


def _held(t: Tables, snapshot_days=None) -> DataFrame:
    legs = t.booking_legs
    if snapshot_days is not None:
        legs = legs.where(F.col("snapshot_dt").isin(*sorted(snapshot_days)))
    return bk.held_bookings(legs, t.booking_scores)


def flown_pax_once(t: Tables) -> DataFrame:
    """Flown passengers per leg and cabin, counted from the coupons once for each ``t``."""
    return t.kept("flown-pax", lambda: fl.flown_pax(t.coupons, t.ticket_docs))


def build_snapshot_panel(
    t: Tables,
    forecast: bool = False,
    offset: int = DEFAULTS.hist_offset_days,
    snapshot_days=None,
    keep_base: bool = False,
    bridge_gaps: bool = False,
    held: DataFrame | None = None,
) -> DataFrame:
    """The long panel from the source tables (forecast mode skips the flown joins).

    ``snapshot_days`` (a collection of dates) limits the panel to those
    snapshot days; the booking scan then reads only the snapshot days their
    held measures look back to, as a filter pushed to the Parquet reader.
    With ``keep_base`` the panel base is written once to the shared folder
    and reused by later calls on the same tables object, so a job that needs
    the panel both with and without flown values aggregates the bookings once.
    With ``bridge_gaps`` a snapshot day never taken reads as the last one before it instead of as no bookings.
    ``held`` takes the place of the held bookings that are otherwise summed from the booking rows.
    """

    def base() -> DataFrame:
        held_days = None
        if snapshot_days is not None:
            if not snapshot_days:
                raise ValueError("snapshot_days is empty")
            # The day before a gap can be any one, so bridging reads them all.
            held_days = None if bridge_gaps else pn.read_days(snapshot_days, offset=offset)
            sched = staged_schedule(t, min(snapshot_days), max(snapshot_days))
            sched = sched.where(F.col("snapshot_dt").isin(*sorted(snapshot_days)))
        else:
            sched = staged_schedule(t)
        cap = staged_capacity(t)
        sums = _held(t, held_days) if held is None else held
        if bridge_gaps:
            sums = pn.bridged_held(sums, bk.snapshot_days(t.booking_legs))
        return pn.panel_base(sch.scheduled_capacity(sched, cap), sums, cap, offset=offset)

    if keep_base:
        days_key = "all" if snapshot_days is None else ",".join(d.isoformat() for d in sorted(snapshot_days))
        rows = t.kept(f"panel-base-{offset}-{'bridged-' * bridge_gaps}{hashlib.sha1(days_key.encode()).hexdigest()[:12]}", base)
    else:
        rows = base()
    if forecast:
        return pn.attach_flown(rows, None, None)
    return pn.attach_flown(rows, fl.flown_capacity(t.operated_legs), flown_pax_once(t))


def snapshot_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per snapshot, scheduled short-haul leg and cabin with capacity, labels and held measures."""
    return build_snapshot_panel(Tables(spark, base_dir))


def prior_year_held(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last year's held bookings and pickups for each capacity-as-of row; null without last year's capacity."""
    t = Tables(spark, base_dir)
    cap = staged_capacity(t)
    as_of = sch.capacity_as_of(staged_schedule(t), cap)
    return pn.prior_year_held(as_of, _held(t), cap)


def prior_year_forward_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last year's pickup over the following week for each capacity-as-of row."""
    t = Tables(spark, base_dir)
    cap = staged_capacity(t)
    as_of = sch.capacity_as_of(staged_schedule(t), cap)
    return pn.prior_year_forward_pickup(as_of, _held(t), cap)


def _prior_year_sql(select: str, joins: str) -> str:
    """Capacity-as-of rows with last year's capacity and shifted held values joined on."""
    return (
        "WITH a AS (" + CAPACITY_AS_OF_SQL + "), c AS (" + CAPACITY_STAGING_SQL + "), h AS (" + HELD_BOOKINGS_SQL
        + """), ly AS (
  SELECT a.snapshot_dt, a.local_dep_dt, a.opg_flt_no, a.upl_stn_cd, a.dsg_stn_cd, a.cbn_cd, max(c.capacity) AS capacity_ly
  FROM a JOIN c ON c.local_upl_dt = CAST(a.local_dep_dt - INTERVAL 365 DAY AS DATE) AND c.opg_flt_no = a.opg_flt_no
    AND c.upl_stn_cd = a.upl_stn_cd AND c.dsg_stn_cd = a.dsg_stn_cd AND c.cbn_cd = a.cbn_cd
    AND CAST(a.snapshot_dt - INTERVAL 365 DAY AS DATE) BETWEEN c.effective_dt AND c.expiry_dt
  GROUP BY ALL
)
SELECT a.snapshot_dt, a.local_dep_dt, a.opg_flt_no, a.upl_stn_cd, a.dsg_stn_cd, a.cbn_cd, """
        + select
        + """
FROM a LEFT JOIN ly ON ly.snapshot_dt = a.snapshot_dt AND ly.local_dep_dt = a.local_dep_dt
  AND ly.opg_flt_no = a.opg_flt_no AND ly.upl_stn_cd = a.upl_stn_cd AND ly.dsg_stn_cd = a.dsg_stn_cd
  AND ly.cbn_cd = a.cbn_cd
"""
        + joins
    )


def _held_join(alias: str, snapshot_days: int) -> str:
    return f"""LEFT JOIN h {alias} ON {alias}.snapshot_dt = CAST(a.snapshot_dt - INTERVAL {snapshot_days} DAY AS DATE)
  AND {alias}.local_upl_dt = CAST(a.local_dep_dt - INTERVAL 365 DAY AS DATE) AND {alias}.opg_flt_no = a.opg_flt_no
  AND {alias}.upl_stn_cd = a.upl_stn_cd AND {alias}.dsg_stn_cd = a.dsg_stn_cd AND {alias}.cbn_cd = a.cbn_cd
"""


def _when_ly(expr: str, name: str) -> str:
    return f"CASE WHEN ly.capacity_ly IS NULL THEN NULL ELSE {expr} END AS {name}"


PRIOR_YEAR_HELD_SQL = _prior_year_sql(
    ", ".join(
        [
            "ly.capacity_ly",
            _when_ly("coalesce(h0.psjs, 0)", "held_psjs_hist"),
            _when_ly("coalesce(h0.bus_psjs, 0)", "held_bus_psjs_hist"),
            _when_ly("coalesce(h0.psjs, 0) - coalesce(h1.psjs, 0)", "held_psjs_vlw_hist"),
            _when_ly("coalesce(h0.bus_psjs, 0) - coalesce(h1.bus_psjs, 0)", "held_bus_psjs_vlw_hist"),
            _when_ly("coalesce(h0.psjs, 0) - coalesce(h4.psjs, 0)", "held_psjs_vl4w_hist"),
            _when_ly("coalesce(h0.bus_psjs, 0) - coalesce(h4.bus_psjs, 0)", "held_bus_psjs_vl4w_hist"),
        ]
    ),
    _held_join("h0", 365) + _held_join("h1", 372) + _held_join("h4", 393),
)

PRIOR_YEAR_FORWARD_PICKUP_SQL = _prior_year_sql(
    ", ".join(
        [
            _when_ly("coalesce(hf.psjs, 0) - coalesce(h0.psjs, 0)", "held_psjs_vfw_hist"),
            _when_ly("coalesce(hf.bus_psjs, 0) - coalesce(h0.bus_psjs, 0)", "held_bus_psjs_vfw_hist"),
        ]
    ),
    _held_join("h0", 365) + _held_join("hf", 358),
)


def missing_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows whose bookings or pickups rest on a snapshot day that was never taken."""
    t = Tables(spark, base_dir)
    cap = staged_capacity(t)
    return pn.missing_snapshot_rows(sch.capacity_as_of(staged_schedule(t), cap), bk.snapshot_days(t.booking_legs), cap)


def gap_bridged_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel's booking measures on every day, where a snapshot never taken reads as the last one before it."""
    t = Tables(spark, base_dir)
    cap = staged_capacity(t)
    return pn.bridged_measures(sch.capacity_as_of(staged_schedule(t), cap), _held(t), bk.snapshot_days(t.booking_legs), cap)


def _last_known(days_back: int, year_back: int) -> str:
    """Joins of the last snapshot taken by a day, and of the held row there."""
    k = days_back
    return f"""LEFT JOIN cal c{k} ON c{k}.day = CAST(y.snapshot_dt - INTERVAL {k} DAY AS DATE)
LEFT JOIN h h{k} ON h{k}.snapshot_dt = c{k}.taken AND h{k}.local_upl_dt = CAST(y.local_dep_dt - INTERVAL {year_back} DAY AS DATE)
  AND h{k}.opg_flt_no = y.opg_flt_no AND h{k}.upl_stn_cd = y.upl_stn_cd AND h{k}.dsg_stn_cd = y.dsg_stn_cd AND h{k}.cbn_cd = y.cbn_cd
"""


def _bridged(column: str) -> str:
    """The seven measures of a held column from the joined rows."""

    def b(k: int) -> str:
        return f"(CASE WHEN c{k}.taken IS NOT NULL THEN coalesce(h{k}.{column}, 0) END)"

    now = {"": b(0), "_vl4w": f"{b(0)} - {b(28)}", "_vlw": f"{b(0)} - {b(7)}"}
    past = {"_vfw_hist": f"{b(358)} - {b(365)}", "_hist": b(365), "_vl4w_hist": f"{b(365)} - {b(393)}", "_vlw_hist": f"{b(365)} - {b(372)}"}
    past = {n: f"CASE WHEN y.capacity_ly IS NOT NULL THEN {x} END" for n, x in past.items()}
    return ", ".join(f"{x} AS held_{column}{n}" for n, x in (now | past).items())


GAP_BRIDGED_PANEL_SQL = (
    "WITH y AS (" + PRIOR_YEAR_HELD_SQL + "), h AS (" + HELD_BOOKINGS_SQL + """), d AS (SELECT DISTINCT snapshot_dt FROM booking_legs),
span AS (SELECT min(snapshot_dt) AS a, max(snapshot_dt) AS z FROM d),
days AS (SELECT CAST(x AS DATE) AS day FROM (SELECT unnest(generate_series(a, z, INTERVAL 1 DAY)) AS x FROM span)),
cal AS (SELECT day, max(snapshot_dt) AS taken FROM days JOIN d ON snapshot_dt <= day GROUP BY day)
SELECT y.snapshot_dt, y.local_dep_dt, y.opg_flt_no, y.upl_stn_cd, y.dsg_stn_cd, y.cbn_cd, """
    + _bridged("bus_psjs") + ", " + _bridged("psjs")
    + " FROM y JOIN days ON days.day = y.snapshot_dt\n"
    + "".join(_last_known(k, 0) for k in (0, 7, 28)) + "".join(_last_known(k, 365) for k in (365, 358, 372, 393))
)


def _not_taken(*days_back: int) -> str:
    """SQL that is true when one of the days so many days before the snapshot has no booking row."""
    return " OR ".join(f"CAST(snapshot_dt - INTERVAL {d} DAY AS DATE) NOT IN (SELECT snapshot_dt FROM d)" for d in days_back)


MISSING_SNAPSHOT_ROWS_SQL = (
    "WITH y AS (" + PRIOR_YEAR_HELD_SQL + f"""), d AS (SELECT DISTINCT snapshot_dt FROM booking_legs), f AS (
  SELECT snapshot_dt, local_dep_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd,
         {_not_taken(0)} AS held, {_not_taken(0, 7)} AS vlw, {_not_taken(0, 28)} AS vl4w,
         capacity_ly IS NOT NULL AND ({_not_taken(365)}) AS hist, capacity_ly IS NOT NULL AND ({_not_taken(365, 358)}) AS vfw_hist,
         capacity_ly IS NOT NULL AND ({_not_taken(365, 372)}) AS vlw_hist, capacity_ly IS NOT NULL AND ({_not_taken(365, 393)}) AS vl4w_hist
  FROM y
)
SELECT * FROM f WHERE held OR vlw OR vl4w OR hist OR vfw_hist OR vlw_hist OR vl4w_hist
"""
)


@dataclass
class CleanPanel:
    """A cleaned, thinned panel (materialised) and the DTD grid it holds."""

    rows: DataFrame
    dtds: list[int]


# Counts that are zero when their enrichment is missing, for vectors.
FILLED_WITH_ZERO = (*pn.MEASURES, "psjs_ly", "capacity_ly")


def build_clean_panel(
    t: Tables, forecast: bool = False, every: int = 7, drop_incomplete: bool = True, keep_base: bool = False, bridge_gaps: bool = False,
    snapshot_days=None, held: DataFrame | None = None,
) -> CleanPanel:
    """Clean the panel built from the source tables; see ``build_snapshot_panel`` and ``clean_panel_parts``."""
    panel = build_snapshot_panel(t, forecast=forecast, snapshot_days=snapshot_days, keep_base=keep_base, bridge_gaps=bridge_gaps, held=held)

    def fares() -> DataFrame:
        route_fares = mk.hub_route_fares(t.fare_obs, t.station_pairs)
        return mk.fare_comparison(mk.own_min_fare(route_fares), mk.competitor_min_fare(route_fares))

    def seats() -> DataFrame:
        return mk.seat_availability(t.seat_inventory)

    # A job that cleans the panel for training and for forecasting works out fares and seats once.
    fares, avail = (t.kept("fares", fares), t.kept("seats", seats)) if keep_base else (fares(), seats())
    # Flights still to fly have no passengers of this year to find last year's by.
    ly = (fl.loads_a_year_on if forecast else fl.last_year_loads)(flown_pax_once(t))
    return clean_panel_parts(panel, ly, t.route_groups, fares, avail, forecast, every, drop_incomplete)


def clean_panel_parts(
    panel: DataFrame,
    last_year: DataFrame,
    groups: DataFrame,
    fares: DataFrame,
    availability: DataFrame,
    forecast: bool = False,
    every: int = 7,
    drop_incomplete: bool = True,
) -> CleanPanel:
    """Clean a panel with its side inputs: enrich, drop (or zero-fill) incomplete rows, thin to a DTD grid.

    With ``drop_incomplete`` a row with any null is dropped, so every
    enrichment becomes a requirement. Without it, missing last-year counts
    read as zero, missing fares and seats stay null (the vectors fill them with means)
    and a leg without a route group keeps a null group (all indicators zero); this
    is the input of the feature vectors. The cleaned rows are written to the shared folder: the thinning
    anchor and the DTD list are read from them (one tiny aggregate) and every
    later step starts from the stored rows.
    """
    if forecast:
        panel = panel.drop("flown_capacity", "op_flown_pax", "flown_pax")
    cleaned = pn.clean_panel(panel, last_year, groups, fares, availability, drop_incomplete=drop_incomplete)
    if not drop_incomplete:
        cleaned = cleaned.select(
            *[
                F.coalesce(F.col(c), F.lit(0).cast(cleaned.schema[c].dataType)).alias(c) if c in FILLED_WITH_ZERO else F.col(c)
                for c in cleaned.columns
            ]
        )
    cleaned = stored(cleaned, "clean-panel")
    # One value per DTD of the window: a few dozen at most. The smallest is
    # the anchor of the grid, and the grid's DTDs are those present on it.
    present = sorted(r[0] for r in cleaned.select("dtd").distinct().collect() if r[0] is not None)
    if not present:
        return CleanPanel(cleaned, [])
    anchor = present[0]
    dtds = [d for d in present if (d - anchor) % every == 0]
    return CleanPanel(pn.downsample_dtd(cleaned, anchor, every), dtds)


def clean_panel_from_exports(
    spark: SparkSession,
    panel_paths: str | list[str],
    last_year_path: str,
    fares_path: str,
    availability_path: str,
    groups_path: str,
    forecast: bool = False,
    every: int = 7,
    drop_incomplete: bool = True,
) -> CleanPanel:
    """Clean a panel read from export files, with side inputs read from export files too."""
    return clean_panel_parts(
        ex.read_panel_export(spark, panel_paths),
        ex.read_export(spark, last_year_path),
        ex.read_route_groups_export(spark, groups_path),
        ex.read_fares_export(spark, fares_path),
        ex.read_export(spark, availability_path),
        forecast,
        every,
        drop_incomplete,
    )


def panel_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned, enriched panel thinned to a weekly DTD grid."""
    return build_clean_panel(Tables(spark, base_dir)).rows


@dataclass
class TrainingSets:
    """Labelled vectors of both splits, their layout and the split bounds."""

    vectors: DataFrame
    layout: ft.FeatureLayout
    bounds: dict


def split_dates(t: Tables, carrier: str = DEFAULTS.carrier) -> list:
    """Distinct flight dates of own scheduled versions (one per calendar day)."""
    own = t.schedule_versions.where((F.col("operating_airline_cd") == carrier) & (F.col("service_typ") == "J"))
    return [r[0] for r in own.select("local_flt_dt").distinct().collect()]


def build_training_sets(
    t: Tables,
    horizon: int | None = None,
    test_fraction: float = DEFAULTS.test_fraction,
    closed: bool = False,
    clean: CleanPanel | None = None,
) -> TrainingSets:
    """Labelled vectors, one per complete flight on an eligible date of each split.

    Flight dates of the own schedule are split in time order (first 75%
    train); a flight is eligible when its departure date lies strictly inside
    its split's range. The DTDs are the panel's weekly grid from the horizon
    upward; a flight needs one row per (DTD, cabin) and a flown count. A missing
    fare or seat count reads as its mean over the train flights.
    """
    clean = clean or build_clean_panel(t, drop_incomplete=False)
    dtds = fo.kept_dtds(clean.dtds, horizon) if clean.dtds else []
    layout = ft.FeatureLayout(tuple(dtds), ft.group_levels(t.route_groups))
    bounds = fo.split_bounds(split_dates(t), test_fraction)
    rows = clean.rows.where(fo.eligible("local_dep_dt", bounds, closed))
    vec = ft.flight_vectors(rows, layout, with_label=True).where(F.col("label").isNotNull())
    vec = vec.withColumn("split", fo.split_of("local_dep_dt", bounds))
    vec = stored(vec.select(*vector_store.VECTOR_COLUMNS), "training-sets")
    layout = ft.with_market_means(layout, vec.where(F.col("split") == "train"))
    return TrainingSets(ft.fill_market(vec, layout), layout, bounds)


def store_training_sets(ts: TrainingSets, path: str) -> str:
    """Keep the training sets (vectors by split, layout, split bounds) under ``path``."""
    return vector_store.save_vectors(ts.vectors, ts.layout, ts.bounds, path)


def load_training_sets(spark: SparkSession, path: str) -> TrainingSets:
    """Training sets stored by ``store_training_sets``, ready to fit models on."""
    vectors, layout, bounds = vector_store.load_vectors(spark, path)
    return TrainingSets(vectors, layout, bounds)


def stored_training_sets(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Training vectors stored by split with their layout, and read back from there alone.

    Storing again under the same ``path`` replaces the sets.
    """
    path = path or fresh_dir(spark, "stored-training-sets")
    store_training_sets(build_training_sets(Tables(spark, base_dir)), path)
    return load_training_sets(spark, path).vectors.select("opg_flt_no", "local_dep_dt", "split", "features", "label")


def store_clean_panel(clean: CleanPanel, path: str) -> str:
    """Keep a cleaned panel and its DTD grid under ``path``, replacing what was there."""
    clean.rows.write.mode("overwrite").parquet(f"{path}/rows")
    grid = clean.rows.sparkSession.createDataFrame([(clean.dtds,)], "dtds array<int>")
    grid.coalesce(1).write.mode("overwrite").parquet(f"{path}/grid")
    return path


def load_clean_panel(spark: SparkSession, path: str) -> CleanPanel:
    """A panel stored by ``store_clean_panel``: pass it as ``clean`` to the jobs that build vectors."""
    return CleanPanel(spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/grid").first()["dtds"])


def stored_clean_panel(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The cleaned panel that vectors are built from, stored once and read back.

    Rows lacking a fare, a seat count or last year's flight are kept, so that training,
    forecasts and flight checks can all start from the stored panel.
    """
    path = path or fresh_dir(spark, "stored-clean-panel")
    store_clean_panel(build_clean_panel(Tables(spark, base_dir), drop_incomplete=False), path)
    return load_clean_panel(spark, path).rows


def training_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled feature vectors per complete flight for the chronological train and test splits."""
    ts = build_training_sets(Tables(spark, base_dir))
    return ts.vectors.select("opg_flt_no", "local_dep_dt", "split", "features", "label")


def build_forecast_vectors(t: Tables, horizon: int | None = DEFAULTS.dtd_lo, clean: CleanPanel | None = None,
                           fills: tuple[float, ...] | None = None):
    """Unlabelled vectors for every complete flight of the forecast-mode panel, with its layout.

    ``fills`` are those of the layout of the model that will score the vectors; by default
    a missing fare or seat count reads as its mean over these flights.
    """
    clean = clean or build_clean_panel(t, forecast=True, drop_incomplete=False)
    dtds = fo.kept_dtds(clean.dtds, horizon) if clean.dtds else []
    layout = ft.FeatureLayout(tuple(dtds), ft.group_levels(t.route_groups))
    vec = ft.flight_vectors(clean.rows, layout, with_label=False)
    layout = ft.with_market_means(layout, vec) if fills is None else replace(layout, fills=fills)
    return ft.fill_market(vec, layout), layout


def forecast_vectors(spark: SparkSession, base_dir: str, horizon: int | None = DEFAULTS.dtd_lo) -> DataFrame:
    """Feature vectors without labels for every complete flight at a horizon, with capacity."""
    vec, _ = build_forecast_vectors(Tables(spark, base_dir), horizon)
    return vec.select("opg_flt_no", F.col("local_dep_dt").alias("local_flt_dt"), "total_capacity", "features")


def describe_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training vectors as a long table naming each value by measure, DTD and cabin."""
    ts = build_training_sets(Tables(spark, base_dir))
    lay = ft.layout_frame(spark, ts.layout)
    return ft.describe_vectors(ts.vectors, lay, ("opg_flt_no", "local_dep_dt", "split"))


def feature_layout(spark: SparkSession, base_dir: str, dtds: tuple[int, ...] = DEFAULTS.dtd_grid) -> DataFrame:
    """Name of every vector position for the DTDs and the route-group levels of the table."""
    t = Tables(spark, base_dir)
    return ft.layout_frame(spark, ft.FeatureLayout(tuple(dtds), ft.group_levels(t.route_groups)))


FEATURE_LAYOUT_SQL = """
WITH d AS (
  SELECT dtd, CAST(row_number() OVER (ORDER BY dtd) - 1 AS INTEGER) AS di FROM (SELECT unnest(range(7, 43, 7)) AS dtd)
), nd AS (SELECT count(*) AS n FROM d),
cab AS (SELECT * FROM (VALUES ('C', 0), ('M', 1)) t(cabin, ci)),
suffix AS (SELECT * FROM (VALUES ('', 0), ('_vl4w', 1), ('_vlw', 2), ('_vfw_hist', 3), ('_hist', 4), ('_vl4w_hist', 5),
                                 ('_vlw_hist', 6)) t(sfx, si)),
who AS (SELECT * FROM (VALUES ('held_bus_psjs', 0), ('held_psjs', 1)) t(base, bi)),
book AS (
  SELECT d.di * 28 + cab.ci * 14 + suffix.si * 2 + who.bi AS position, who.base || suffix.sfx AS name,
         d.dtd, cab.cabin
  FROM d, cab, suffix, who
), mk AS (SELECT * FROM (VALUES ('min_comp_price', 0), ('min_own_price', 1), ('seats_avl', 2)) t(name, ki)),
market AS (SELECT 28 * nd.n + mk.ki * nd.n + d.di AS position, mk.name, d.dtd, NULL AS cabin FROM d, mk, nd),
cst AS (SELECT * FROM (VALUES ('dow_no', 0), ('year', 1), ('month', 2), ('day', 3), ('psjs_ly_c', 4), ('psjs_ly_m', 5),
                              ('capacity_c', 6), ('capacity_m', 7)) t(name, ci)),
consts AS (SELECT 31 * nd.n + cst.ci AS position, cst.name, NULL AS dtd, NULL AS cabin FROM cst, nd),
lv AS (
  SELECT g, row_number() OVER (ORDER BY g) AS r
  FROM (SELECT DISTINCT macro_group_nm AS g FROM route_groups WHERE macro_group_nm IS NOT NULL)
), ind AS (SELECT 31 * nd.n + 8 + lv.r - 2 AS position, lv.g AS name, NULL AS dtd, NULL AS cabin FROM lv, nd WHERE lv.r > 1)
SELECT CAST(position AS INTEGER) AS position, name, CAST(dtd AS INTEGER) AS dtd, cabin
FROM (SELECT * FROM book UNION ALL SELECT * FROM market UNION ALL SELECT * FROM consts UNION ALL SELECT * FROM ind)
"""


def route_group_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route-group indicator arrays per distinct own scheduled leg (first level dropped)."""
    t = Tables(spark, base_dir)
    layout = ft.FeatureLayout(DEFAULTS.dtd_grid, ft.group_levels(t.route_groups))
    legs = (
        t.schedule_versions.where(F.col("operating_airline_cd") == DEFAULTS.carrier)
        .select(
            F.col("operating_flt_no").alias("opg_flt_no"),
            "local_flt_dt",
            F.col("dep_stn_cd").alias("upl_stn_cd"),
            F.col("arr_stn_cd").alias("dsg_stn_cd"),
        )
        .distinct()
    )
    return ft.route_group_encoding(legs, t.route_groups, layout)


ROUTE_GROUP_ENCODING_SQL = """
WITH ranked AS (
  SELECT g, row_number() OVER (ORDER BY g) AS r
  FROM (SELECT DISTINCT macro_group_nm AS g FROM route_groups WHERE macro_group_nm IS NOT NULL)
), kept AS (SELECT g, r FROM ranked WHERE r > 1),
legs AS (
  SELECT DISTINCT operating_flt_no AS opg_flt_no, local_flt_dt, dep_stn_cd AS upl_stn_cd, arr_stn_cd AS dsg_stn_cd
  FROM schedule_versions WHERE operating_airline_cd = 'ZX'
), j AS (
  SELECT l.*, rg.macro_group_nm AS "group" FROM legs l JOIN route_groups rg ON rg.dest = l.dsg_stn_cd
)
SELECT j.*, (SELECT list(CASE WHEN k.g = j."group" THEN 1.0 ELSE 0.0 END ORDER BY k.r) FROM kept k) AS indicators
FROM j
"""
