"""Jobs over flights: completeness, constants, splits, draws, curves and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators import bookings as bk
from loadcurve.operators import flights as fo
from loadcurve.operators import flown as fl
from loadcurve.operators import market as mk
from loadcurve.operators import panel as pn
from loadcurve.operators import schedule as sch
from loadcurve.plans.bookings import BOOKING_PICKUP_SQL, HELD_BOOKINGS_SQL
from loadcurve.plans.flown import FLOWN_CAPACITY_STAGING_SQL, FLOWN_PAX_STAGING_SQL, LAST_YEAR_LOADS_SQL, short_haul_routes
from loadcurve.plans.market import FARE_COMPARISON_EXTRACT_SQL, SEAT_AVAILABILITY_EXTRACT_SQL
from loadcurve.plans.panel import PRIOR_YEAR_FORWARD_PICKUP_SQL
from loadcurve.plans.schedule import CAPACITY_AS_OF_SQL, SCHEDULE_STAGING_SQL, staged_capacity, staged_schedule
from loadcurve.sources.staging import stored
from loadcurve.sources.tables import Tables


def short_haul_capacity(t: Tables, cabins=DEFAULTS.cabins) -> DataFrame:
    """Capacity-as-of rows of short-haul legs for cabins C and M, with the DTD."""
    sc = sch.scheduled_capacity(staged_schedule(t), staged_capacity(t))
    rows = sc.where((F.col("haul_cd") == DEFAULTS.short_haul) & F.col("cbn_cd").isin(*cabins))
    return fo.with_dtd(rows.select(*sch.CAPACITY_AS_OF_COLUMNS).distinct())


def all_capacity(t: Tables) -> DataFrame:
    return fo.with_dtd(sch.capacity_as_of(staged_schedule(t), staged_capacity(t)))


def complete_flights(spark: SparkSession, base_dir: str, horizon: int = DEFAULTS.dtd_lo) -> DataFrame:
    """Flights whose capacity rows cover both cabins at every grid DTD from the horizon up."""
    t = Tables(spark, base_dir)
    return fo.complete_flights(short_haul_capacity(t), fo.kept_dtds(DEFAULTS.dtd_grid, horizon))


SHORT_HAUL_ROWS_SQL = (
    "WITH s AS ("
    + CAPACITY_AS_OF_SQL.replace("SELECT DISTINCT s.snapshot_dt", "SELECT DISTINCT s.haul_cd, s.snapshot_dt", 1)
    + """)
SELECT snapshot_dt, local_dep_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, capacity,
       CAST(local_dep_dt - snapshot_dt AS INTEGER) AS dtd
FROM (SELECT DISTINCT snapshot_dt, local_dep_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, capacity
      FROM s WHERE haul_cd = 'S' AND cbn_cd IN ('C', 'M'))
"""
)

COMPLETE_FLIGHTS_SQL = (
    "WITH r AS ("
    + SHORT_HAUL_ROWS_SQL
    + """)
SELECT opg_flt_no, local_dep_dt, count(*) AS n_rows FROM r
WHERE dtd IN (7, 14, 21, 28, 35, 42)
GROUP BY opg_flt_no, local_dep_dt
HAVING count(*) = 12 AND count(DISTINCT (dtd, cbn_cd)) = 12
"""
)


def flight_constants(spark: SparkSession, base_dir: str, horizon: int = DEFAULTS.dtd_lo,
                     by_cabin: bool = False) -> DataFrame:
    """Weekday, cabin capacities and last-year loads per complete flight (min and max over its rows)."""
    t = Tables(spark, base_dir)
    dtds = fo.kept_dtds(DEFAULTS.dtd_grid, horizon)
    rows = short_haul_capacity(t).where(F.col("dtd").isin(*dtds))
    done = fo.complete_flights(rows, dtds)
    ly = fl.last_year_loads(fl.flown_pax(t.coupons, t.ticket_docs)).select(
        F.col("local_upl_dt").alias("local_dep_dt"), "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd", "psjs_ly"
    )
    rows = rows.join(done.select(*fo.FLIGHT), list(fo.FLIGHT), "left_semi").join(
        ly, ["local_dep_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"], "left"
    )
    rows = rows.withColumn("psjs_ly", F.coalesce("psjs_ly", F.lit(0).cast("long")))
    return fo.flight_constants(rows, by_cabin)


FLIGHT_CONSTANTS_SQL = (
    "WITH r AS (" + SHORT_HAUL_ROWS_SQL + "), done AS (" + COMPLETE_FLIGHTS_SQL + "), ly AS (" + LAST_YEAR_LOADS_SQL
    + """), k AS (
  SELECT r.opg_flt_no, r.local_dep_dt, r.capacity, coalesce(ly.psjs_ly, 0) AS psjs_ly
  FROM r JOIN done d ON d.opg_flt_no = r.opg_flt_no AND d.local_dep_dt = r.local_dep_dt
  LEFT JOIN ly ON ly.local_upl_dt = r.local_dep_dt AND ly.opg_flt_no = r.opg_flt_no
    AND ly.upl_stn_cd = r.upl_stn_cd AND ly.dsg_stn_cd = r.dsg_stn_cd AND ly.cbn_cd = r.cbn_cd
  WHERE r.dtd IN (7, 14, 21, 28, 35, 42)
)
SELECT opg_flt_no, local_dep_dt, CAST(dayofweek(local_dep_dt) + 1 AS INTEGER) AS dow_no,
       CAST(min(capacity) AS INTEGER) AS capacity_c, CAST(max(capacity) AS INTEGER) AS capacity_m,
       CAST(min(psjs_ly) AS BIGINT) AS psjs_ly_c, CAST(max(psjs_ly) AS BIGINT) AS psjs_ly_m
FROM k GROUP BY opg_flt_no, local_dep_dt
"""
)


def chronological_split(spark: SparkSession, base_dir: str, test_fraction: float = DEFAULTS.test_fraction,
                        closed: bool = False) -> DataFrame:
    """Each own scheduled flight date with its split (first 75% train) and eligibility."""
    t = Tables(spark, base_dir)
    own = t.schedule_versions.where(
        (F.col("operating_airline_cd") == DEFAULTS.carrier) & (F.col("service_typ") == "J")
    ).select("local_flt_dt").distinct()
    # The distinct dates are one per calendar day.
    bounds = fo.split_bounds([r[0] for r in own.collect()], test_fraction)
    return own.select(
        "local_flt_dt",
        fo.split_of("local_flt_dt", bounds).alias("split"),
        fo.eligible("local_flt_dt", bounds, closed).alias("eligible"),
    )


CHRONOLOGICAL_SPLIT_SQL = """
WITH d AS (
  SELECT DISTINCT local_flt_dt FROM schedule_versions WHERE operating_airline_cd = 'ZX' AND service_typ = 'J'
), r AS (
  SELECT local_flt_dt, row_number() OVER (ORDER BY local_flt_dt) AS i, count(*) OVER () AS n FROM d
), s AS (
  SELECT local_flt_dt, i, n, CAST(floor(0.75 * n) AS BIGINT) AS k FROM r
)
SELECT local_flt_dt,
       CASE WHEN i <= k THEN 'train' ELSE 'test' END AS split,
       CASE WHEN i <= k THEN i > 1 AND i < k ELSE i > k + 1 AND i < n END AS eligible
FROM s
"""


def sample_flights(spark: SparkSession, base_dir: str, split: str = "train", size: int | None = None,
                   seed: int = 0, horizon: int = DEFAULTS.dtd_lo) -> DataFrame:
    """A seeded draw with replacement of complete flights on eligible dates of one split.

    Sizes default to 250 for train and 50 for test.
    """
    t = Tables(spark, base_dir)
    size = size if size is not None else (250 if split == "train" else 50)
    split_df = chronological_split(spark, base_dir)
    ok_dates = split_df.where((F.col("split") == split) & F.col("eligible")).select(
        F.col("local_flt_dt").alias("local_dep_dt")
    )
    rows = short_haul_capacity(t)
    # Eligible dates are one per calendar day: bounded, so broadcast.
    cand = rows.select(*fo.FLIGHT).distinct().join(F.broadcast(ok_dates), "local_dep_dt", "left_semi")
    done = fo.complete_flights(rows, fo.kept_dtds(DEFAULTS.dtd_grid, horizon))
    return fo.seeded_draws(spark, cand, done, size, seed)


def random_flight(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """One flight of the capacity-as-of rows: a flight number uniformly, then one of its dates."""
    t = Tables(spark, base_dir)
    cand = all_capacity(t).select(*fo.FLIGHT)
    return fo.seeded_draws(spark, cand, None, 1, seed).select(*fo.FLIGHT)


def panel_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flight number: its distinct departure dates (count and list), distinct DTDs and rows."""
    return fo.panel_domains(all_capacity(Tables(spark, base_dir)))


PANEL_DOMAINS_SQL = (
    "WITH r AS ("
    + CAPACITY_AS_OF_SQL
    + """)
SELECT opg_flt_no, count(DISTINCT local_dep_dt) AS n_dates, list_sort(list(DISTINCT local_dep_dt)) AS dates,
       count(DISTINCT local_dep_dt - snapshot_dt) AS n_dtds, count(*) AS n_rows
FROM r GROUP BY opg_flt_no
"""
)


def flight_lookup(spark: SparkSession, base_dir: str, flight_no: int | None = None,
                  date: dt.date | str | None = None) -> DataFrame:
    """The capacity-as-of rows and route of one flight; no match is an error.

    Without a flight, the one drawn by ``random_flight`` (seed 0) is shown.
    """
    t = Tables(spark, base_dir)
    if flight_no is None or date is None:
        pick = random_flight(spark, base_dir).first()
        flight_no, date = pick["opg_flt_no"], pick["local_dep_dt"]
    return fo.lookup_flight(all_capacity(t), flight_no, date)


def flight_booking_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flight and DTD, held, four-week pickup and capacity of cabins C and M, and total held."""
    t = Tables(spark, base_dir)
    return _booking_curve(t, all_capacity(t), bk.held_bookings(t.booking_legs, t.booking_scores))


def _booking_curve(t: Tables, capacity: DataFrame, held: DataFrame) -> DataFrame:
    rows = capacity.where(F.col("cbn_cd").isin(*DEFAULTS.cabins))
    pu = bk.booking_pickup(held, t.booking_legs).withColumnRenamed("local_upl_dt", "local_dep_dt")
    j = rows.join(
        pu.select("snapshot_dt", "local_dep_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd",
                  "held_psjs", "held_psjs_vl4w"),
        ["snapshot_dt", "local_dep_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"],
        "left",
    ).fillna(0, ["held_psjs", "held_psjs_vl4w"])
    return fo.booking_curve(j)


FLIGHT_BOOKING_CURVE_SQL = (
    "WITH a AS (" + CAPACITY_AS_OF_SQL + "), p AS (" + BOOKING_PICKUP_SQL + """), j AS (
  SELECT a.opg_flt_no, a.local_dep_dt, CAST(a.local_dep_dt - a.snapshot_dt AS INTEGER) AS dtd, a.cbn_cd,
         coalesce(p.held_psjs, 0) AS held, coalesce(p.held_psjs_vl4w, 0) AS pickup, a.capacity
  FROM a LEFT JOIN p ON p.snapshot_dt = a.snapshot_dt AND p.local_upl_dt = a.local_dep_dt
    AND p.opg_flt_no = a.opg_flt_no AND p.upl_stn_cd = a.upl_stn_cd AND p.dsg_stn_cd = a.dsg_stn_cd
    AND p.cbn_cd = a.cbn_cd
  WHERE a.cbn_cd IN ('C', 'M')
), g AS (
  SELECT opg_flt_no, local_dep_dt, dtd,
    CAST(sum(CASE WHEN cbn_cd = 'C' THEN held END) AS BIGINT) AS held_c,
    CAST(sum(CASE WHEN cbn_cd = 'M' THEN held END) AS BIGINT) AS held_m,
    CAST(sum(CASE WHEN cbn_cd = 'C' THEN pickup END) AS BIGINT) AS pickup_4w_c,
    CAST(sum(CASE WHEN cbn_cd = 'M' THEN pickup END) AS BIGINT) AS pickup_4w_m,
    CAST(sum(CASE WHEN cbn_cd = 'C' THEN capacity END) AS BIGINT) AS capacity_c,
    CAST(sum(CASE WHEN cbn_cd = 'M' THEN capacity END) AS BIGINT) AS capacity_m,
    count(CASE WHEN cbn_cd = 'C' THEN 1 END) AS n_c, count(CASE WHEN cbn_cd = 'M' THEN 1 END) AS n_m
  FROM j GROUP BY opg_flt_no, local_dep_dt, dtd
)
SELECT opg_flt_no, local_dep_dt, dtd, held_c, held_m, pickup_4w_c, pickup_4w_m, capacity_c, capacity_m,
       CASE WHEN n_c > 0 AND n_m > 0 THEN held_c + held_m END AS total_held
FROM g
"""
)


def full_booking_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flight's story by days to departure: bookings, capacity, last year, fares, seats for sale and what flew."""
    t = Tables(spark, base_dir)
    cap = staged_capacity(t)
    legs = sch.scheduled_capacity(staged_schedule(t), cap)
    legs = stored(legs.select(*sch.CAPACITY_AS_OF_COLUMNS, "local_flt_dt", "gmt_flt_dt").distinct(), "dated-capacity")
    as_of = legs.select(*sch.CAPACITY_AS_OF_COLUMNS).distinct()
    # The curve and its pickups look at most four weeks back and, for last year, a week ahead; revenue isn't shown.
    lead = F.datediff("leg_local_uplift_dt", "snapshot_dt")
    shown = lead.between(DEFAULTS.dtd_lo - min(DEFAULTS.lags), DEFAULTS.dtd_hi + max(DEFAULTS.lags))
    bookings = t.booking_legs.where(shown & F.col("bkg_cabin_cd").isin(*DEFAULTS.cabins))
    held = bk.held_bookings(bookings, t.booking_scores).select(*bk.HELD_KEY, "psjs", "bus_psjs")
    held = stored(held, "held")
    flown = stored(fl.flown_pax(t.coupons, t.ticket_docs), "flown")
    route_fares = mk.hub_route_fares(t.fare_obs, t.station_pairs)
    return fo.full_booking_curve(
        _booking_curve(t, fo.with_dtd(as_of), held),
        legs,
        pn.prior_year_forward_pickup(as_of, held, cap),
        fl.flown_capacity(t.operated_legs),
        fl.own_flown_pax(flown),
        fl.last_year_loads(flown),
        mk.fare_comparison(mk.own_min_fare(route_fares), mk.competitor_min_fare(route_fares)),
        mk.seat_availability(t.seat_inventory),
    )


def _by_cabin(values: str) -> str:
    return ", ".join(
        f"CAST(sum({v}) FILTER (cbn_cd = '{c}') AS BIGINT) AS {v}_{c.lower()}" for v in values.split() for c in DEFAULTS.cabins
    )


FULL_BOOKING_CURVE_SQL = (
    "WITH b AS (" + FLIGHT_BOOKING_CURVE_SQL + "), a AS (" + CAPACITY_AS_OF_SQL + "), s AS (" + SCHEDULE_STAGING_SQL
    + "), v AS (" + PRIOR_YEAR_FORWARD_PICKUP_SQL + "), fc AS (" + FLOWN_CAPACITY_STAGING_SQL + "), fp AS ("
    + FLOWN_PAX_STAGING_SQL + "), ly AS (" + LAST_YEAR_LOADS_SQL + "), fares AS (" + FARE_COMPARISON_EXTRACT_SQL
    + "), seats AS (" + SEAT_AVAILABILITY_EXTRACT_SQL + """), dates AS (
  SELECT DISTINCT snapshot_dt, local_dep_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, local_flt_dt, gmt_flt_dt FROM s
), x AS (
  SELECT a.opg_flt_no, a.local_dep_dt, CAST(a.local_dep_dt - a.snapshot_dt AS INTEGER) AS dtd, a.cbn_cd, dates.local_flt_dt,
    (SELECT max(held_bus_psjs_vfw_hist) FROM v WHERE v.snapshot_dt = a.snapshot_dt AND v.local_dep_dt = a.local_dep_dt
       AND v.opg_flt_no = a.opg_flt_no AND v.upl_stn_cd = a.upl_stn_cd AND v.dsg_stn_cd = a.dsg_stn_cd
       AND v.cbn_cd = a.cbn_cd) AS bus_vfw_hist,
    fc.capacity AS flown_capacity, fp.pax AS flown_pax, ly.psjs_ly
  FROM a JOIN dates USING (snapshot_dt, local_dep_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd)
  LEFT JOIN fc ON fc.gmt_flt_dt = dates.gmt_flt_dt AND fc.opg_flt_no = a.opg_flt_no AND fc.upl_stn_cd = a.upl_stn_cd
    AND fc.dsg_stn_cd = a.dsg_stn_cd AND fc.cbn_cd = a.cbn_cd
  LEFT JOIN fp ON fp.opg_aln_cd = 'ZX' AND fp.local_upl_dt = dates.local_flt_dt AND fp.opg_flt_no = a.opg_flt_no
    AND fp.upl_stn_cd = a.upl_stn_cd AND fp.dsg_stn_cd = a.dsg_stn_cd AND fp.cbn_cd = a.cbn_cd
  LEFT JOIN ly ON ly.local_upl_dt = dates.local_flt_dt AND ly.opg_flt_no = a.opg_flt_no AND ly.upl_stn_cd = a.upl_stn_cd
    AND ly.dsg_stn_cd = a.dsg_stn_cd AND ly.cbn_cd = a.cbn_cd
  WHERE a.cbn_cd IN ('C', 'M')
), g AS (
  SELECT opg_flt_no, local_dep_dt, dtd, """ + _by_cabin("bus_vfw_hist flown_capacity flown_pax psjs_ly") + """
  FROM x GROUP BY ALL
), p AS (
  SELECT opg_flt_no, CAST(sched_dep_tm AS DATE) AS local_dep_dt, dtd, min(min_own_price) AS min_own_price,
         min(min_comp_price) AS min_comp_price
  FROM fares GROUP BY ALL
), q AS (
  SELECT x.opg_flt_no, x.local_dep_dt, x.dtd, min(seats_avl) AS seats_avl
  FROM x JOIN seats USING (opg_flt_no, local_flt_dt, dtd) GROUP BY ALL
)
SELECT * FROM b LEFT JOIN g USING (opg_flt_no, local_dep_dt, dtd) LEFT JOIN p USING (opg_flt_no, local_dep_dt, dtd)
LEFT JOIN q USING (opg_flt_no, local_dep_dt, dtd)
"""
)


def pickup_forecast_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of each test flight and DTD by its bookings plus the usual remaining pickup of its route."""
    t = Tables(spark, base_dir)
    eligible = chronological_split(spark, base_dir).where("eligible")
    return fl.pickup_forecast_baseline(
        bk.held_bookings(t.booking_legs, t.booking_scores),
        fl.flown_pax(t.coupons, t.ticket_docs),
        bk.snapshot_days(t.booking_legs),
        short_haul_routes(t),
        eligible.select(F.col("local_flt_dt").alias("local_upl_dt"), "split"),
    )


PICKUP_FORECAST_BASELINE_SQL = (
    "WITH h AS (" + HELD_BOOKINGS_SQL + "), p AS (" + FLOWN_PAX_STAGING_SQL + "), s AS (" + CHRONOLOGICAL_SPLIT_SQL + """),
legs AS (
  SELECT DISTINCT local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, split
  FROM p JOIN s ON s.local_flt_dt = p.local_upl_dt AND s.eligible
  WHERE opg_aln_cd = 'ZX' AND cbn_cd IN ('C', 'M') AND EXISTS (SELECT 1 FROM station_pairs r
    WHERE r.dep_stn_cd = p.upl_stn_cd AND r.arr_stn_cd = p.dsg_stn_cd AND r.haul_cd = 'S')
), x AS (
  SELECT l.*, c.cbn_cd, CAST(d.dtd AS INTEGER) AS dtd, coalesce(h.psjs, 0) AS held, coalesce(p.pax, 0) AS flown
  FROM legs l CROSS JOIN (VALUES ('C'), ('M')) c(cbn_cd) CROSS JOIN (SELECT unnest(range(7, 43, 7)) AS dtd) d
  LEFT JOIN h ON h.snapshot_dt = l.local_upl_dt - CAST(d.dtd AS INTEGER) AND h.local_upl_dt = l.local_upl_dt
    AND h.opg_flt_no = l.opg_flt_no AND h.upl_stn_cd = l.upl_stn_cd AND h.dsg_stn_cd = l.dsg_stn_cd AND h.cbn_cd = c.cbn_cd
  LEFT JOIN p ON p.opg_aln_cd = 'ZX' AND p.local_upl_dt = l.local_upl_dt AND p.opg_flt_no = l.opg_flt_no
    AND p.upl_stn_cd = l.upl_stn_cd AND p.dsg_stn_cd = l.dsg_stn_cd AND p.cbn_cd = c.cbn_cd
  WHERE l.local_upl_dt - CAST(d.dtd AS INTEGER) IN (SELECT snapshot_dt FROM booking_legs)
), u AS (
  SELECT upl_stn_cd, dsg_stn_cd, cbn_cd, dtd, avg(flown - held) AS usual FROM x WHERE split = 'train' GROUP BY ALL
)
SELECT opg_flt_no, local_upl_dt, dtd, CAST(sum(held) AS BIGINT) AS held,
       CASE WHEN count(usual) = count(*) THEN sum(held + usual) END AS forecast, CAST(sum(flown) AS BIGINT) AS flown
FROM x LEFT JOIN u USING (upl_stn_cd, dsg_stn_cd, cbn_cd, dtd) WHERE split = 'test' GROUP BY opg_flt_no, local_upl_dt, dtd
"""
)
