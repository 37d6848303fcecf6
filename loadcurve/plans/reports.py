"""Reports on bookings to come: aircraft changes, pace against last year, cancellations and gaps in a model's inputs."""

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
from loadcurve.plans.bookings import HELD_BOOKINGS_SQL
from loadcurve.plans.flights import COMPLETE_FLIGHTS_SQL
from loadcurve.plans.flown import FLIGHT_LABEL_SQL, FLOWN_PAX_STAGING_SQL
from loadcurve.plans.market import FARE_COMPARISON_EXTRACT_SQL, SEAT_AVAILABILITY_EXTRACT_SQL
from loadcurve.plans.panel import PRIOR_YEAR_HELD_SQL
from loadcurve.plans.schedule import CAPACITY_AS_OF_SQL, CAPACITY_STAGING_SQL, SCHEDULE_STAGING_SQL, staged_capacity, staged_schedule
from loadcurve.sources.staging import stored
from loadcurve.sources.tables import Tables


def aircraft_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of a flight's seats before departure, and the booked passengers who no longer fit."""
    t = Tables(spark, base_dir)
    changes = stored(sch.capacity_changes(staged_capacity(t)), "capacity-changes")
    return bk.passengers_over_capacity(changes, t.booking_legs)


AIRCRAFT_CHANGES_SQL = (
    "WITH c AS (" + CAPACITY_STAGING_SQL + "), h AS (" + HELD_BOOKINGS_SQL + """), x AS (
  SELECT local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, capacity,
         unnest(generate_series(effective_dt, least(expiry_dt, local_upl_dt), INTERVAL 1 DAY)) AS day
  FROM c
), d AS (
  SELECT local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, CAST(day AS DATE) AS day, min(capacity) AS capacity
  FROM x GROUP BY ALL
), y AS (
  SELECT n.local_upl_dt, n.opg_flt_no, n.upl_stn_cd, n.dsg_stn_cd, n.cbn_cd, n.day AS change_dt, o.capacity AS old_capacity,
         n.capacity AS new_capacity,
         CASE WHEN n.day IN (SELECT snapshot_dt FROM booking_legs) THEN coalesce(h.psjs, 0) END AS held_psjs
  FROM d n JOIN d o ON o.day = n.day - 1 AND o.local_upl_dt = n.local_upl_dt AND o.opg_flt_no = n.opg_flt_no
    AND o.upl_stn_cd = n.upl_stn_cd AND o.dsg_stn_cd = n.dsg_stn_cd AND o.cbn_cd = n.cbn_cd
  LEFT JOIN h ON h.snapshot_dt = n.day AND h.local_upl_dt = n.local_upl_dt AND h.opg_flt_no = n.opg_flt_no
    AND h.upl_stn_cd = n.upl_stn_cd AND h.dsg_stn_cd = n.dsg_stn_cd AND h.cbn_cd = n.cbn_cd
  WHERE o.capacity <> n.capacity
)
SELECT *, CASE WHEN held_psjs > new_capacity THEN held_psjs - new_capacity WHEN held_psjs IS NOT NULL THEN 0 END AS over_psjs FROM y
"""
)


def booking_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the passengers booked at each lead time are still booked on departure day, per cabin."""
    return bk.booking_survival(Tables(spark, base_dir).booking_legs)


BOOKING_SURVIVAL_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM booking_legs
  WHERE leg_operating_airline_cd = 'ZX' AND bkg_cabin_cd IS NOT NULL AND snapshot_dt <= leg_local_uplift_dt
), b AS (
  SELECT *, min(snapshot_dt) OVER (PARTITION BY bkg_order_id, leg_operating_flt_no, leg_local_uplift_dt, leg_uplift_stn_cd,
                                   leg_discharge_stn_cd, bkg_cabin_cd) AS booked_dt
  FROM r
), g AS (
  SELECT bkg_cabin_cd AS cbn_cd, CAST(leg_local_uplift_dt - booked_dt AS INTEGER) AS lead,
         sum(pax_qty) FILTER (snapshot_dt = booked_dt) AS booked, sum(pax_qty) FILTER (snapshot_dt = leg_local_uplift_dt) AS kept
  FROM b WHERE booked_dt > (SELECT min(snapshot_dt) FROM booking_legs)
    AND leg_local_uplift_dt IN (SELECT snapshot_dt FROM booking_legs)
  GROUP BY bkg_order_id, leg_operating_flt_no, leg_local_uplift_dt, leg_uplift_stn_cd, leg_discharge_stn_cd, bkg_cabin_cd, booked_dt
)
SELECT cbn_cd, lead, count(*) AS n_bookings, CAST(sum(booked) AS BIGINT) AS booked_psjs,
       CAST(coalesce(sum(kept), 0) AS BIGINT) AS kept_psjs,
       coalesce(sum(kept), 0) / nullif(CAST(sum(booked) AS DOUBLE), 0) AS share_kept
FROM g GROUP BY cbn_cd, lead
"""


def last_pace_day(bookings: DataFrame, hi: int = DEFAULTS.dtd_hi) -> dt.date:
    """The latest snapshot day at least ``hi`` days before the last departure booked."""
    last = bookings.agg(F.max("leg_local_uplift_dt")).first()[0]
    day = None if last is None else bookings.where(F.col("snapshot_dt") <= F.lit(last - dt.timedelta(days=hi))).agg(F.max("snapshot_dt")).first()[0]
    if day is None:
        raise ValueError(f"no snapshot lies {hi} days before the last departure")
    return day


def booking_pace(spark: SparkSession, base_dir: str, day: dt.date | None = None, hi: int = DEFAULTS.dtd_hi) -> DataFrame:
    """Every flight departing up to ``hi`` days after ``day``: bookings, last year's at the same point and what flew then.

    By default ``day`` is the latest snapshot with a full period of departures after it. Only the bookings
    of that snapshot and of the one a year earlier are read.
    """
    t = Tables(spark, base_dir)
    day = day or last_pace_day(t.booking_legs, hi)
    cap = staged_capacity(t)
    read = t.booking_legs.where(F.col("snapshot_dt").isin(day, day - dt.timedelta(days=DEFAULTS.hist_offset_days)))
    return pn.booking_pace(
        sch.capacity_as_of(staged_schedule(t, day, day, 1, hi), cap),
        bk.held_bookings(read, t.booking_scores),
        bk.snapshot_days(read),
        cap,
        fl.own_flown_pax(fl.flown_pax(t.coupons, t.ticket_docs)),
    )


def _from_tomorrow(sql: str) -> str:
    """The SQL with departures from the day after the snapshot instead of a week after it."""
    return sql.replace("d.snapshot_dt + INTERVAL 7 DAY", "d.snapshot_dt + INTERVAL 1 DAY")


BOOKING_PACE_SQL = (
    "WITH a AS (" + _from_tomorrow(CAPACITY_AS_OF_SQL) + "), y AS (" + _from_tomorrow(PRIOR_YEAR_HELD_SQL) + "), h AS ("
    + HELD_BOOKINGS_SQL + "), f AS (" + FLOWN_PAX_STAGING_SQL + """), p AS (
  SELECT max(snapshot_dt) AS day FROM booking_legs WHERE snapshot_dt <= (SELECT max(leg_local_uplift_dt) FROM booking_legs) - 42
), n AS (SELECT count(*) > 0 AS taken FROM booking_legs WHERE snapshot_dt = (SELECT day - 365 FROM p))
SELECT a.local_dep_dt, a.opg_flt_no, a.upl_stn_cd, a.dsg_stn_cd, a.cbn_cd, a.capacity, coalesce(h.psjs, 0) AS held_psjs,
       coalesce(h.net_rev_otx, 0) AS net_rev_otx, y.capacity_ly,
       CASE WHEN n.taken AND y.capacity_ly IS NOT NULL THEN coalesce(l.psjs, 0) END AS held_psjs_ly,
       CASE WHEN n.taken AND y.capacity_ly IS NOT NULL THEN coalesce(l.net_rev_otx, 0) END AS net_rev_otx_ly,
       coalesce(f.pax, 0) AS flown_pax_ly
FROM a JOIN p ON a.snapshot_dt = p.day CROSS JOIN n
JOIN y USING (snapshot_dt, local_dep_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd)
LEFT JOIN h ON h.snapshot_dt = a.snapshot_dt AND h.local_upl_dt = a.local_dep_dt AND h.opg_flt_no = a.opg_flt_no
  AND h.upl_stn_cd = a.upl_stn_cd AND h.dsg_stn_cd = a.dsg_stn_cd AND h.cbn_cd = a.cbn_cd
LEFT JOIN h l ON l.snapshot_dt = a.snapshot_dt - 365 AND l.local_upl_dt = a.local_dep_dt - 365 AND l.opg_flt_no = a.opg_flt_no
  AND l.upl_stn_cd = a.upl_stn_cd AND l.dsg_stn_cd = a.dsg_stn_cd AND l.cbn_cd = a.cbn_cd
LEFT JOIN f ON f.opg_aln_cd = 'ZX' AND f.local_upl_dt = a.local_dep_dt - 365 AND f.opg_flt_no = a.opg_flt_no
  AND f.upl_stn_cd = a.upl_stn_cd AND f.dsg_stn_cd = a.dsg_stn_cd AND f.cbn_cd = a.cbn_cd
"""
)


def flight_input_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which inputs each complete flight really has at each point before departure, so gaps can be mended at the source."""
    t = Tables(spark, base_dir)
    cap = staged_capacity(t)
    legs = sch.scheduled_capacity(staged_schedule(t), cap)
    legs = stored(legs.select(*sch.CAPACITY_AS_OF_COLUMNS, "local_flt_dt", "haul_cd").distinct(), "dated-capacity")
    short = legs.where(F.col("haul_cd") == DEFAULTS.short_haul).select(*sch.CAPACITY_AS_OF_COLUMNS).distinct()
    route_fares = mk.hub_route_fares(t.fare_obs, t.station_pairs)
    return fo.input_coverage(
        fo.complete_flights(fo.with_dtd(short), DEFAULTS.dtd_grid),
        pn.prior_year_capacity(legs, cap),
        bk.snapshot_days(t.booking_legs),
        mk.fare_comparison(mk.own_min_fare(route_fares), mk.competitor_min_fare(route_fares)),
        mk.seat_availability(t.seat_inventory),
        t.route_groups,
        fl.flight_label(fl.flown_pax(t.coupons, t.ticket_docs)),
    )


FLIGHT_INPUT_COVERAGE_SQL = (
    "WITH f AS (" + COMPLETE_FLIGHTS_SQL + "), y AS (" + PRIOR_YEAR_HELD_SQL + "), s AS (" + SCHEDULE_STAGING_SQL
    + "), fares AS (" + FARE_COMPARISON_EXTRACT_SQL + "), seats AS (" + SEAT_AVAILABILITY_EXTRACT_SQL + "), l AS ("
    + FLIGHT_LABEL_SQL + """), p AS (
  SELECT opg_flt_no, local_dep_dt, CAST(dtd AS INTEGER) AS dtd, local_dep_dt - CAST(dtd AS INTEGER) AS snapshot_dt
  FROM f, (SELECT unnest(range(7, 43, 7)) AS dtd)
), ly AS (
  SELECT opg_flt_no, local_dep_dt, snapshot_dt, bool_and(capacity_ly IS NOT NULL) AS ok FROM y GROUP BY ALL
), fare AS (
  SELECT opg_flt_no, CAST(sched_dep_tm AS DATE) AS local_dep_dt, dtd, count(min_own_price) > 0 AS own, count(min_comp_price) > 0 AS comp
  FROM fares GROUP BY ALL
), seat AS (
  SELECT DISTINCT s.opg_flt_no, s.local_dep_dt, s.snapshot_dt
  FROM s JOIN seats a ON a.opg_flt_no = s.opg_flt_no AND a.local_flt_dt = s.local_flt_dt AND a.dtd = s.local_dep_dt - s.snapshot_dt
), grp AS (SELECT DISTINCT opg_flt_no, local_dep_dt FROM y JOIN route_groups ON dest = dsg_stn_cd),
n AS (
  SELECT p.opg_flt_no, p.local_dep_dt,
         CAST(count(*) FILTER (p.snapshot_dt IN (SELECT snapshot_dt FROM booking_legs)) AS INTEGER) AS n_snapshots,
         CAST(count(*) FILTER (ly.ok) AS INTEGER) AS n_last_year, CAST(count(*) FILTER (fare.own) AS INTEGER) AS n_own_fare,
         CAST(count(*) FILTER (fare.comp) AS INTEGER) AS n_comp_fare, count(seat.opg_flt_no) AS n_seats
  FROM p LEFT JOIN ly USING (opg_flt_no, local_dep_dt, snapshot_dt) LEFT JOIN fare USING (opg_flt_no, local_dep_dt, dtd)
  LEFT JOIN seat ON seat.opg_flt_no = p.opg_flt_no AND seat.local_dep_dt = p.local_dep_dt AND seat.snapshot_dt = p.snapshot_dt
  GROUP BY ALL
), x AS (
  SELECT n.*, grp.opg_flt_no IS NOT NULL AS has_group, l.label IS NOT NULL AS flown
  FROM n LEFT JOIN grp ON grp.opg_flt_no = n.opg_flt_no AND grp.local_dep_dt = n.local_dep_dt
  LEFT JOIN l ON l.opg_flt_no = n.opg_flt_no AND l.local_dep_dt = n.local_dep_dt
)
SELECT *, has_group AND flown AND least(n_snapshots, n_last_year, n_own_fare, n_comp_fare, n_seats) = 6 AS usable FROM x
"""
)
