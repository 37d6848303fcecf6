"""Jobs over flown coupons, ticket sales and operated legs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators import bookings as bk
from loadcurve.operators import flown as fl
from loadcurve.plans.bookings import HELD_BOOKINGS_SQL
from loadcurve.sources.staging import replace_days
from loadcurve.sources.tables import Tables, fresh_dir


def flown_pax_staging(
    spark: SparkSession,
    base_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Ticketed flown coupons and revenue per flight date, carrier, leg and cabin, staged.

    Only the flight dates of this run are replaced in the staged table: a
    further range adds to those staged before, and a rerun adds no rows.
    """
    t = Tables(spark, base_dir)
    df = fl.flown_pax(t.coupons, t.ticket_docs, start, end)
    key = ("local_upl_dt", "opg_aln_cd", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd")
    return replace_days(df, path or fresh_dir(spark, "flown_pax"), "local_upl_dt", key, "flown passengers")


FLOWN_PAX_STAGING_SQL = """
SELECT c.upl_dt AS local_upl_dt, c.opg_aln_cd, c.opg_flt_no, c.upl_stn_cd, c.dsg_stn_cd, c.opg_cbn_cd AS cbn_cd,
       CAST(sum(c.grs_rev_vlu - c.spc_vlu + c.yq_tax_vlu) AS DECIMAL(18,2)) AS net_yq_rev,
       count(*) AS pax
FROM coupons c JOIN ticket_docs d ON d.aln_no = c.aln_no AND d.prime_doc_id = c.prime_doc_id
  AND d.doc_typ_cd = 'TICKET'
WHERE c.rev_pax_ind = 'Y' AND c.cpn_usage_cd = 'T'
GROUP BY ALL
"""


def flown_capacity_staging(
    spark: SparkSession,
    base_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Seats and operational passengers of own passenger flights per GMT date, leg and cabin, staged."""
    t = Tables(spark, base_dir)
    df = fl.flown_capacity(t.operated_legs, start, end)
    key = ("gmt_flt_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd")
    return replace_days(df, path or fresh_dir(spark, "flown_capacity"), "gmt_flt_dt", key, "flown capacity")


FLOWN_CAPACITY_STAGING_SQL = """
SELECT flt_dt AS gmt_flt_dt, flt_no AS opg_flt_no, dep_stn_cd AS upl_stn_cd, arr_stn_cd AS dsg_stn_cd, cbn_cd,
       avl_seat_qty AS capacity, pax_qty AS op_flown_pax
FROM operated_legs
WHERE aln_des_cd = 'ZX' AND aln_co_no = 1 AND busn_typ = 'PAX' AND cbn_cd IN ('C', 'M')
"""


def last_year_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flown passengers of the same flight, stations and cabin 365 days earlier."""
    t = Tables(spark, base_dir)
    return fl.last_year_loads(fl.flown_pax(t.coupons, t.ticket_docs))


LAST_YEAR_LOADS_SQL = (
    "WITH f AS ("
    + FLOWN_PAX_STAGING_SQL
    + """), o AS (SELECT * FROM f WHERE opg_aln_cd = 'ZX')
SELECT o.local_upl_dt, CAST(o.local_upl_dt - INTERVAL 365 DAY AS DATE) AS local_upl_dt_hist, o.opg_flt_no,
       o.upl_stn_cd, o.dsg_stn_cd, o.cbn_cd, coalesce(p.pax, 0) AS psjs_ly
FROM o LEFT JOIN o p ON p.local_upl_dt = CAST(o.local_upl_dt - INTERVAL 365 DAY AS DATE)
  AND p.opg_flt_no = o.opg_flt_no AND p.upl_stn_cd = o.upl_stn_cd AND p.dsg_stn_cd = o.dsg_stn_cd
  AND p.cbn_cd = o.cbn_cd
"""
)


def flight_label(spark: SparkSession, base_dir: str, distinct_values: bool = False) -> DataFrame:
    """Training label per flight: passengers flown in cabins C and M together."""
    t = Tables(spark, base_dir)
    return fl.flight_label(fl.flown_pax(t.coupons, t.ticket_docs), distinct_values)


FLIGHT_LABEL_SQL = (
    "WITH f AS ("
    + FLOWN_PAX_STAGING_SQL
    + """)
SELECT opg_flt_no, local_upl_dt AS local_dep_dt,
       CAST(sum(CASE WHEN cbn_cd = 'C' THEN pax ELSE 0 END) + sum(CASE WHEN cbn_cd = 'M' THEN pax ELSE 0 END) AS DOUBLE) AS label
FROM f WHERE opg_aln_cd = 'ZX' AND cbn_cd IN ('C', 'M')
GROUP BY opg_flt_no, local_upl_dt
"""
)


def flown_load_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual seat factor per flown own flight: travelled passengers over seats."""
    t = Tables(spark, base_dir)
    return fl.flown_load_factors(fl.flown_capacity(t.operated_legs), fl.flown_pax(t.coupons, t.ticket_docs))


FLOWN_LOAD_FACTORS_SQL = (
    "WITH f AS ("
    + FLOWN_PAX_STAGING_SQL
    + "), cap AS ("
    + FLOWN_CAPACITY_STAGING_SQL
    + """), seats AS (
  SELECT opg_flt_no, gmt_flt_dt, CAST(sum(capacity) AS BIGINT) AS seats FROM cap GROUP BY ALL
), pax AS (
  SELECT opg_flt_no, local_upl_dt, sum(pax) AS pax FROM f
  WHERE opg_aln_cd = 'ZX' AND cbn_cd IN ('C', 'M') GROUP BY ALL
)
SELECT s.opg_flt_no, s.gmt_flt_dt, s.seats, CAST(coalesce(p.pax, 0) AS BIGINT) AS flown_pax,
       CASE WHEN s.seats = 0 THEN NULL ELSE coalesce(p.pax, 0) / s.seats END AS seat_factor
FROM seats s LEFT JOIN pax p ON p.opg_flt_no = s.opg_flt_no AND p.local_upl_dt = s.gmt_flt_dt
"""
)


def operational_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operational passenger count against ticketed flown coupons per leg and cabin."""
    t = Tables(spark, base_dir)
    return fl.operational_count_check(fl.flown_capacity(t.operated_legs), fl.flown_pax(t.coupons, t.ticket_docs))


OPERATIONAL_COUNT_CHECK_SQL = (
    "WITH f AS ("
    + FLOWN_PAX_STAGING_SQL
    + "), cap AS ("
    + FLOWN_CAPACITY_STAGING_SQL
    + """)
SELECT c.gmt_flt_dt, c.opg_flt_no, c.upl_stn_cd, c.dsg_stn_cd, c.cbn_cd, c.op_flown_pax AS op_pax,
       coalesce(f.pax, 0) AS coupon_pax, c.op_flown_pax - coalesce(f.pax, 0) AS diff
FROM cap c LEFT JOIN f ON f.opg_aln_cd = 'ZX' AND f.local_upl_dt = c.gmt_flt_dt AND f.opg_flt_no = c.opg_flt_no
  AND f.upl_stn_cd = c.upl_stn_cd AND f.dsg_stn_cd = c.dsg_stn_cd AND f.cbn_cd = c.cbn_cd
"""
)


def coupon_ticket_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flown coupons that the ticket join drops (no sale row) or counts more than once."""
    t = Tables(spark, base_dir)
    return fl.coupon_ticket_reconciliation(t.coupons, t.ticket_docs)


COUPON_TICKET_RECONCILIATION_SQL = """
SELECT c.aln_no, c.prime_doc_id, c.cpn_no, c.upl_dt, c.opg_flt_no,
       (SELECT count(*) FROM ticket_docs d WHERE d.aln_no = c.aln_no AND d.prime_doc_id = c.prime_doc_id
          AND d.doc_typ_cd = 'TICKET') AS n_docs
FROM coupons c
WHERE c.rev_pax_ind = 'Y' AND c.cpn_usage_cd = 'T' AND n_docs <> 1
"""


def show_up_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers held on departure day against passengers who travelled, per leg and cabin."""
    t = Tables(spark, base_dir)
    held = bk.held_bookings(t.booking_legs, t.booking_scores)
    return fl.show_up_rates(held, fl.flown_pax(t.coupons, t.ticket_docs))


def booking_curve_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean share of final flown passengers held at each DTD 0..42, by route group and cabin."""
    t = Tables(spark, base_dir)
    held = bk.held_bookings(t.booking_legs, t.booking_scores)
    return fl.booking_curve_profile(held, fl.flown_pax(t.coupons, t.ticket_docs), t.route_groups)


SHOW_UP_RATES_SQL = (
    "WITH held AS ("
    + HELD_BOOKINGS_SQL
    + "), f AS ("
    + FLOWN_PAX_STAGING_SQL
    + """), h0 AS (
  SELECT local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, psjs FROM held WHERE snapshot_dt = local_upl_dt
), o AS (SELECT local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, pax FROM f WHERE opg_aln_cd = 'ZX')
SELECT coalesce(h0.local_upl_dt, o.local_upl_dt) AS local_upl_dt, coalesce(h0.opg_flt_no, o.opg_flt_no) AS opg_flt_no,
       coalesce(h0.upl_stn_cd, o.upl_stn_cd) AS upl_stn_cd, coalesce(h0.dsg_stn_cd, o.dsg_stn_cd) AS dsg_stn_cd,
       coalesce(h0.cbn_cd, o.cbn_cd) AS cbn_cd, coalesce(h0.psjs, 0) AS held, coalesce(o.pax, 0) AS flown,
       CASE WHEN coalesce(h0.psjs, 0) = 0 THEN NULL ELSE coalesce(o.pax, 0) / h0.psjs END AS show_rate
FROM h0 FULL OUTER JOIN o ON h0.local_upl_dt = o.local_upl_dt AND h0.opg_flt_no = o.opg_flt_no
  AND h0.upl_stn_cd = o.upl_stn_cd AND h0.dsg_stn_cd = o.dsg_stn_cd AND h0.cbn_cd = o.cbn_cd
"""
)


BOOKING_CURVE_PROFILE_SQL = (
    "WITH held AS ("
    + HELD_BOOKINGS_SQL
    + "), f AS ("
    + FLOWN_PAX_STAGING_SQL
    + """), o AS (SELECT * FROM f WHERE opg_aln_cd = 'ZX' AND pax <> 0)
SELECT g.macro_group_nm, h.cbn_cd, CAST(h.local_upl_dt - h.snapshot_dt AS INTEGER) AS dtd,
       avg(h.psjs / o.pax) AS mean_share, count(*) AS n_legs
FROM held h JOIN o ON o.local_upl_dt = h.local_upl_dt AND o.opg_flt_no = h.opg_flt_no
  AND o.upl_stn_cd = h.upl_stn_cd AND o.dsg_stn_cd = h.dsg_stn_cd AND o.cbn_cd = h.cbn_cd
JOIN route_groups g ON g.dest = h.dsg_stn_cd
WHERE h.local_upl_dt - h.snapshot_dt BETWEEN 0 AND 42
GROUP BY ALL
"""
)


def short_haul_routes(t: Tables) -> DataFrame:
    """Station pairs of short-haul routes."""
    return t.station_pairs.where(F.col("haul_cd") == DEFAULTS.short_haul).select(
        F.col("dep_stn_cd").alias("upl_stn_cd"), F.col("arr_stn_cd").alias("dsg_stn_cd")
    )


def route_month_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers, revenue, seats and seat factor per short-haul route and month, beside the year before."""
    t = Tables(spark, base_dir)
    flown = fl.flown_pax(t.coupons, t.ticket_docs)
    return fl.route_month_results(fl.flown_capacity(t.operated_legs), flown, short_haul_routes(t))


ROUTE_MONTH_RESULTS_SQL = (
    "WITH p AS (" + FLOWN_PAX_STAGING_SQL + "), c AS (" + FLOWN_CAPACITY_STAGING_SQL + """),
r AS (SELECT dep_stn_cd AS upl_stn_cd, arr_stn_cd AS dsg_stn_cd FROM station_pairs WHERE haul_cd = 'S'),
pm AS (
  SELECT upl_stn_cd, dsg_stn_cd, CAST(date_trunc('month', local_upl_dt) AS DATE) AS month, sum(pax) AS flown_pax,
         sum(net_yq_rev) AS net_yq_rev
  FROM p SEMI JOIN r USING (upl_stn_cd, dsg_stn_cd) WHERE opg_aln_cd = 'ZX' AND cbn_cd IN ('C', 'M') GROUP BY ALL
), cm AS (
  SELECT upl_stn_cd, dsg_stn_cd, CAST(date_trunc('month', gmt_flt_dt) AS DATE) AS month, sum(capacity) AS seats,
         count(DISTINCT (opg_flt_no, gmt_flt_dt)) AS n_flights
  FROM c SEMI JOIN r USING (upl_stn_cd, dsg_stn_cd) GROUP BY ALL
), m AS (
  SELECT upl_stn_cd, dsg_stn_cd, month, coalesce(n_flights, 0) AS n_flights, CAST(coalesce(seats, 0) AS BIGINT) AS seats,
         CAST(coalesce(flown_pax, 0) AS BIGINT) AS flown_pax, net_yq_rev
  FROM pm FULL JOIN cm USING (upl_stn_cd, dsg_stn_cd, month)
)
SELECT m.*, m.flown_pax / nullif(m.seats, 0) AS seat_factor, y.seats AS seats_ly, y.flown_pax AS flown_pax_ly,
       y.net_yq_rev AS net_yq_rev_ly
FROM m LEFT JOIN m y ON y.upl_stn_cd = m.upl_stn_cd AND y.dsg_stn_cd = m.dsg_stn_cd
  AND y.month = CAST(m.month - INTERVAL 1 YEAR AS DATE)
"""
)
