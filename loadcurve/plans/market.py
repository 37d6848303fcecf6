"""Jobs over scraped fares and seat inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import market as mk
from loadcurve.sources.tables import Tables


def _route_fares(t: Tables) -> DataFrame:
    return mk.hub_route_fares(t.fare_obs, t.station_pairs)


def own_min_fare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest own fare per flight, route, departure and observation day on short-haul hub routes."""
    return mk.own_min_fare(_route_fares(Tables(spark, base_dir)))


def competitor_min_fare(spark: SparkSession, base_dir: str, per_carrier: bool = False) -> DataFrame:
    """Lowest competitor fare per route, departure and observation day (all competitors by default)."""
    return mk.competitor_min_fare(_route_fares(Tables(spark, base_dir)), per_carrier)


def fare_comparison_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own lowest fare beside the lowest competitor fare per own flight and DTD."""
    rf = _route_fares(Tables(spark, base_dir))
    return mk.fare_comparison(mk.own_min_fare(rf), mk.competitor_min_fare(rf))


def fare_position_by_dtd(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the own lowest fare sits from the lowest competitor fare, by route and DTD."""
    return mk.fare_position_by_dtd(fare_comparison_extract(spark, base_dir))


def seat_availability_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seats still for sale in the tracked class at checkpoints 0..90 days before each own flight."""
    return mk.seat_availability(Tables(spark, base_dir).seat_inventory)


ROUTE_FARES_SQL = """
SELECT f.* FROM fare_obs f
WHERE f.dep_dt BETWEEN DATE '2018-03-01' AND DATE '2020-02-01'
  AND (f.dep_stn_cd IN ('XHA', 'XHB') OR f.arr_stn_cd IN ('XHA', 'XHB'))
  AND EXISTS (SELECT 1 FROM station_pairs p WHERE p.dep_stn_cd = f.dep_stn_cd AND p.arr_stn_cd = f.arr_stn_cd
              AND p.haul_cd = 'S')
"""

OWN_MIN_FARE_SQL = (
    "WITH rf AS ("
    + ROUTE_FARES_SQL
    + """)
SELECT TRY_CAST(substr(split_part(flt_list_txt, '/', 1), 3) AS INTEGER) AS opg_flt_no,
       dep_stn_cd AS upl_stn_cd, arr_stn_cd AS dsg_stn_cd, dep_dt, dep_tm, observation_dt,
       CAST(dep_dt - observation_dt AS INTEGER) AS dtd, CAST(min(price_vlu) AS DECIMAL(18,2)) AS min_own_price
FROM rf WHERE aln_cd = 'ZX'
GROUP BY ALL
"""
)

COMPETITOR_MIN_FARE_SQL = (
    "WITH rf AS ("
    + ROUTE_FARES_SQL
    + """)
SELECT dep_stn_cd AS upl_stn_cd, arr_stn_cd AS dsg_stn_cd, dep_dt, observation_dt, CAST(NULL AS VARCHAR) AS aln_cd,
       CAST(min(price_vlu) AS DECIMAL(18,2)) AS min_comp_price
FROM rf WHERE aln_cd <> 'ZX'
GROUP BY dep_stn_cd, arr_stn_cd, dep_dt, observation_dt
"""
)

FARE_COMPARISON_EXTRACT_SQL = (
    "WITH o AS ("
    + OWN_MIN_FARE_SQL
    + "), c AS ("
    + COMPETITOR_MIN_FARE_SQL
    + """)
SELECT o.opg_flt_no, o.upl_stn_cd, o.dsg_stn_cd,
       CAST(o.dep_dt AS TIMESTAMP) + to_seconds(o.dep_tm) AS sched_dep_tm, o.dtd, o.min_own_price, c.min_comp_price
FROM o LEFT JOIN c ON c.upl_stn_cd = o.upl_stn_cd AND c.dsg_stn_cd = o.dsg_stn_cd AND c.dep_dt = o.dep_dt
  AND c.observation_dt = o.observation_dt
"""
)

FARE_POSITION_BY_DTD_SQL = (
    "WITH x AS ("
    + FARE_COMPARISON_EXTRACT_SQL
    + """)
SELECT upl_stn_cd, dsg_stn_cd, dtd, avg(CAST(min_own_price - min_comp_price AS DOUBLE)) AS mean_diff,
       avg(CASE WHEN min_own_price - min_comp_price < 0 THEN 1.0 ELSE 0.0 END) AS share_cheaper, count(*) AS n
FROM x WHERE min_own_price IS NOT NULL AND min_comp_price IS NOT NULL
GROUP BY ALL
"""
)

SEAT_AVAILABILITY_EXTRACT_SQL = """
SELECT i.inventory_flt_no AS opg_flt_no, i.local_flt_dt, CAST(c.dtd AS INTEGER) AS dtd, i.seats_avl_qty AS seats_avl
FROM seat_inventory i JOIN (SELECT unnest(range(0, 91)) AS dtd) c
  ON i.eff_dt <= CAST(i.local_flt_dt - to_days(CAST(c.dtd AS INTEGER)) AS DATE)
 AND CAST(i.local_flt_dt - to_days(CAST(c.dtd AS INTEGER)) AS DATE) < i.exp_dt
WHERE i.inventory_carrier_cd = 'ZX' AND i.seg_or_leg_cd = 'S' AND i.cls_cd = 'X' AND i.sub_cls_cd = 7
  AND i.local_flt_dt BETWEEN DATE '2018-03-01' AND DATE '2020-03-31'
  AND (i.inventory_flt_no BETWEEN 300 AND 1999 OR i.inventory_flt_no BETWEEN 2500 AND 2999)
"""
