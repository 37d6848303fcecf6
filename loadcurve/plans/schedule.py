"""Jobs that stage the schedule and capacity and read capacity as of each snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators import schedule as sch
from loadcurve.sources.staging import replace_checked, replace_days
from loadcurve.sources.tables import Tables, fresh_dir


SCHEDULE_KEY = ("snapshot_dt", "local_flt_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "sched_dep_tm")


def route_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct own scheduled leg with its hub, outstation and haul class."""
    t = Tables(spark, base_dir)
    return sch.route_attach(t.schedule_versions, t.station_pairs)


ROUTE_ATTACH_SQL = """
WITH legs AS (
  SELECT DISTINCT operating_flt_no AS opg_flt_no, local_flt_dt, dep_stn_cd AS upl_stn_cd, arr_stn_cd AS dsg_stn_cd
  FROM schedule_versions WHERE operating_airline_cd = 'ZX'
)
SELECT l.*, p.hub_stn_cd, p.oer_stn_cd, p.haul_cd
FROM legs l LEFT JOIN station_pairs p ON p.dep_stn_cd = l.upl_stn_cd AND p.arr_stn_cd = l.dsg_stn_cd
"""


def staged_schedule(t: Tables, snap_from=None, snap_to=None, lo=DEFAULTS.dtd_lo, hi=DEFAULTS.dtd_hi) -> DataFrame:
    return sch.schedule_staging(t.schedule_versions, t.leg_control, t.station_pairs, snap_from, snap_to, lo, hi)


def staged_capacity(t: Tables, dep_from=None, dep_to=None) -> DataFrame:
    return sch.capacity_staging(t.capacity_versions, t.leg_control, dep_from, dep_to)


def schedule_staging(
    spark: SparkSession,
    base_dir: str,
    snap_from: dt.date | str | None = None,
    snap_to: dt.date | str | None = None,
    lo: int = DEFAULTS.dtd_lo,
    hi: int = DEFAULTS.dtd_hi,
    path: str | None = None,
) -> DataFrame:
    """Own commercial legs per snapshot day departing lo..hi days later, staged and returned.

    Only the snapshot days of this run are replaced in the staged table: a
    further range adds to those staged before, and a rerun adds no rows.
    """
    t = Tables(spark, base_dir)
    df = staged_schedule(t, snap_from, snap_to, lo, hi)
    path = path or fresh_dir(spark, "schedule_staging")
    return replace_days(df, path, "snapshot_dt", SCHEDULE_KEY, "schedule staging")


SCHEDULE_STAGING_SQL = """
WITH v AS (
  SELECT * FROM schedule_versions
  WHERE operating_airline_cd = 'ZX' AND service_typ = 'J' AND trim(operating_sfx_cd) IN ('', 'Z')
), days AS (
  SELECT DISTINCT CAST(d AS DATE) AS snapshot_dt FROM
    (SELECT unnest(generate_series(min(effective_dt), max(sched_dep_dt), INTERVAL 1 DAY)) AS d FROM v)
), ctl AS (
  SELECT DISTINCT mktg_flt_no, local_upl_dt, upl_stn_cd, dsg_stn_cd FROM leg_control
  WHERE mktg_aln_cd = 'ZX' AND or_inv_cntrl_ind = 1
)
SELECT DISTINCT d.snapshot_dt, v.local_flt_dt, v.sched_dep_dt AS local_dep_dt, v.gmt_flt_dt, v.sched_dep_tm,
       CAST(dayofweek(v.local_flt_dt) + 1 AS INTEGER) AS dow_no, v.operating_flt_no AS opg_flt_no,
       v.dep_stn_cd AS upl_stn_cd, v.arr_stn_cd AS dsg_stn_cd, p.haul_cd, p.hub_stn_cd, p.oer_stn_cd
FROM v JOIN days d ON d.snapshot_dt BETWEEN v.effective_dt AND v.expiry_dt
  AND v.sched_dep_dt BETWEEN CAST(d.snapshot_dt + INTERVAL 7 DAY AS DATE) AND CAST(d.snapshot_dt + INTERVAL 42 DAY AS DATE)
JOIN ctl c ON c.mktg_flt_no = v.operating_flt_no AND c.local_upl_dt = v.sched_dep_dt
  AND c.upl_stn_cd = v.dep_stn_cd AND c.dsg_stn_cd = v.arr_stn_cd
LEFT JOIN station_pairs p ON p.dep_stn_cd = v.dep_stn_cd AND p.arr_stn_cd = v.arr_stn_cd
"""


def capacity_staging(
    spark: SparkSession,
    base_dir: str,
    dep_from: dt.date | str | None = None,
    dep_to: dt.date | str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Controlling capacity version per own leg, cabin and validity interval.

    The result replaces the staged capacity table only after its seven-column
    key is checked unique; the departure range defaults to the whole table.
    """
    t = Tables(spark, base_dir)
    df = staged_capacity(t, dep_from, dep_to)
    path = path or fresh_dir(spark, "capacity_staging")
    return replace_checked(df, path, list(sch.CAPACITY_KEY), "capacity staging")


CAPACITY_STAGING_SQL = """
WITH ctl AS (
  SELECT DISTINCT mktg_flt_no, local_upl_dt, upl_stn_cd, dsg_stn_cd FROM leg_control
  WHERE mktg_aln_cd = 'ZX' AND or_inv_cntrl_ind = 1
), c AS (
  SELECT v.sched_dep_dt AS local_upl_dt, v.operating_flt_no AS opg_flt_no, v.dep_stn_cd AS upl_stn_cd,
         v.arr_stn_cd AS dsg_stn_cd, v.cabin_cd AS cbn_cd, v.effective_dt, v.expiry_dt,
         trim(v.operating_sfx_cd) AS sfx, v.capacity_qty AS capacity
  FROM capacity_versions v
  WHERE v.operating_airline_cd = 'ZX' AND EXISTS (SELECT 1 FROM ctl WHERE ctl.mktg_flt_no = v.operating_flt_no
    AND ctl.local_upl_dt = v.sched_dep_dt AND ctl.upl_stn_cd = v.dep_stn_cd AND ctl.dsg_stn_cd = v.arr_stn_cd)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd,
                                            effective_dt, expiry_dt ORDER BY sfx, capacity) AS rn
  FROM c
)
SELECT local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, effective_dt, expiry_dt, capacity
FROM r WHERE rn = 1 AND sfx IN ('', 'Z')
"""


def capacity_as_of(
    spark: SparkSession,
    base_dir: str,
    snap_from: dt.date | str | None = None,
    snap_to: dt.date | str | None = None,
    lo: int = DEFAULTS.dtd_lo,
    hi: int = DEFAULTS.dtd_hi,
) -> DataFrame:
    """Capacity per cabin of each staged schedule leg on each snapshot day."""
    t = Tables(spark, base_dir)
    return sch.capacity_as_of(staged_schedule(t, snap_from, snap_to, lo, hi), staged_capacity(t))


CAPACITY_AS_OF_SQL = (
    "WITH s AS ("
    + SCHEDULE_STAGING_SQL
    + "), c AS ("
    + CAPACITY_STAGING_SQL
    + """)
SELECT DISTINCT s.snapshot_dt, s.local_dep_dt, s.opg_flt_no, s.upl_stn_cd, s.dsg_stn_cd, c.cbn_cd, c.capacity
FROM s JOIN c ON s.local_dep_dt = c.local_upl_dt AND s.opg_flt_no = c.opg_flt_no
  AND s.upl_stn_cd = c.upl_stn_cd AND s.dsg_stn_cd = c.dsg_stn_cd
  AND s.snapshot_dt BETWEEN c.effective_dt AND c.expiry_dt
"""
)
