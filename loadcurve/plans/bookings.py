"""Jobs over the booking snapshot table.

Each job takes a Spark session and the folder holding the source tables, and
returns a DataFrame. The SQL constants beside them state the same result in
plain join form for DuckDB; the tests run both and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators import bookings as bk
from loadcurve.operators import calendar as cal
from loadcurve.operators.panel import downsample_dtd as thin_dtd
from loadcurve.sources.staging import add_load, loaded_rows, stored
from loadcurve.sources.tables import Tables, fresh_dir


def held_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held passengers and net revenue per snapshot day, leg and cabin, business and leisure."""
    t = Tables(spark, base_dir)
    return bk.held_bookings(t.booking_legs, t.booking_scores)


HELD_BOOKINGS_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM booking_legs
  WHERE leg_operating_airline_cd = 'ZX' AND bkg_cabin_cd IS NOT NULL
), scored AS (
  SELECT r.*, coalesce(s.bus_leis_score > 0.5, false) AS is_bus,
         coalesce(r.rev_gross_vlu, 0) - coalesce(r.rev_spc_vlu, 0)
           - coalesce(r.rev_commission_vlu, 0) + coalesce(r.yq_tax_vlu, 0) AS net
  FROM rows r LEFT JOIN booking_scores s ON r.bkg_order_id = s.bkg_order_id
)
SELECT snapshot_dt, leg_local_uplift_dt AS local_upl_dt, leg_operating_flt_no AS opg_flt_no,
       leg_uplift_stn_cd AS upl_stn_cd, leg_discharge_stn_cd AS dsg_stn_cd, bkg_cabin_cd AS cbn_cd,
       CAST(sum(CASE WHEN is_bus THEN net ELSE 0 END) AS DECIMAL(18,2)) AS bus_rev_otx,
       CAST(sum(CASE WHEN NOT is_bus THEN net ELSE 0 END) AS DECIMAL(18,2)) AS leis_rev_otx,
       CAST(sum(net) AS DECIMAL(18,2)) AS net_rev_otx,
       CAST(sum(CASE WHEN is_bus THEN pax_qty ELSE 0 END) AS BIGINT) AS bus_psjs,
       CAST(sum(CASE WHEN NOT is_bus THEN pax_qty ELSE 0 END) AS BIGINT) AS leis_psjs,
       CAST(sum(pax_qty) AS BIGINT) AS psjs
FROM scored
GROUP BY ALL
"""


def snapshot_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest departure held per snapshot day (booking table read as the held table)."""
    t = Tables(spark, base_dir)
    return bk.snapshot_coverage(t.booking_legs)


SNAPSHOT_COVERAGE_SQL = """
SELECT snapshot_dt, min(leg_local_uplift_dt) AS min_dep_dt, max(leg_local_uplift_dt) AS max_dep_dt,
       count(*) AS n_rows
FROM booking_legs WHERE leg_operating_airline_cd = 'ZX'
GROUP BY snapshot_dt
"""


def own_departure_period(bookings: DataFrame, carrier: str = DEFAULTS.carrier) -> tuple[dt.date, dt.date]:
    """First and last own departure date in the booking table (one small aggregate)."""
    row = (
        bookings.where(F.col("leg_operating_airline_cd") == carrier)
        .agg(F.min("leg_local_uplift_dt").alias("a"), F.max("leg_local_uplift_dt").alias("b"))
        .first()
    )
    return row["a"], row["b"]


def backfill_ranges(
    spark: SparkSession,
    base_dir: str,
    period: tuple[dt.date, dt.date] | None = None,
    lo: int = DEFAULTS.dtd_lo,
    hi: int = DEFAULTS.dtd_hi,
    lookback: int = DEFAULTS.lookback_days,
) -> DataFrame:
    """Departure ranges still to load per needed snapshot, against what the booking table holds.

    ``period`` is the first and last departure to model; by default the
    whole span of own departures in the table.
    """
    t = Tables(spark, base_dir)
    if period is None:
        period = own_departure_period(t.booking_legs)
    needed = cal.required_snapshots(spark, cal.snapshot_ranges(period[0], period[1], lo, hi, lookback))
    wanted = cal.wanted_departures(needed, lo, hi, lookback)
    return cal.backfill_ranges(wanted, bk.snapshot_coverage(t.booking_legs))


BACKFILL_RANGES_SQL = """
WITH period AS (
  SELECT min(leg_local_uplift_dt) AS a, max(leg_local_uplift_dt) AS b
  FROM booking_legs WHERE leg_operating_airline_cd = 'ZX'
), needed AS (
  SELECT DISTINCT CAST(d AS DATE) AS snapshot_dt FROM period,
    (SELECT unnest(generate_series(a - INTERVAL 70 DAY, b - INTERVAL 7 DAY, INTERVAL 1 DAY)) AS d FROM period)
  UNION
  SELECT DISTINCT CAST(d AS DATE) FROM period,
    (SELECT unnest(generate_series(a - INTERVAL 435 DAY, b - INTERVAL 365 DAY, INTERVAL 1 DAY)) AS d FROM period)
), wanted AS (
  SELECT snapshot_dt, CAST(snapshot_dt + INTERVAL 0 DAY AS DATE) AS want_from,
         CAST(snapshot_dt + INTERVAL 70 DAY AS DATE) AS want_to FROM needed
), cov AS (
  SELECT snapshot_dt, min(leg_local_uplift_dt) AS mn, max(leg_local_uplift_dt) AS mx
  FROM booking_legs WHERE leg_operating_airline_cd = 'ZX' GROUP BY snapshot_dt
)
SELECT w.snapshot_dt, w.want_from AS from_dt, w.want_to AS to_dt
FROM wanted w LEFT JOIN cov c USING (snapshot_dt) WHERE c.mn IS NULL
UNION ALL
SELECT w.snapshot_dt, w.want_from, CAST(c.mn - INTERVAL 1 DAY AS DATE)
FROM wanted w JOIN cov c USING (snapshot_dt) WHERE c.mn > w.want_from
UNION ALL
SELECT w.snapshot_dt, CAST(c.mx + INTERVAL 1 DAY AS DATE), w.want_to
FROM wanted w JOIN cov c USING (snapshot_dt) WHERE c.mx < w.want_to
"""


def load_held_snapshots(
    spark: SparkSession,
    bookings: DataFrame,
    scores: DataFrame,
    staging_path: str,
    period: tuple[dt.date, dt.date],
    lo: int = DEFAULTS.dtd_lo,
    hi: int = DEFAULTS.dtd_hi,
    lookback: int = DEFAULTS.lookback_days,
) -> int:
    """Stage held bookings for the snapshots a period needs, adding only what is missing.

    Reads the coverage of the staging table, turns it into per-snapshot
    departure ranges still to load, aggregates only booking rows inside those
    ranges, drops any group the table already holds and adds the rest as one load,
    partitioned by snapshot day. Readers see the table as it was until the load is whole.
    What a stopped load wrote is never seen, and a damaged day is
    loaded again from the start, so nothing is missing or added twice.
    Ranges that coverage cannot close (only the two ends of a snapshot's loaded
    departures are extended) are read again, and the anti-join on the key drops
    what is already staged. Returns the number of ranges that were read.
    """
    existing = loaded_rows(spark, staging_path, "snapshot_dt")
    needed = cal.required_snapshots(spark, cal.snapshot_ranges(period[0], period[1], lo, hi, lookback))
    wanted = cal.wanted_departures(needed, lo, hi, lookback)
    if existing is None:
        coverage = spark.createDataFrame([], "snapshot_dt date, min_dep_dt date, max_dep_dt date")
    else:
        coverage = existing.groupBy("snapshot_dt").agg(
            F.min("local_upl_dt").alias("min_dep_dt"), F.max("local_upl_dt").alias("max_dep_dt")
        )
    ranges = stored(cal.backfill_ranges(wanted, coverage), "backfill-ranges")
    n_ranges = ranges.count()
    if n_ranges == 0:
        return 0
    # The ranges are one or two per needed snapshot day: bounded by the calendar.
    rng = F.broadcast(ranges.withColumnRenamed("snapshot_dt", "_s"))
    # Picked before copies are removed and scores joined, so that only these rows are shuffled.
    missing = bookings.join(
        rng,
        (F.col("snapshot_dt") == F.col("_s")) & F.col("leg_local_uplift_dt").between(F.col("from_dt"), F.col("to_dt")),
        "left_semi",
    )
    new = bk.held_sums(bk.scored_booking_rows(missing, scores))
    if existing is not None:
        new = new.join(existing.select(*bk.HELD_KEY), list(bk.HELD_KEY), "left_anti")
    add_load(new, staging_path, "snapshot_dt", bk.HELD_KEY, "held staging", existing)
    return n_ranges


def held_snapshot_load(
    spark: SparkSession,
    base_dir: str,
    period: tuple[dt.date, dt.date] | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Incrementally stage held bookings for a period's snapshots; returns the staged table.

    By default the period is the whole span of own departures and the table
    goes to a new folder under the shared checkpoint folder.
    """
    t = Tables(spark, base_dir)
    if period is None:
        period = own_departure_period(t.booking_legs)
    if staging_path is None:
        staging_path = fresh_dir(spark, "held_staging")
    load_held_snapshots(spark, t.booking_legs, t.booking_scores, staging_path, period)
    return loaded_rows(spark, staging_path, "snapshot_dt").select(*bk.HELD_KEY, "bus_rev_otx", "leis_rev_otx", "net_rev_otx",
                                                    "bus_psjs", "leis_psjs", "psjs")


HELD_SNAPSHOT_LOAD_SQL = (
    """
WITH held AS ("""
    + HELD_BOOKINGS_SQL
    + """), period AS (
  SELECT min(leg_local_uplift_dt) AS a, max(leg_local_uplift_dt) AS b
  FROM booking_legs WHERE leg_operating_airline_cd = 'ZX'
), needed AS (
  SELECT DISTINCT CAST(d AS DATE) AS snapshot_dt FROM
    (SELECT unnest(generate_series(a - INTERVAL 70 DAY, b - INTERVAL 7 DAY, INTERVAL 1 DAY)) AS d FROM period)
  UNION
  SELECT DISTINCT CAST(d AS DATE) FROM
    (SELECT unnest(generate_series(a - INTERVAL 435 DAY, b - INTERVAL 365 DAY, INTERVAL 1 DAY)) AS d FROM period)
)
SELECT h.* FROM held h JOIN needed n USING (snapshot_dt)
WHERE h.local_upl_dt BETWEEN h.snapshot_dt AND CAST(h.snapshot_dt + INTERVAL 70 DAY AS DATE)
"""
)


def booking_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly and four-weekly pickup per snapshot, flight date, leg and cabin."""
    t = Tables(spark, base_dir)
    held = bk.held_bookings(t.booking_legs, t.booking_scores)
    return bk.booking_pickup(held, t.booking_legs)


BOOKING_PICKUP_SQL = (
    """
WITH held AS ("""
    + HELD_BOOKINGS_SQL
    + """), days AS (SELECT DISTINCT snapshot_dt FROM booking_legs),
keys AS (
  SELECT snapshot_dt, local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd FROM held
  UNION
  SELECT CAST(h.snapshot_dt + INTERVAL 7 DAY AS DATE), local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd
  FROM held h JOIN days d ON d.snapshot_dt = CAST(h.snapshot_dt + INTERVAL 7 DAY AS DATE)
  WHERE CAST(h.snapshot_dt + INTERVAL 7 DAY AS DATE) <= h.local_upl_dt
  UNION
  SELECT CAST(h.snapshot_dt + INTERVAL 28 DAY AS DATE), local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd
  FROM held h JOIN days d ON d.snapshot_dt = CAST(h.snapshot_dt + INTERVAL 28 DAY AS DATE)
  WHERE CAST(h.snapshot_dt + INTERVAL 28 DAY AS DATE) <= h.local_upl_dt
)
SELECT k.*,
  coalesce(h0.psjs, 0) AS held_psjs, coalesce(h0.bus_psjs, 0) AS held_bus_psjs,
  coalesce(h0.psjs, 0) - coalesce(h1.psjs, 0) AS held_psjs_vlw,
  coalesce(h0.bus_psjs, 0) - coalesce(h1.bus_psjs, 0) AS held_bus_psjs_vlw,
  coalesce(h0.psjs, 0) - coalesce(h4.psjs, 0) AS held_psjs_vl4w,
  coalesce(h0.bus_psjs, 0) - coalesce(h4.bus_psjs, 0) AS held_bus_psjs_vl4w
FROM keys k
LEFT JOIN held h0 ON h0.snapshot_dt = k.snapshot_dt AND h0.local_upl_dt = k.local_upl_dt
  AND h0.opg_flt_no = k.opg_flt_no AND h0.upl_stn_cd = k.upl_stn_cd AND h0.dsg_stn_cd = k.dsg_stn_cd
  AND h0.cbn_cd = k.cbn_cd
LEFT JOIN held h1 ON h1.snapshot_dt = CAST(k.snapshot_dt - INTERVAL 7 DAY AS DATE) AND h1.local_upl_dt = k.local_upl_dt
  AND h1.opg_flt_no = k.opg_flt_no AND h1.upl_stn_cd = k.upl_stn_cd AND h1.dsg_stn_cd = k.dsg_stn_cd
  AND h1.cbn_cd = k.cbn_cd
LEFT JOIN held h4 ON h4.snapshot_dt = CAST(k.snapshot_dt - INTERVAL 28 DAY AS DATE) AND h4.local_upl_dt = k.local_upl_dt
  AND h4.opg_flt_no = k.opg_flt_no AND h4.upl_stn_cd = k.upl_stn_cd AND h4.dsg_stn_cd = k.dsg_stn_cd
  AND h4.cbn_cd = k.cbn_cd
"""
)


def weekly_booking_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, cancelled and changed bookings behind each week's net pickup, per snapshot, leg and cabin."""
    return bk.weekly_booking_flow(Tables(spark, base_dir).booking_legs)


WEEKLY_BOOKING_FLOW_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM booking_legs WHERE leg_operating_airline_cd = 'ZX' AND bkg_cabin_cd IS NOT NULL
), o AS (
  SELECT snapshot_dt, leg_local_uplift_dt AS local_upl_dt, leg_operating_flt_no AS opg_flt_no,
         leg_uplift_stn_cd AS upl_stn_cd, leg_discharge_stn_cd AS dsg_stn_cd, bkg_cabin_cd AS cbn_cd,
         bkg_order_id, sum(pax_qty) AS pax
  FROM r GROUP BY ALL
), d AS (
  SELECT DISTINCT snapshot_dt FROM booking_legs
  WHERE CAST(snapshot_dt - INTERVAL 7 DAY AS DATE) IN (SELECT snapshot_dt FROM booking_legs)
), b AS (SELECT * REPLACE (CAST(snapshot_dt + INTERVAL 7 DAY AS DATE) AS snapshot_dt) FROM o),
j AS (
  SELECT snapshot_dt, local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, o.pax AS now, b.pax AS before
  FROM o FULL JOIN b USING (snapshot_dt, local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd, bkg_order_id)
)
SELECT snapshot_dt, local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd,
       CAST(coalesce(sum(before), 0) AS BIGINT) AS before_psjs,
       CAST(coalesce(sum(now) FILTER (before IS NULL), 0) AS BIGINT) AS new_psjs,
       CAST(coalesce(sum(before) FILTER (now IS NULL), 0) AS BIGINT) AS cancelled_psjs,
       CAST(coalesce(sum(now - before), 0) AS BIGINT) AS changed_psjs,
       CAST(coalesce(sum(now), 0) AS BIGINT) AS held_psjs
FROM j JOIN d USING (snapshot_dt) WHERE local_upl_dt >= snapshot_dt
GROUP BY ALL
"""


def late_row_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held groups whose passenger count changed because rows reached the warehouse late."""
    t = Tables(spark, base_dir)
    return bk.late_row_restatement(t.booking_legs, t.booking_scores)


LATE_ROW_RESTATEMENT_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM booking_legs
  WHERE leg_operating_airline_cd = 'ZX' AND bkg_cabin_cd IS NOT NULL
), g AS (
  SELECT snapshot_dt, leg_local_uplift_dt AS local_upl_dt, leg_operating_flt_no AS opg_flt_no,
         leg_uplift_stn_cd AS upl_stn_cd, leg_discharge_stn_cd AS dsg_stn_cd, bkg_cabin_cd AS cbn_cd,
         CAST(sum(CASE WHEN load_ts < CAST(snapshot_dt + INTERVAL 2 DAY AS TIMESTAMP) THEN pax_qty ELSE 0 END) AS BIGINT) AS psjs_on_time,
         CAST(sum(pax_qty) AS BIGINT) AS psjs_final,
         CAST(sum(CASE WHEN load_ts >= CAST(snapshot_dt + INTERVAL 2 DAY AS TIMESTAMP) THEN 1 ELSE 0 END) AS BIGINT) AS n_late
  FROM rows GROUP BY ALL
)
SELECT * FROM g WHERE psjs_on_time <> psjs_final
"""


def booking_legs_validation(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Validate booking rows: passing rows go to a clean table, failing ones to a quarantine table.

    Returns one row per input row with its key columns and the reason it
    failed (null when it passed). Both tables are written in one pass, to ``table=clean`` and
    ``table=quarantine`` under ``path`` (default: a new folder under the shared folder).
    """
    t = Tables(spark, base_dir)
    distinct = stored(bk.validate_booking_rows(t.booking_legs, t.schedule_versions), "validated-bookings")
    checked = bk.expand_validated(distinct)
    checked = checked.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    path = path or fresh_dir(spark, "booking_validation")
    checked.write.mode("overwrite").partitionBy("table").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("snapshot_dt", "bkg_order_id", "leg_local_uplift_dt", "leg_operating_flt_no", "reason")


BOOKING_LEGS_VALIDATION_SQL = """
WITH legs AS (
  SELECT DISTINCT operating_flt_no, local_flt_dt, dep_stn_cd, arr_stn_cd FROM schedule_versions
), numbered AS (
  SELECT b.*, row_number() OVER (PARTITION BY snapshot_dt, bkg_order_id, leg_local_uplift_dt, leg_operating_airline_cd,
    leg_operating_flt_no, leg_uplift_stn_cd, leg_discharge_stn_cd, bkg_cabin_cd, pax_qty, rev_gross_vlu,
    rev_spc_vlu, rev_commission_vlu, yq_tax_vlu, load_ts ORDER BY 1) AS copy_no FROM booking_legs b
)
SELECT n.snapshot_dt, n.bkg_order_id, n.leg_local_uplift_dt, n.leg_operating_flt_no,
  CASE
    WHEN n.bkg_cabin_cd IS NULL THEN 'null_cabin'
    WHEN n.leg_operating_airline_cd IS NULL THEN 'null_carrier'
    WHEN n.leg_operating_airline_cd <> 'ZX' THEN 'partner'
    WHEN n.pax_qty < 1 THEN 'bad_pax'
    WHEN n.rev_gross_vlu < 0 THEN 'negative_gross'
    WHEN n.snapshot_dt > n.leg_local_uplift_dt THEN 'after_departure'
    WHEN NOT EXISTS (SELECT 1 FROM legs l WHERE l.operating_flt_no = n.leg_operating_flt_no
         AND l.local_flt_dt = n.leg_local_uplift_dt AND l.dep_stn_cd = n.leg_uplift_stn_cd
         AND l.arr_stn_cd = n.leg_discharge_stn_cd) THEN 'no_schedule'
    WHEN n.copy_no > 1 THEN 'repeat'
  END AS reason
FROM numbered n
"""


def downsample_dtd(
    spark: SparkSession, base_dir: str, lo: int = DEFAULTS.dtd_lo, hi: int = DEFAULTS.dtd_hi, every: int = 7
) -> DataFrame:
    """Held passengers thinned to a regular DTD grid anchored at the smallest DTD present.

    The anchor is one number, read by a small aggregate over the filtered
    held table, which is checkpointed first so it is computed once.
    """
    t = Tables(spark, base_dir)
    held = bk.held_bookings(t.booking_legs, t.booking_scores)
    rows = held.withColumn("dtd", F.datediff("local_upl_dt", "snapshot_dt")).where(F.col("dtd").between(lo, hi))
    rows = stored(rows.select(*bk.HELD_KEY, "dtd", "psjs"), "held-dtd")
    anchor = rows.agg(F.min("dtd")).first()[0]
    if anchor is None:
        return rows
    return thin_dtd(rows, anchor, every)


DOWNSAMPLE_DTD_SQL = (
    """
WITH held AS ("""
    + HELD_BOOKINGS_SQL
    + """), r AS (
  SELECT snapshot_dt, local_upl_dt, opg_flt_no, upl_stn_cd, dsg_stn_cd, cbn_cd,
         CAST(local_upl_dt - snapshot_dt AS INTEGER) AS dtd, psjs
  FROM held WHERE local_upl_dt - snapshot_dt BETWEEN 7 AND 42
)
SELECT * FROM r WHERE (dtd - (SELECT min(dtd) FROM r)) % 7 = 0
"""
)


def pickup_quantiles(spark: SparkSession, base_dir: str, grid: tuple[int, ...] = DEFAULTS.dtd_grid,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of weekly pickup by DTD and cabin, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a hot DTD and cabin costs no more memory than any
    other; ``accuracy`` 10000 bounds the rank error to 1e-4 of the count.
    """
    pu = booking_pickup(spark, base_dir)
    rows = pu.withColumn("dtd", F.datediff("local_upl_dt", "snapshot_dt")).where(F.col("dtd").isin(*grid))
    q = F.percentile_approx("held_psjs_vlw", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("dtd", "cbn_cd").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        F.col("dtd").cast("int").alias("dtd"),
        "cbn_cd",
        "n",
        F.col("_q")[0].cast("long").alias("p25"),
        F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p75"),
    )
