"""Hot orders and large groups of copies are spread over tasks without losing a row.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadcurve.operators import bookings as bk
from loadcurve.operators import skew
from loadcurve.operators.skew import expand_copies
from test_cases import BOOKING_SCHEMA, booking


def _differs(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_hot_order_is_split_in_the_score_join(spark):
    """One order with most of the rows is joined to its score in several tasks, and no row is lost."""
    days = spark.range(3000).select(F.date_add(F.lit(dt.date(2010, 1, 1)), F.col("id").cast("int")).alias("snapshot_dt"), "id")
    order = F.when(F.col("id") < 2800, F.lit(7)).otherwise(F.col("id"))
    null = F.lit(None).cast("decimal(18,2)")
    rows = days.select(
        "snapshot_dt", order.cast("long").alias("bkg_order_id"), F.lit(dt.date(2020, 1, 1)).alias("leg_local_uplift_dt"),
        F.lit("ZX").alias("leg_operating_airline_cd"), F.lit(601).alias("leg_operating_flt_no"),
        F.lit("XHA").alias("leg_uplift_stn_cd"), F.lit("QKE").alias("leg_discharge_stn_cd"), F.lit("M").alias("bkg_cabin_cd"),
        F.lit(1).alias("pax_qty"), *[null.alias(c) for c in ("rev_gross_vlu", "rev_spc_vlu", "rev_commission_vlu", "yq_tax_vlu")],
        F.lit(dt.datetime(2020, 1, 1)).alias("load_ts"),
    )
    scores = spark.createDataFrame([(7, 0.9), (2900, 0.1)], "bkg_order_id bigint, bus_leis_score double")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        held = bk.held_bookings(rows.unionByName(rows), scores)
        assert held.agg(F.sum("bus_psjs"), F.sum("leis_psjs")).first()[:] == (2800, 200)
        held.collect()
        plan = held._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_expand_copies_numbers_every_copy(spark):
    counted = spark.createDataFrame([("a", 1), ("b", 7), (None, 2)], "x string, n long")
    got = expand_copies(counted, "n", "copy", chunk=3)
    assert got.count() == 10
    want = spark.createDataFrame(
        [("a", 1)] + [("b", i) for i in range(1, 8)] + [(None, 1), (None, 2)], "x string, copy long"
    )
    assert _differs(got.select("x", "copy"), want) == 0


def test_validation_with_a_hot_copy_group(spark):
    d = dt.date
    # Made-up rows: one booking row repeated 40 times, a second row, and a partner row.
    rows = [booking(d(2019, 5, 1), 1, d(2019, 6, 1), 2)] * 40 + [booking(d(2019, 5, 1), 2, d(2019, 6, 1), 1),
                                                                 booking(d(2019, 5, 2), 3, d(2019, 6, 1), 1, carrier="Q5")]
    b = spark.createDataFrame(rows, BOOKING_SCHEMA)
    sched = spark.createDataFrame(
        [(601, d(2019, 6, 1), "XHA", "QKE")], "operating_flt_no int, local_flt_dt date, dep_stn_cd string, arr_stn_cd string"
    )
    out = bk.expand_validated(bk.validate_booking_rows(b, sched), chunk=7)
    got = sorted((r["bkg_order_id"], r["reason"] or "") for r in out.select("bkg_order_id", "reason").collect())
    assert got == sorted([(1, "")] + [(1, "repeat")] * 39 + [(2, ""), (3, "partner")])


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    """More rows make more partitions and not larger ones, and aggregations by the same keys need no other shuffle."""
    monkeypatch.setattr(skew, "GATHERED_ROWS", 50)
    for n in (1000, 4000):
        rows = skew.gathered(spark.range(n).withColumn("x", F.col("id") % 7), "id")
        sizes = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert sizes < 100
        counted = rows.distinct().groupBy("id").count()
        assert counted.count() == n and counted._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
