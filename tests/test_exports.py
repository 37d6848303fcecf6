"""Export files: an exact round trip, and cleaning from exports equals cleaning from the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadcurve.operators import flown as fl
from loadcurve.operators import market as mk
from loadcurve.plans.exports import export_files
from loadcurve.plans.panel import build_clean_panel, build_snapshot_panel, clean_panel_from_exports
from loadcurve.sources import exports as ex
from loadcurve.sources.tables import Tables, fresh_dir


def _types(df):
    return [(f.name, f.dataType) for f in df.schema.fields]


def _differs(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def _warehouse_names(df):
    """Upper-case names, with the warehouse's spelling of the pickups and the own fare."""
    back = {v: k for k, v in ex.EXPORT_RENAMES.items()}
    return df.toDF(*[back.get(c, c).upper() for c in df.columns])


def test_names_and_types_by_name():
    assert ex.export_name(" HELD_PSJs_vLW ") == "held_psjs_vlw"
    assert ex.export_name("HELD_PSJs_LW") == "held_psjs_vlw"
    assert ex.export_name("MIN_BA_PRICE") == "min_own_price"


def test_panel_round_trip(spark, sf001):
    panel = build_snapshot_panel(Tables(spark, sf001))
    path = fresh_dir(spark, "export-test") + "/panel"
    ex.write_export(_warehouse_names(panel), path)
    back = ex.read_panel_export(spark, path).select(*panel.columns)
    assert _types(back) == _types(panel)
    assert _differs(back, panel) == 0


def test_odd_values_round_trip(spark):
    # Made-up rows: a null in every typed column, an empty station code, a late-night time.
    rows = spark.createDataFrame(
        [
            ("2019-03-01", "2019-03-02 23:59:07", 601, "XHA", "", None, 5, "12.50"),
            (None, None, None, None, "QKE", 3, None, None),
        ],
        "snapshot_dt string, sched_dep_tm string, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, "
        "held_psjs bigint, seats_avl int, min_own_price string",
    ).select(
        F.col("snapshot_dt").cast("date").alias("snapshot_dt"),
        F.col("sched_dep_tm").cast("timestamp_ntz").alias("sched_dep_tm"),
        "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "held_psjs", "seats_avl",
        F.col("min_own_price").cast("decimal(18,2)").alias("min_own_price"),
    )
    path = fresh_dir(spark, "export-test") + "/odd"
    ex.write_export(rows.repartition(2), path)
    back = ex.read_export(spark, path).select(*rows.columns)
    assert _types(back) == _types(rows)
    assert _differs(back, rows) == 0


def test_cleaning_from_exports_matches_tables(spark, sf001):
    t = Tables(spark, sf001)
    base = fresh_dir(spark, "export-test")
    route_fares = mk.hub_route_fares(t.fare_obs, t.station_pairs)
    ex.write_export(_warehouse_names(build_snapshot_panel(t)), f"{base}/panel")
    ex.write_export(fl.last_year_loads(fl.flown_pax(t.coupons, t.ticket_docs)), f"{base}/hist")
    fares = mk.fare_comparison(mk.own_min_fare(route_fares), mk.competitor_min_fare(route_fares))
    ex.write_export(_warehouse_names(fares.withColumnRenamed("sched_dep_tm", "local_dep_dt")), f"{base}/fares")
    ex.write_export(mk.seat_availability(t.seat_inventory), f"{base}/avail")
    ex.write_export(t.route_groups, f"{base}/groups", sep="\t")

    got = clean_panel_from_exports(
        spark, f"{base}/panel", f"{base}/hist", f"{base}/fares", f"{base}/avail", f"{base}/groups"
    )
    want = build_clean_panel(t)
    assert got.dtds == want.dtds
    assert got.rows.count() > 0
    assert _differs(got.rows.select(*want.rows.columns), want.rows) == 0


def test_every_line_is_read_or_reported(spark):
    # Made-up fares, with lines damaged for the test; two parts with a header each.
    header = "OPG_FLT_NO,UPL_STN_CD,MIN_BA_PRICE,LOCAL_DEP_DT"
    good = "601,XHA,80.00,05/03/2018 06:30:00"
    damaged = ["601,XHA,80.00", "601,XHA,80.00,05/03/2018 06:30:00,", "", "6e1,XHA,80.00,?", "601,XHA,80.0.0,?", "601,XHA,?,05/13/2018 06:30:00",
               "601,XHA,?,29/02/2019 06:30:00", "99999999999,XHA,?,?"]
    path = fresh_dir(spark, "export-test") + "/lines"
    lines = [good, *damaged, "?,?,?,?", good]
    for part in (lines[:4], lines[4:]):
        spark.createDataFrame([(t,) for t in [header, *part]], "value string").coalesce(1).write.mode("append").text(path)
    rows = ex.checked_lines(spark, path, renames={"local_dep_dt": "sched_dep_tm"}).orderBy("line").collect()
    assert [r.line for r in rows] == list(range(1, len(lines) + 1))
    assert sorted(r.bad_text for r in rows if r.reason) == sorted(damaged)
    assert all((r.reason == "fields") == (r.bad_text.count(",") != 3) for r in rows if r.reason)
    read = [tuple(map(str, r[1:5])) for r in rows if not r.reason]
    assert sorted(read) == sorted([("601", "XHA", "80.00", "2018-03-05 06:30:00")] * 2 + [("None",) * 4])


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark):
    path = fresh_dir(spark, "export-test") + "/blocks"
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_000).cast("int").alias("DTD"))
    ex.write_export(df.repartition(5), path, order=["DTD"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = ex.checked_lines(spark, path)
        assert lines.where("line = dtd + 1 AND reason IS NULL").count() == lines.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_panel_file_is_sorted(spark, sf001):
    folder = fresh_dir(spark, "export-test")
    export_files(spark, sf001, folder)
    rows = ex.checked_lines(spark, f"{folder}/panel").orderBy("line").collect()
    keys = [(r.snapshot_dt, r.local_flt_dt, r.opg_flt_no, r.upl_stn_cd) for r in rows]
    assert keys and keys == sorted(keys)
    assert not any(r.reason for r in rows)
