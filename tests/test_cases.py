"""Hand-worked edge cases of the operators on small rows built by the tests.

All rows here are made up for the tests; codes and numbers are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadcurve.functions.columns import flight_number_from_list
from loadcurve.operators import bookings as bk
from loadcurve.operators import calendar as cal
from loadcurve.operators import features as ft
from loadcurve.operators import flights as fo
from loadcurve.operators import flown as fl
from loadcurve.operators import market as mk
from loadcurve.operators import panel as pn
from loadcurve.operators import schedule as sch

D = dt.date
BOOKING_SCHEMA = (
    "snapshot_dt date, bkg_order_id bigint, leg_local_uplift_dt date, leg_operating_airline_cd string, "
    "leg_operating_flt_no int, leg_uplift_stn_cd string, leg_discharge_stn_cd string, bkg_cabin_cd string, "
    "pax_qty int, rev_gross_vlu decimal(18,2), rev_spc_vlu decimal(18,2), rev_commission_vlu decimal(18,2), "
    "yq_tax_vlu decimal(18,2), load_ts timestamp_ntz"
)


def booking(snap, order, dep, pax, gross=None, spc=None, comm=None, tax=None, cabin="M", carrier="ZX", ts=None):
    return (snap, order, dep, carrier, 601, "XHA", "QKE", cabin, pax,
            None if gross is None else Decimal(gross), None if spc is None else Decimal(spc),
            None if comm is None else Decimal(comm), None if tax is None else Decimal(tax),
            ts or dt.datetime.combine(snap, dt.time(3)))


def test_business_split_and_null_scores(spark):
    s = D(2019, 5, 1)
    rows = [booking(s, 1, D(2019, 6, 1), 1), booking(s, 2, D(2019, 6, 1), 2), booking(s, 3, D(2019, 6, 1), 4)]
    b = spark.createDataFrame(rows, BOOKING_SCHEMA)
    scores = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, None)], "bkg_order_id bigint, bus_leis_score double")
    r = bk.held_bookings(b, scores).first()
    assert (r["bus_psjs"], r["leis_psjs"], r["psjs"]) == (1, 6, 7)


def test_revenue_null_terms(spark):
    s = D(2019, 5, 1)
    b = spark.createDataFrame([booking(s, 1, D(2019, 6, 1), 1, "100", None, "5", "10")], BOOKING_SCHEMA)
    scores = spark.createDataFrame([], "bkg_order_id bigint, bus_leis_score double")
    assert bk.held_bookings(b, scores).first()["net_rev_otx"] == Decimal("105.00")
    coupons = spark.createDataFrame(
        [(1, 10, 1, D(2019, 6, 1), "ZX", 601, "XHA", "QKE", "M", Decimal("100"), None, Decimal("10"), "Y", "T")],
        "aln_no int, prime_doc_id bigint, cpn_no int, upl_dt date, opg_aln_cd string, opg_flt_no int, "
        "upl_stn_cd string, dsg_stn_cd string, opg_cbn_cd string, grs_rev_vlu decimal(18,2), "
        "spc_vlu decimal(18,2), yq_tax_vlu decimal(18,2), rev_pax_ind string, cpn_usage_cd string",
    )
    docs = spark.createDataFrame([(1, 10, "TICKET", D(2019, 1, 1))], "aln_no int, prime_doc_id bigint, "
                                 "doc_typ_cd string, issue_dt date")
    r = fl.flown_pax(coupons, docs).first()
    assert r["net_yq_rev"] is None and r["pax"] == 1


def test_repeated_rows_count_once_and_late_rows_count(spark):
    s = D(2019, 5, 1)
    row = booking(s, 1, D(2019, 6, 1), 3)
    late = booking(s, 2, D(2019, 6, 1), 2, ts=dt.datetime(2019, 5, 6, 1))
    b = spark.createDataFrame([row, row, late], BOOKING_SCHEMA)
    scores = spark.createDataFrame([], "bkg_order_id bigint, bus_leis_score double")
    assert bk.held_bookings(b, scores).first()["psjs"] == 5
    r = bk.late_row_restatement(b, scores).first()
    assert (r["psjs_on_time"], r["psjs_final"], r["n_late"]) == (3, 5, 1)


def test_pickup_negative_when_bookings_disappear(spark):
    dep = D(2019, 6, 1)
    b = spark.createDataFrame(
        [booking(D(2019, 5, 1), 1, dep, 12), booking(D(2019, 5, 8), 9, D(2019, 7, 1), 1)], BOOKING_SCHEMA
    )
    scores = spark.createDataFrame([], "bkg_order_id bigint, bus_leis_score double")
    held = bk.held_bookings(b, scores)
    pu = bk.booking_pickup(held, b).where(F.col("local_upl_dt") == dep)
    got = {r["snapshot_dt"]: (r["held_psjs"], r["held_psjs_vlw"]) for r in pu.collect()}
    assert got[D(2019, 5, 8)] == (0, -12)
    assert got[D(2019, 5, 1)] == (12, 12)


CAP_SCHEMA = (
    "operating_airline_cd string, operating_flt_no int, operating_sfx_cd string, sched_dep_dt date, "
    "dep_stn_cd string, arr_stn_cd string, cabin_cd string, effective_dt date, expiry_dt date, capacity_qty int"
)
CTL_SCHEMA = "mktg_aln_cd string, mktg_flt_no int, local_upl_dt date, upl_stn_cd string, dsg_stn_cd string, " \
             "or_inv_cntrl_ind int"


def test_capacity_suffix_ranking(spark):
    dep = D(2019, 6, 1)
    ctl = spark.createDataFrame([("ZX", 601, dep, "XHA", "QKE", 1), ("ZX", 602, dep, "XHA", "QKE", 1)], CTL_SCHEMA)
    cap = spark.createDataFrame(
        [
            ("ZX", 601, "", dep, "XHA", "QKE", "M", D(2019, 1, 1), D(2099, 12, 31), 150),
            ("ZX", 601, "Z", dep, "XHA", "QKE", "M", D(2019, 1, 1), D(2099, 12, 31), 140),
            ("ZX", 602, "A", dep, "XHA", "QKE", "M", D(2019, 1, 1), D(2099, 12, 31), 150),
            ("ZX", 602, "Z", dep, "XHA", "QKE", "M", D(2019, 1, 1), D(2099, 12, 31), 140),
        ],
        CAP_SCHEMA,
    )
    out = sch.capacity_staging(cap, ctl).collect()
    assert [(r["opg_flt_no"], r["capacity"]) for r in out] == [(601, 150)]


def test_interval_ends(spark):
    dep = D(2019, 6, 1)
    staged_cap = spark.createDataFrame(
        [(dep, 601, "XHA", "QKE", "M", D(2019, 1, 1), D(2019, 5, 10), 150)],
        "local_upl_dt date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, "
        "effective_dt date, expiry_dt date, capacity int",
    )
    sched = spark.createDataFrame(
        [(D(2019, 5, 10), dep, dep, dep, dt.datetime(2019, 6, 1, 10), 7, 601, "XHA", "QKE", "S", "XHA", "QKE")],
        "snapshot_dt date, local_flt_dt date, local_dep_dt date, gmt_flt_dt date, sched_dep_tm timestamp_ntz, "
        "dow_no int, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, haul_cd string, hub_stn_cd string, "
        "oer_stn_cd string",
    )
    assert sch.capacity_as_of(sched, staged_cap).count() == 1
    inv = spark.createDataFrame(
        [(1, "ZX", 601, "X", 7, dep, D(2019, 5, 1), D(2019, 5, 22), "S", 9)],
        "flt_seq_no bigint, inventory_carrier_cd string, inventory_flt_no int, cls_cd string, sub_cls_cd int, "
        "local_flt_dt date, eff_dt date, exp_dt date, seg_or_leg_cd string, seats_avl_qty int",
    )
    dtds = sorted(r["dtd"] for r in mk.seat_availability(inv).collect())
    assert dtds == list(range(11, 32))


def test_prior_year_null_versus_zero(spark):
    dep = D(2020, 6, 1)
    as_of = spark.createDataFrame(
        [(D(2020, 5, 10), dep, 601, "XHA", "QKE", "M", 150), (D(2020, 5, 10), dep, 602, "XHA", "QKE", "M", 150)],
        "snapshot_dt date, local_dep_dt date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, "
        "cbn_cd string, capacity int",
    )
    ly = D(2019, 6, 2)
    staged = spark.createDataFrame(
        [(ly, 602, "XHA", "QKE", "M", D(2019, 1, 1), D(2099, 12, 31), 140)],
        "local_upl_dt date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, "
        "effective_dt date, expiry_dt date, capacity int",
    )
    held = spark.createDataFrame(
        [], "snapshot_dt date, local_upl_dt date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, "
        "cbn_cd string, psjs bigint, bus_psjs bigint",
    )
    got = {r["opg_flt_no"]: (r["capacity_ly"], r["held_psjs_hist"]) for r in pn.prior_year_held(as_of, held, staged).collect()}
    assert got[601] == (None, None)
    assert got[602] == (140, 0)


def test_competitor_fan_out_switch(spark):
    fares = spark.createDataFrame(
        [("QA", "QA0100", "XHA", "QKE", D(2019, 6, 1), 600, D(2019, 5, 1), Decimal("80")),
         ("QB", "QB0200", "XHA", "QKE", D(2019, 6, 1), 700, D(2019, 5, 1), Decimal("95"))],
        "aln_cd string, flt_list_txt string, dep_stn_cd string, arr_stn_cd string, dep_dt date, dep_tm int, "
        "observation_dt date, price_vlu decimal(18,2)",
    )
    one = mk.competitor_min_fare(fares).collect()
    per = mk.competitor_min_fare(fares, per_carrier=True).collect()
    assert [r["min_comp_price"] for r in one] == [Decimal("80.00")]
    assert sorted(r["min_comp_price"] for r in per) == [Decimal("80.00"), Decimal("95.00")]


def test_flight_number_ranges_and_parse(spark):
    from loadcurve.functions.columns import in_ranges

    df = spark.createDataFrame([(n,) for n in (299, 300, 1999, 2000, 2499, 2500, 2999, 3000)], "n int")
    kept = [r["n"] for r in df.where(in_ranges("n", ((300, 1999), (2500, 2999)))).collect()]
    assert kept == [300, 1999, 2500, 2999]
    t = spark.createDataFrame([("ZX0304",), ("ZX0601/QQ0123",)], "t string")
    assert [r[0] for r in t.select(flight_number_from_list("t")).collect()] == [304, 601]


def test_downsample_and_horizon(spark):
    df = spark.createDataFrame([(d,) for d in range(7, 23)], "dtd int")
    assert [r["dtd"] for r in pn.downsample_dtd(df, 7, 3).collect()] == [7, 10, 13, 16, 19, 22]
    assert fo.kept_dtds([7, 14, 21], 14) == [14, 21]
    with pytest.raises(ValueError):
        fo.kept_dtds([7, 14, 21], 8)


def test_chronological_split_bounds():
    dates = [D(2019, 1, i) for i in range(1, 13)]
    b = fo.split_bounds(dates)
    assert b["train"] == (dates[0], dates[8]) and b["test"] == (dates[9], dates[11])


def test_label_distinct_switch_and_constants(spark):
    flown = spark.createDataFrame(
        [(D(2019, 6, 1), "ZX", 601, "XHA", "QKE", "C", None, 40), (D(2019, 6, 1), "ZX", 601, "XHA", "QKE", "M", None, 40)],
        "local_upl_dt date, opg_aln_cd string, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, "
        "net_yq_rev decimal(18,2), pax bigint",
    )
    assert fl.flight_label(flown).first()["label"] == 80.0
    assert fl.flight_label(flown, distinct_values=True).first()["label"] == 40.0
    rows = spark.createDataFrame(
        [(601, D(2019, 6, 1), 14, "C", 20, 0), (601, D(2019, 6, 1), 14, "M", 150, 0),
         (601, D(2019, 6, 1), 7, "C", 32, 0), (601, D(2019, 6, 1), 7, "M", 132, 0)],
        "opg_flt_no int, local_dep_dt date, dtd int, cbn_cd string, capacity int, psjs_ly bigint",
    )
    lit = fo.flight_constants(rows).first()
    by = fo.flight_constants(rows, by_cabin=True).first()
    assert (lit["capacity_c"], lit["capacity_m"]) == (20, 150)
    assert (by["capacity_c"], by["capacity_m"]) == (32, 132)


def test_layout_widths():
    lay = ft.FeatureLayout((7, 14, 21), ("A", "B", "C", "D", "E"))
    assert (lay.width, lay.market_width, lay.observation_width) == (105, 9, 14)
    assert ft.FeatureLayout((7, 14, 21, 28, 35, 42), ("A", "B", "C", "D", "E")).width == 198


def test_snapshot_calendar_and_backfill(spark):
    days = cal.departure_snapshot_dates(D(2019, 6, 1))
    assert len(days) == 135 and days[0] == D(2018, 3, 23) and days[-1] == D(2019, 5, 25)
    wanted = cal.wanted_departures(spark.createDataFrame([(D(2019, 1, 1),)], "snapshot_dt date"))
    cov = spark.createDataFrame([(D(2019, 1, 1), D(2019, 1, 5), D(2019, 3, 1))],
                                "snapshot_dt date, min_dep_dt date, max_dep_dt date")
    got = sorted((r["from_dt"], r["to_dt"]) for r in cal.backfill_ranges(wanted, cov).collect())
    assert got == [(D(2019, 1, 1), D(2019, 1, 4)), (D(2019, 3, 2), D(2019, 3, 12))]


def test_partition_sizing_grows_with_input():
    from loadcurve.session import sized_settings

    gib = 1024 ** 3
    assert sized_settings(10 * 1024 ** 2, 8)["spark.sql.shuffle.partitions"] == "8"
    assert sized_settings(100 * gib, 8)["spark.sql.shuffle.partitions"] == "400"
    assert sized_settings(100 * 1024 * gib, 8000)["spark.sql.shuffle.partitions"] == "409600"


def test_a_missing_or_middling_score_is_leisure(spark):
    from loadcurve.streaming.held import score_batch

    s = D(2019, 5, 1)
    rows = [booking(s, 1, D(2019, 6, 1), 1), booking(s, 2, D(2019, 6, 1), 2), booking(s, 9, D(2019, 6, 1), 4)]
    batch = bk.own_booking_rows(spark.createDataFrame(rows, BOOKING_SCHEMA))
    scores = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.99)], "bkg_order_id bigint, bus_leis_score double")
    flags = sorted((r["bkg_order_id"], r["is_bus"]) for r in score_batch(batch, scores, 0.5).collect())
    assert flags == [(1, True), (2, False), (9, False)]


def panel_base_rows(spark, flights):
    """Panel rows without flown values for the given (GMT date, flight number, cabin); all else is empty."""
    given = spark.createDataFrame(flights, "gmt_flt_dt date, opg_flt_no int, cbn_cd string")
    leg = {"upl_stn_cd": F.lit("XHA"), "dsg_stn_cd": F.lit("QKE")}
    flown = ("flown_capacity", "op_flown_pax", "flown_pax")
    others = [c for c in pn.PANEL_COLUMNS if c not in (*given.columns, *flown)]
    return given.select("*", *[leg.get(c, F.lit(None).cast("int")).alias(c) for c in others])


def test_flown_values_join_on_leg_and_cabin(spark):
    day, next_day = D(2019, 6, 1), D(2019, 6, 2)
    base = panel_base_rows(spark, [(day, 601, "C"), (day, 601, "M"), (next_day, 601, "M"), (day, 602, "M")])
    cap_schema = "gmt_flt_dt date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, capacity int, op_flown_pax int"
    # Flight 602 was cancelled: it has no operated leg.
    seats = [(day, 601, "XHA", "QKE", "C", 12, 7), (day, 601, "XHA", "QKE", "M", 150, 121), (next_day, 601, "XHA", "QKE", "M", 144, 90)]
    pax_schema = "local_upl_dt date, opg_aln_cd string, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, pax bigint"
    # A partner's flight of the same number, and one the other way, don't count.
    pax = [
        (day, "ZX", 601, "XHA", "QKE", "M", 120), (day, "Q5", 601, "XHA", "QKE", "C", 99),
        (day, "ZX", 601, "QKE", "XHA", "C", 98), (day, "ZX", 602, "XHA", "QKE", "M", 50),
    ]
    out = pn.attach_flown(base, spark.createDataFrame(seats, cap_schema), spark.createDataFrame(pax, pax_schema))
    got = {(r["gmt_flt_dt"], r["opg_flt_no"], r["cbn_cd"]): (r["flown_capacity"], r["op_flown_pax"], r["flown_pax"]) for r in out.collect()}
    assert got == {(day, 601, "C"): (12, 7, None), (day, 601, "M"): (150, 121, 120), (next_day, 601, "M"): (144, 90, None)}
    assert {tuple(r) for r in pn.attach_flown(base, None, None).select("flown_capacity", "op_flown_pax", "flown_pax").collect()} == {(None,) * 3}


def test_partition_files_of_validated_rows_add_up(spark, sf001, tmp_path):
    from loadcurve.plans.bookings import booking_legs_validation

    out = booking_legs_validation(spark, sf001, str(tmp_path / "v"))
    clean = spark.read.parquet(str(tmp_path / "v" / "table=clean"))
    held_back = spark.read.parquet(str(tmp_path / "v" / "table=quarantine"))
    assert clean.where("reason IS NOT NULL").isEmpty() and held_back.where("reason IS NULL").isEmpty()
    assert clean.count() == out.where("reason IS NULL").count() > 0
    assert held_back.count() == out.where("reason IS NOT NULL").count() > 0
    assert out.count() == spark.read.parquet(f"{sf001}/booking_legs.parquet").count()
