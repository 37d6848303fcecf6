"""Cleaning and its four joins on a few made-up panel rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loadcurve.operators import panel as pn
from loadcurve.plans.panel import clean_panel_parts

DAY = dt.date(2019, 6, 28)
DEPARTS = dt.datetime(2019, 6, 28, 9, 30)


@pytest.fixture(scope="module")
def inputs(spark):
    """Flight 400 seen 7, 10 and 14 days ahead, and one row each of a flight out of range, without a group and without a fare."""

    def row(flight: int, dtd: int, to: str = "QAA") -> tuple:
        return (DAY - dt.timedelta(days=dtd), DAY, DAY, DEPARTS, flight, "XHA", to, "M", 150, 20 + dtd)

    panel = spark.createDataFrame(
        [row(400, 7), row(400, 10), row(400, 14), row(2400, 7), row(401, 7, "QBB"), row(402, 7)],
        "snapshot_dt date, local_dep_dt date, local_flt_dt date, sched_dep_tm timestamp, opg_flt_no int, upl_stn_cd string,"
        " dsg_stn_cd string, cbn_cd string, capacity int, held_psjs long",
    )
    flights = [(400, "QAA"), (401, "QBB"), (402, "QAA")]
    # Flight 400 went to another station too; those passengers don't count.
    last_year = [(DAY, DAY - dt.timedelta(days=365), f, "XHA", to, "M", 100 + f) for f, to in flights] + [
        (DAY, DAY - dt.timedelta(days=365), 400, "XHA", "QBB", "M", 999)
    ]
    ly = spark.createDataFrame(
        last_year, "local_upl_dt date, local_upl_dt_hist date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, psjs_ly long"
    )
    groups = spark.createDataFrame([(1, "QAA", "Sun")], "row_index int, dest string, macro_group_nm string")
    fares = spark.createDataFrame(
        [(DEPARTS, f, "XHA", to, dtd, 40.0 + dtd, 39.0) for f, to in flights[:2] for dtd in (7, 10, 14)],
        "sched_dep_tm timestamp, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, dtd int, min_own_price double, min_comp_price double",
    )
    # Two overlapping inventory versions at 14 days.
    seats = spark.createDataFrame(
        [(f, DAY, dtd, 60 - dtd) for f, _ in flights for dtd in (7, 10, 14)] + [(400, DAY, 14, 5)],
        "opg_flt_no int, local_flt_dt date, dtd int, seats_avl int",
    )
    return panel, ly, groups, fares, seats


def seen(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("opg_flt_no", "dtd", "psjs_ly", "macro_group_nm", "min_own_price", "seats_avl").collect())


def test_incomplete_rows_and_flights_out_of_range_go(inputs):
    want = [(400, 7, 500, "Sun", 47.0, 53), (400, 10, 500, "Sun", 50.0, 50), (400, 14, 500, "Sun", 54.0, 5)]
    assert seen(pn.clean_panel(*inputs)) == want


def test_cleaned_panel_is_thinned_from_its_smallest_day(inputs):
    clean = clean_panel_parts(*inputs)
    assert clean.dtds == [7, 14]
    assert [r[1] for r in seen(clean.rows)] == [7, 14]


def test_rows_for_vectors_stay_with_gaps_for_fares_and_groups(inputs):
    panel, ly, *rest = inputs
    rows = clean_panel_parts(panel, ly.where("opg_flt_no != 401"), *rest, drop_incomplete=False).rows.where("opg_flt_no > 400")
    got = sorted(tuple(r) for r in rows.select("opg_flt_no", "psjs_ly", "macro_group_nm", "min_own_price", "seats_avl").collect())
    assert got == [(401, 0, None, 47.0, 53), (402, 502, "Sun", None, 53)]
