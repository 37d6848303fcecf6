"""Metrics, correlations, flight lookup and draws against values worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from loadcurve.operators import flights as fo

D = dt.date


def test_lookup_takes_the_route_nearest_departure(spark):
    day = D(2019, 6, 1)
    rows = spark.createDataFrame(
        [(601, day, D(2019, 5, 18), 14, "XHA", "QOL", "C", 20), (601, day, D(2019, 5, 25), 7, "XHA", "QKE", "C", 24),
         (602, day, D(2019, 5, 25), 7, "QKE", "XHA", "C", 24)],
        "opg_flt_no int, local_dep_dt date, snapshot_dt date, dtd int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, capacity int",
    )
    found = fo.lookup_flight(rows, 601, "2019-06-01").collect()
    assert sorted((r["dtd"], r["capacity"], r["origin"], r["destination"]) for r in found) == [
        (7, 24, "XHA", "QKE"), (14, 20, "XHA", "QKE")
    ]
    with pytest.raises(ValueError):
        fo.lookup_flight(rows, 603, day)


def test_draws_reach_every_accepted_flight_and_no_other(spark):
    flights = [(n, D(2019, 6, d)) for n in (601, 602, 603) for d in (1, 2, 3, 4)]
    accepted = [f for f in flights if f[0] != 602 and f[1].day > 1 or f == (602, D(2019, 6, 1))]
    schema = "opg_flt_no int, local_dep_dt date"
    draws = fo.seeded_draws(spark, spark.createDataFrame(flights, schema), spark.createDataFrame(accepted, schema), 400, 5).collect()
    assert sorted(r["draw"] for r in draws) == list(range(400))
    assert {(r["opg_flt_no"], r["local_dep_dt"]) for r in draws} == set(accepted)
    # Flight 602 has one accepted date of four, the others three: 1 / (3 + 1 + 3) of the draws.
    assert 30 <= sum(r["opg_flt_no"] == 602 for r in draws) <= 85
