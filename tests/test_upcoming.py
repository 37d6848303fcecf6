"""Capacity changes, booking survival, forecast ranges and replayed runs, on rows made up for the tests where not said otherwise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loadcurve.models.linear import fit_ridge
from loadcurve.operators import bookings as bk
from loadcurve.operators import schedule as sch
from loadcurve.operators.features import FeatureLayout
from loadcurve.plans import daily, modelling
from loadcurve.plans.panel import TrainingSets
from loadcurve.sources.tables import Tables

FAR = dt.date(2099, 12, 31)


def day(n: int) -> dt.date:
    return dt.date(2019, 6, n)


def bookings(spark, rows):
    """Booking rows from (snapshot, order, flight day, flight, passengers), all M from XHA to QOL."""
    schema = """snapshot_dt date, bkg_order_id bigint, leg_local_uplift_dt date, leg_operating_airline_cd string,
        leg_operating_flt_no int, leg_uplift_stn_cd string, leg_discharge_stn_cd string, bkg_cabin_cd string, pax_qty int,
        rev_gross_vlu decimal(18,2), rev_spc_vlu decimal(18,2), rev_commission_vlu decimal(18,2), yq_tax_vlu decimal(18,2), load_ts timestamp"""
    return spark.createDataFrame(
        [(day(s), o, day(d), "ZX", f, "XHA", "QOL", "M", n, None, None, None, None, None) for s, o, d, f, n in rows], schema
    )


def test_passengers_who_no_longer_fit(spark):
    versions = [
        # Smaller aircraft from day 5, then a version with equal seats: one change.
        (601, 1, day(4), 150), (601, 5, day(9), 128), (601, 10, FAR, 128),
        # A lower version within a longer one: down on day 3 and up again on day 6.
        (602, 1, FAR, 140), (602, 3, day(5), 120),
        # A day without capacity between two versions, and a change after departure: no change.
        (603, 1, day(3), 150), (603, 5, day(21), 128), (603, 22, FAR, 90),
    ]
    capacity = spark.createDataFrame(
        [(day(20), f, "XHA", "QOL", "M", day(a), b, n) for f, a, b, n in versions],
        "local_upl_dt date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, effective_dt date, expiry_dt date, capacity int",
    )
    # Order 1 is repeated whole; day 6 has no snapshot.
    held = bookings(spark, [(5, 1, 20, 601, 100), (5, 1, 20, 601, 100), (5, 2, 20, 601, 31), (3, 3, 20, 601, 9)])
    out = bk.passengers_over_capacity(sch.capacity_changes(capacity), held).collect()
    assert sorted((r["opg_flt_no"], r["change_dt"].day, r["old_capacity"], r["new_capacity"], r["held_psjs"], r["over_psjs"]) for r in out) == [
        (601, 5, 150, 128, 131, 3), (602, 3, 140, 120, 0, 0), (602, 6, 120, 140, None, None)
    ]


def test_passengers_still_booked_on_departure_day(spark):
    rows = [
        (1, 1, 10, 601, 5), (10, 1, 10, 601, 5),  # there on the first snapshot of all: left out
        (4, 2, 10, 601, 2), (10, 2, 10, 601, 3),  # vanishes on day 5, returns with one more passenger
        (4, 3, 10, 601, 4), (5, 3, 10, 601, 4), (5, 3, 10, 601, 4),  # cancelled; a row repeated whole
        (10, 4, 10, 601, 1), (11, 4, 10, 601, 9),  # booked on the day; a snapshot after departure
        (4, 5, 12, 601, 7),  # no snapshot on departure day: left out
    ]
    out = bk.booking_survival(bookings(spark, rows)).collect()
    assert sorted((r["lead"], r["n_bookings"], r["booked_psjs"], r["kept_psjs"], r["share_kept"]) for r in out) == [
        (0, 1, 1, 1, 1.0), (6, 2, 6, 3, 0.5)
    ]


def test_input_groups_share_no_position_and_cover_all():
    names = [name for _, name, _, _ in FeatureLayout((7, 14, 21, 28, 35, 42), ("a", "b", "c", "d", "e")).positions()]
    groups = [modelling.input_group(name) for name in names]
    assert {g: groups.count(g) for g in set(groups)} == {
        "bookings": 72, "last_year": 98, "fares": 12, "seats": 6, "capacity": 2, "calendar": 4, "route_group": 4
    }


def test_ranges_come_from_flights_the_model_has_not_seen(spark, monkeypatch):
    rng = np.random.default_rng(3)
    layout = FeatureLayout((), ())
    first = dt.date(2019, 1, 1)
    flights = []
    for i in range(75):
        x = rng.normal(50, 10, layout.width)
        split = "train" if i < 60 else "test"
        flights.append((600 + i % 3, first + dt.timedelta(days=i // 3), split, x.tolist(), float(x[0] + rng.normal(0, 5))))
    schema = "opg_flt_no int, local_dep_dt date, split string, features array<double>, label double"
    vectors = spark.createDataFrame(flights, schema)
    # 20 train dates: the first 15 fit, the 15 flights of the others calibrate.
    model = fit_ridge(vectors.where(F.col("local_dep_dt") < F.lit(first + dt.timedelta(days=15))), layout.width)
    errors = sorted(abs(float(model.predict_numpy(np.array(f[3]))) - f[4]) for f in flights[45:60])
    half = errors[math.ceil(0.9 * 16) - 1]

    def ranges(v):
        monkeypatch.setattr(modelling, "build_training_sets", lambda _: TrainingSets(v, layout, {}))
        return modelling.forecast_ranges(spark, "unread").orderBy("local_dep_dt", "opg_flt_no").collect()

    got = ranges(vectors)
    assert len(got) == 15
    for r, f in zip(got, flights[60:], strict=True):
        p = float(model.predict_numpy(np.array(f[3])))
        assert (r["prediction"], r["low"], r["high"]) == pytest.approx((p, p - half, p + half))
        assert r["inside"] == (r["low"] <= f[4] <= r["high"])
    other = ranges(vectors.withColumn("label", F.when(F.col("split") == "test", F.lit(0.0)).otherwise(F.col("label"))))
    for c in ("prediction", "low", "high"):
        assert [r[c] for r in other] == pytest.approx([r[c] for r in got])


def test_replayed_runs_forecast_the_flights_of_each_day(spark, sf001):
    """On the test tables: the flight of the last run is forecast again a week later, from more bookings."""
    last = daily.last_forecast_day(Tables(spark, sf001))
    days = [last, last + dt.timedelta(days=7)]
    got = daily.forecast_revisions(spark, sf001, days).collect()
    key = ("opg_flt_no", "local_flt_dt", "horizon")
    want = daily.daily_forecast_run(spark, sf001, last).select(*key).collect()
    assert want and sorted(tuple(r[c] for c in key) for r in got if r["run_dt"] == last) == sorted(map(tuple, want))
    before = {(r["opg_flt_no"], r["local_flt_dt"]): r for r in got if r["run_dt"] == days[0]}
    for r in got:
        old = before.get((r["opg_flt_no"], r["local_flt_dt"])) if r["run_dt"] == days[1] else None
        assert r["revision"] == (None if old is None else r["predicted_flown_pax"] - old["predicted_flown_pax"])
        assert old is None or r["horizon"] <= old["horizon"]
