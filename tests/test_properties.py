"""Laws the jobs must keep, on the given tables and on the odd copy with nulls and repeats."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loadcurve.operators.bookings import HELD_KEY
from loadcurve.operators.features import FeatureLayout
from loadcurve.plans import bookings, flights, flown, market, panel, schedule
from loadcurve.sources.tables import Tables


def test_business_plus_leisure_is_total(spark, sf001):
    h = bookings.held_bookings(spark, sf001)
    bad = h.where(
        (F.col("bus_psjs") + F.col("leis_psjs") != F.col("psjs"))
        | (F.col("bus_rev_otx") + F.col("leis_rev_otx") != F.col("net_rev_otx"))
    )
    assert bad.count() == 0


def test_incremental_load_is_idempotent_and_equals_full(spark, sf001):
    t = Tables(spark, sf001)
    period = bookings.own_departure_period(t.booking_legs)
    full = tempfile.mkdtemp(prefix="held-full-") + "/t"
    part = tempfile.mkdtemp(prefix="held-part-") + "/t"
    bookings.load_held_snapshots(spark, t.booking_legs, t.booking_scores, full, period)
    n_full = spark.read.parquet(full).count()
    bookings.load_held_snapshots(spark, t.booking_legs, t.booking_scores, full, period)
    assert spark.read.parquet(full).count() == n_full
    # A first load of a shorter period, then the whole period, ends equal to one full load.
    half = (period[0], period[0] + (period[1] - period[0]) / 2)
    bookings.load_held_snapshots(spark, t.booking_legs, t.booking_scores, part, half)
    bookings.load_held_snapshots(spark, t.booking_legs, t.booking_scores, part, period)
    a = spark.read.parquet(full)
    b = spark.read.parquet(part).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        bookings.held_bookings,
        bookings.booking_pickup,
        bookings.booking_legs_validation,
        schedule.capacity_as_of,
        flown.flown_pax_staging,
        flown.show_up_rates,
        market.fare_comparison_extract,
        market.seat_availability_extract,
        panel.snapshot_panel,
        panel.prior_year_held,
        flights.flight_booking_curve,
    ],
    ids=lambda f: f.__name__,
)
def test_jobs_run_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() >= 0


def test_validation_counts_add_up(spark, odd):
    out = bookings.booking_legs_validation(spark, odd)
    n_in = Tables(spark, odd).booking_legs.count()
    assert out.count() == n_in
    reasons = {r["reason"] for r in out.select("reason").distinct().collect()}
    assert reasons <= {None, "null_cabin", "null_carrier", "partner", "bad_pax", "negative_gross",
                       "after_departure", "no_schedule", "repeat"}


def test_training_vectors_have_layout_width(spark, sf001):
    ts = panel.build_training_sets(Tables(spark, sf001))
    widths = {r[0] for r in ts.vectors.select(F.size("features")).distinct().collect()}
    assert widths == {ts.layout.width}
    assert ts.layout == FeatureLayout(ts.layout.dtds, ts.layout.levels)
    assert {r[0] for r in ts.vectors.select("split").distinct().collect()} <= {"train", "test"}


def test_the_full_curve_stores_only_the_bookings_it_shows(spark, sf001, monkeypatch):
    tables, stored = {}, flights.stored
    monkeypatch.setattr(flights, "stored", lambda df, label: tables.setdefault(label, stored(df, label)))
    flights.full_booking_curve(spark, sf001)
    held = tables["held"]
    assert held.columns == [*HELD_KEY, "psjs", "bus_psjs"]
    lead = F.datediff("local_upl_dt", "snapshot_dt")
    assert tuple(held.agg(F.min(lead), F.max(lead)).first()) == (0, 70)
