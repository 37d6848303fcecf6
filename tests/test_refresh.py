"""The stored panel, refreshed after more booking rows load, equals a full rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadcurve.operators import panel as pn
from loadcurve.plans.panel import build_snapshot_panel
from loadcurve.plans.refresh import _write_state, changed_days, read_watermark, refresh_panel, store_panel
from loadcurve.sources.tables import Tables, fresh_dir


def _differs(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_shift_days_are_inverse():
    d = dt.date(2019, 6, 1)
    assert d in pn.read_days(pn.reading_days({d}))
    assert pn.reading_days({d}) == {d + dt.timedelta(days=k) for k in (0, 7, 28, 358, 365, 372, 393)}


def test_refresh_matches_full_rebuild_and_reruns(spark, sf001):
    t = Tables(spark, sf001)
    # Rows loaded before this cut form the earlier state; the rest arrive later,
    # both new snapshot days and late rows of days already stored.
    cut = dt.datetime(2019, 9, 1)
    earlier = t.booking_legs.where(F.col("load_ts") < F.lit(cut))
    path = fresh_dir(spark, "panel-refresh-test") + "/panel"

    stored = store_panel(t.replaced(booking_legs=earlier), path)
    full = build_snapshot_panel(t).select(*stored.columns)
    assert _differs(stored, full) > 0
    old_mark = read_watermark(spark, path)

    assert _differs(refresh_panel(t, path), full) == 0
    assert read_watermark(spark, path) > old_mark
    # A second refresh finds nothing new and changes nothing.
    assert _differs(refresh_panel(t, path), full) == 0
    # A run stopped before it moved the watermark is simply run again.
    _write_state(spark, path, old_mark)
    assert _differs(refresh_panel(t, path), full) == 0


def test_refresh_notices_retimed_flights_new_aircraft_and_late_coupons(spark, sf001):
    t = Tables(spark, sf001)
    path = fresh_dir(spark, "panel-refresh-test") + "/panel"
    stored = store_panel(t, path)
    assert changed_days(t, path) == {}
    leg = stored.where("flown_pax > 0").orderBy("snapshot_dt", "opg_flt_no").first()
    flight, day = leg["opg_flt_no"], F.lit(leg["local_dep_dt"])

    # Changes made up for the test, to one flight on one day.
    schedule, capacity, coupons = t.schedule_versions, t.capacity_versions, t.coupons
    ours = (F.col("operating_flt_no") == flight) & (F.col("sched_dep_dt") == day)
    later = t.replaced(
        schedule_versions=schedule.withColumn("sched_dep_tm", F.when(ours, F.expr("sched_dep_tm + INTERVAL 10 MINUTES")).otherwise(F.col("sched_dep_tm"))),
        capacity_versions=capacity.withColumn("capacity_qty", F.when(ours, F.col("capacity_qty") - 1).otherwise(F.col("capacity_qty"))),
        coupons=coupons.where(~((F.col("opg_flt_no") == flight) & (F.col("upl_dt") == day))),
    )
    full = build_snapshot_panel(later).select(*stored.columns)
    touched = changed_days(later, path)
    assert leg["snapshot_dt"] in touched and len(touched) < stored.select("snapshot_dt").distinct().count()
    assert _differs(refresh_panel(later, path), full) == 0


def test_refresh_drops_days_without_rows(spark, sf001):
    t = Tables(spark, sf001)
    path = fresh_dir(spark, "panel-refresh-test") + "/panel"
    last = store_panel(t, path).agg(F.max("local_dep_dt")).first()[0]
    # Made up for the test: the last eight weeks of departures vanish from the schedule.
    fewer = t.replaced(schedule_versions=t.schedule_versions.where(F.col("local_flt_dt") < F.lit(last - dt.timedelta(days=56))))
    got = refresh_panel(fewer, path)
    assert _differs(got, build_snapshot_panel(fewer).select(*got.columns)) == 0
