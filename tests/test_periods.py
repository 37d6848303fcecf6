"""Jobs for a period or a day: later periods extend earlier ones, and a forecast knows nothing of the days after it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadcurve.plans import daily
from loadcurve.plans.panel import build_clean_panel, build_snapshot_panel, gap_bridged_panel
from loadcurve.plans.staging import scheduled_period, staging_tables_load
from loadcurve.sources.tables import SOURCE_TABLES, Tables, fresh_dir


def rows(df):
    return sorted(df.collect(), key=str)


def test_staging_in_two_periods_equals_one(spark, sf001):
    _, last = scheduled_period(Tables(spark, sf001))
    first, middle = last - dt.timedelta(days=60), last - dt.timedelta(days=30)
    whole = rows(staging_tables_load(spark, sf001, (first, last)).where("staging_table != 'capacity'"))
    assert {r["staging_table"] for r in whole} == {"held", "schedule", "flown_pax", "flown_capacity"}
    path = fresh_dir(spark, "two-periods")
    staging_tables_load(spark, sf001, (first, middle), path)
    for _ in range(2):
        later = staging_tables_load(spark, sf001, (middle + dt.timedelta(days=1), last), path)
        assert rows(later.where("staging_table != 'capacity'")) == whole


def test_forecast_ignores_what_is_dated_after_its_day(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    day = daily.last_forecast_day(t)
    want = rows(daily.daily_forecast_run(spark, sf001, day))
    assert want and all(0 < (r["local_flt_dt"] - day).days <= r["horizon"] <= 42 for r in want)
    known = daily.known_by(t, day)
    for name in SOURCE_TABLES:
        getattr(known, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    for got, expected in zip(rows(daily.daily_forecast_run(spark, str(tmp_path), day)), want, strict=True):
        assert got[:5] == expected[:5] and got["predicted_sf"] == pytest.approx(expected["predicted_sf"])
    assert known.booking_legs.agg(F.max("snapshot_dt")).first()[0] <= day


def test_rows_loaded_after_the_forecast_day_are_not_known(spark, sf001):
    t = Tables(spark, sf001)
    day = daily.last_forecast_day(t)
    late = t.booking_legs.where(F.col("snapshot_dt") == F.lit(day)).withColumn("load_ts", F.col("load_ts") + F.expr("INTERVAL 1 DAY"))
    assert late.count() > 0
    with_late = daily.known_by(t.replaced(booking_legs=t.booking_legs.unionByName(late)), day).booking_legs
    known = daily.known_by(t, day).booking_legs
    assert with_late.count() == known.count() and known.where(F.col("snapshot_dt") == F.lit(day)).count() > 0


def test_future_flights_carry_last_years_passengers(spark, sf001):
    """Counted here straight from the coupons, for flights that depart after the day of the forecast."""
    t = Tables(spark, sf001)
    day = daily.last_forecast_day(t)
    rows = build_clean_panel(daily.known_by(t, day), forecast=True, drop_incomplete=False).rows.where(F.col("local_dep_dt") > F.lit(day))
    tickets = Counter((r[0], r[1]) for r in t.ticket_docs.where("doc_typ_cd = 'TICKET'").select("aln_no", "prime_doc_id").collect())
    flown: Counter = Counter()
    for r in t.coupons.where("opg_aln_cd = 'ZX' AND cpn_usage_cd = 'T' AND rev_pax_ind = 'Y'").collect():
        leg = (r["upl_dt"] + dt.timedelta(days=365), r["opg_flt_no"], r["upl_stn_cd"], r["dsg_stn_cd"], r["opg_cbn_cd"])
        flown[leg] += tickets[r["aln_no"], r["prime_doc_id"]]
    got = {tuple(r)[:5]: r["psjs_ly"] for r in rows.select("local_dep_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd", "psjs_ly").collect()}
    assert got == {leg: flown[leg] for leg in got} and any(got.values())


def test_a_missing_snapshot_day_reads_as_the_one_before(spark, sf001):
    t = Tables(spark, sf001)
    held_by_day = gap_bridged_panel(spark, sf001).groupBy("snapshot_dt").agg(F.sum("held_psjs").alias("n"))
    day = held_by_day.join(t.booking_legs.select("snapshot_dt").distinct(), "snapshot_dt").orderBy(F.desc("n")).first()[0]
    gone = t.replaced(booking_legs=t.booking_legs.where(F.col("snapshot_dt") != F.lit(day)))

    def held(tables: Tables, bridge_gaps: bool) -> int:
        return build_snapshot_panel(tables, forecast=True, snapshot_days=[day], bridge_gaps=bridge_gaps).agg(F.sum("held_psjs")).first()[0]

    whole = held(t, False)
    assert whole > 0 and held(t, True) == whole
    assert not held(gone, False)
    assert held(gone, True) == pytest.approx(whole, rel=0.25)
