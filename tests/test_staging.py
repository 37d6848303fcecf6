"""Staged tables after stops, late files and further ranges."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadcurve.plans import bookings, flown, schedule
from loadcurve.sources import staging
from loadcurve.sources.staging import replace_days
from loadcurve.sources.tables import Tables
from loadcurve.streaming.held import held_from_deltas, start_held_stream, unseen_rows


def same(a, b) -> bool:
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


def test_a_load_that_was_stopped_is_made_whole(spark, sf001):
    path = tempfile.mkdtemp(prefix="held-") + "/t"
    whole = spark.createDataFrame(bookings.held_snapshot_load(spark, sf001, staging_path=path).collect())
    files = sorted(glob.glob(f"{path}/load=*/snapshot_dt=*/*.parquet"))
    assert len(files) <= 2 * len(glob.glob(f"{path}/load=*/snapshot_dt=*"))
    for f in files[::3]:
        os.remove(f)
    # A day that a stopped load has begun, without an entry in the log.
    spark.read.parquet(files[1]).limit(1).write.parquet(f"{path}/load=stopped/snapshot_dt=2017-01-01")
    again = bookings.held_snapshot_load(spark, sf001, staging_path=path)
    assert again.count() == whole.count() and same(whole, again)


def test_a_load_takes_only_the_booking_rows_it_lacks(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    path = tempfile.mkdtemp(prefix="held-") + "/t"
    taken, scored = [], bookings.bk.scored_booking_rows
    monkeypatch.setattr(bookings.bk, "scored_booking_rows", lambda rows, *rest: taken.append(rows.count()) or scored(rows, *rest))
    day = dt.date(2019, 3, 1)
    for last in (day, day + dt.timedelta(1)):
        bookings.load_held_snapshots(spark, t.booking_legs, t.booking_scores, path, (day, last))
    assert 0 < taken[1] < taken[0] < t.booking_legs.count()


def test_further_ranges_add_to_those_staged_before(spark, sf001):
    for job, day, names in (
        (flown.flown_pax_staging, "local_upl_dt", ("start", "end")),
        (flown.flown_capacity_staging, "gmt_flt_dt", ("start", "end")),
        (schedule.schedule_staging, "snapshot_dt", ("snap_from", "snap_to")),
    ):
        path = tempfile.mkdtemp(prefix="staged-") + "/t"
        ranges = [("2018-06-01", "2018-09-30"), ("2019-01-01", "2019-02-28"), ("2018-06-01", "2018-09-30")]
        for bounds in ranges:
            out = job(spark, sf001, path=path, **dict(zip(names, bounds, strict=True)))
        want = job(spark, sf001).where(F.col(day).between(*ranges[0]) | F.col(day).between(*ranges[1]))
        assert want.count() > 0 and same(want, out)


def test_a_repeated_key_is_not_staged(spark):
    rows = spark.createDataFrame([("2018-01-01", 1, "a"), ("2018-01-01", 1, "b")], "day string, flight int, note string")
    with pytest.raises(ValueError, match="not unique"):
        replace_days(rows, tempfile.mkdtemp(prefix="staged-") + "/t", "day", ["day", "flight"])


def test_readers_see_a_load_only_when_it_is_whole(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="staged-") + "/t"
    table = lambda *rows: spark.createDataFrame(rows, "day date, flight int, pax int")
    one, two, three = (dt.date(2018, 1, d) for d in (1, 2, 3))
    seen = lambda: sorted(tuple(r)[1:] for r in staging.loaded_rows(spark, path, "day").select("day", "flight", "pax").collect())
    staging.add_load(table((one, 1, 10), (two, 1, 20)), path, "day", ["day", "flight"])
    reader = staging.loaded_rows(spark, path, "day")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        # The rows are on storage by now, the entry is not.
        m.setattr(staging, "assert_unique", stop)
        staging.add_load(table((one, 1, 99), (three, 1, 99)), path, "day", ["day", "flight"])
    assert seen() == [(1, 10), (1, 20)]
    with pytest.raises(ValueError, match="not unique"):
        staging.add_load(table((one, 1, 98), (one, 1, 97)), path, "day", ["day", "flight"])
    assert seen() == [(1, 10), (1, 20)]
    # The first day gets another row, the second is replaced, the third is new.
    staging.add_load(table((one, 2, 11), (two, 1, 21), (three, 1, 30)), path, "day", ["day", "flight"], extended=table((one, 0, 0)))
    assert seen() == [(1, 10), (1, 21), (1, 30), (2, 11)]
    assert sorted(r["pax"] for r in reader.collect()) == [10, 20]
    staging.add_load(table((one, 5, 12)), path, "day", ["day", "flight"])
    assert seen() == [(1, 21), (1, 30), (5, 12)]


def test_loads_with_folders_of_their_own_are_still_read(spark):
    path = tempfile.mkdtemp(prefix="staged-") + "/t"
    table = lambda *rows: spark.createDataFrame(rows, "day date, flight int")
    one, two = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    table((one, 1), (two, 1)).write.partitionBy("day").parquet(f"{path}/load=a1")
    log = spark.createDataFrame([(one, 1, False, "a1"), (two, 1, False, "a1")], "day date, n_rows long, extends boolean, load string")
    log.withColumn("loaded_at", F.current_timestamp()).write.parquet(f"{path}/_loads")
    out = replace_days(table((two, 2), (two, 3)), path, "day", ["day", "flight"])
    assert sorted(map(tuple, out.collect())) == [(one, 1), (two, 2), (two, 3)]


def test_only_rows_repeated_whole_count_as_seen(spark):
    """One order on one flight and day in two cabins and on two legs, sent again with a third leg."""
    seen = tempfile.mkdtemp(prefix="held-rows-") + "/seen"
    rows = [("A", "B", "C", 1), ("A", "B", "M", 2), ("B", None, "M", 2)]
    schema = "upl_stn_cd string, dsg_stn_cd string, cbn_cd string, pax_qty int"
    same_flight = {"snapshot_dt": F.lit("2018-01-01").cast("date"), "bkg_order_id": F.lit(1), "opg_flt_no": F.lit(7)}
    batch = lambda rows: spark.createDataFrame(rows, schema).withColumns(same_flight)
    assert unseen_rows(batch(rows + rows[:1]), 0, seen).count() == 3
    assert [r["upl_stn_cd"] for r in unseen_rows(batch([*rows, ("D", "E", "M", 2)]), 1, seen).collect()] == ["D"]


def test_a_batch_is_read_once_and_copies_are_found_by_load_time(spark):
    """Copies that come late, without a load time or without a snapshot day count once."""
    seen = tempfile.mkdtemp(prefix="held-rows-") + "/seen"
    schema = "snapshot_dt string, load_ts string, pax_qty int"
    first = [("2018-01-01", "2018-01-02 01:00:00", 1), ("2018-01-01", None, 2), (None, "2018-01-02 02:00:00", 3), (None, None, 4)]
    second = [*first, *first, ("2018-01-05", "2018-01-06 01:00:00", 5), ("2018-01-01", "2018-01-06 01:00:00", 1)]
    third = [("2018-01-05", "2018-01-06 01:00:00", 5), ("2018-01-05", None, 5)]
    read = spark.sparkContext.accumulator(0)

    def counted(tables):
        for table in tables:
            read.add(len(table))
            yield table

    def unseen(rows, batch_id):
        batch = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
        typed = batch.withColumns({"snapshot_dt": F.to_date("snapshot_dt"), "load_ts": F.to_timestamp("load_ts")})
        return sorted((str(r["snapshot_dt"]), r["pax_qty"]) for r in unseen_rows(typed, batch_id, seen, "load_ts").collect())

    assert unseen(first, 0) == [("2018-01-01", 1), ("2018-01-01", 2), ("None", 3), ("None", 4)]
    for _ in range(2):  # The second time as after a restart.
        assert unseen(second, 1) == [("2018-01-01", 1), ("2018-01-05", 5)]
    assert unseen(third, 2) == [("2018-01-05", 5)]
    assert read.value == len(first) + 2 * len(second) + len(third)


def test_rows_kept_by_snapshot_day_count_as_seen(spark):
    """The folders that streams wrote before."""
    seen = tempfile.mkdtemp(prefix="held-rows-") + "/seen"
    rows = spark.sql("SELECT DATE'2018-01-01' AS snapshot_dt, TIMESTAMP'2018-01-02 01:00:00' AS load_ts, id FROM range(3)")
    rows.where("id < 2").write.partitionBy("snapshot_dt").parquet(f"{seen}/batch_id=0")
    assert [r["id"] for r in unseen_rows(rows, 1, seen, "load_ts").collect()] == [2]


def test_the_held_stream_counts_files_that_arrive_late(spark, sf001):
    t = Tables(spark, sf001)
    base = tempfile.mkdtemp(prefix="held-stream-")
    middle = t.booking_legs.select(F.percentile_approx(F.unix_timestamp(F.col("load_ts").cast("timestamp")), 0.5)).first()[0]
    older = F.unix_timestamp(F.col("load_ts").cast("timestamp")) < middle
    # The newer half lands first; the older one follows after a restart, with some rows sent again.
    for part in (t.booking_legs.where(~older), t.booking_legs.where(older | (F.col("bkg_order_id") % 5 == 0))):
        part.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        start_held_stream(spark, f"{base}/landing", t.booking_legs.schema, t.booking_scores, f"{base}/checkpoint", f"{base}/deltas").awaitTermination()
    assert same(held_from_deltas(spark, f"{base}/deltas"), bookings.held_bookings(spark, sf001))
