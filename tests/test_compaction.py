"""A compacted stream output plus the batches after it folds to the same table as all batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loadcurve.sources.tables import fresh_dir
from loadcurve.streaming.compaction import latest_compaction
from loadcurve.streaming.held import compact_held, held_from_deltas, sum_deltas

SCHEMA = (
    "snapshot_dt date, local_upl_dt date, opg_flt_no int, upl_stn_cd string, dsg_stn_cd string, cbn_cd string, "
    "bus_psjs bigint, leis_psjs bigint, psjs bigint, net_rev_otx decimal(18,2)"
)


def _batch(spark, base, batch_id, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{base}/deltas/batch_id={batch_id}")


def _differs(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_compaction_equals_folding_every_batch(spark):
    d = dt.date(2019, 5, 1)
    # Made-up deltas: the same group in several batches, and a negative delta.
    g1 = (d, dt.date(2019, 6, 1), 601, "XHA", "QKE", "M")
    g2 = (d, dt.date(2019, 6, 1), 601, "XHA", "QKE", "C")
    base = fresh_dir(spark, "compaction-test")
    _batch(spark, base, 0, [(*g1, 1, 2, 3, Decimal("10.00")), (*g2, 0, 1, 1, Decimal("5.00"))])
    _batch(spark, base, 1, [(*g1, 0, -1, -1, Decimal("-2.50"))])
    assert latest_compaction(spark, f"{base}/compacted") is None
    assert compact_held(spark, f"{base}/deltas", f"{base}/compacted") == 1
    # A rerun with no new batch adds nothing.
    assert compact_held(spark, f"{base}/deltas", f"{base}/compacted") == 1
    _batch(spark, base, 2, [(*g1, 2, 0, 2, Decimal("7.25"))])

    every = sum_deltas(spark.read.parquet(f"{base}/deltas").drop("batch_id"))
    got = held_from_deltas(spark, f"{base}/deltas", f"{base}/compacted")
    assert _differs(got, every) == 0
    assert compact_held(spark, f"{base}/deltas", f"{base}/compacted") == 2
    assert _differs(held_from_deltas(spark, f"{base}/deltas", f"{base}/compacted"), every) == 0
    row = {r["cbn_cd"]: r for r in got.collect()}["M"]
    assert (row["bus_psjs"], row["leis_psjs"], row["psjs"], row["net_rev_otx"]) == (3, 1, 4, Decimal("14.75"))
