"""Stored training sets read back unchanged and fit the same model; the forecast manifest lists the flights."""

from __future__ import annotations

import numpy as np
import pytest

from loadcurve.models.linear import fit_ridge
from loadcurve.plans.panel import build_training_sets, load_training_sets, store_training_sets
from loadcurve.sources.tables import Tables, fresh_dir
from loadcurve.sources.vectors import write_forecast_manifest


def _differs(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_training_sets_round_trip(spark, sf001):
    ts = build_training_sets(Tables(spark, sf001))
    path = fresh_dir(spark, "vectors-test")
    store_training_sets(ts, path)
    back = load_training_sets(spark, path)
    assert back.layout == ts.layout
    assert back.bounds == ts.bounds
    assert back.vectors.columns == ts.vectors.columns
    assert _differs(back.vectors, ts.vectors) == 0

    width = ts.layout.width
    a = fit_ridge(ts.vectors.where("split = 'train'"), width)
    b = fit_ridge(back.vectors.where("split = 'train'"), width)
    assert np.allclose(a.coef, b.coef) and a.intercept == pytest.approx(b.intercept)


def test_stored_vectors_must_match_their_layout(spark, sf001):
    from pyspark.sql import functions as F

    ts = build_training_sets(Tables(spark, sf001))
    path = fresh_dir(spark, "vectors-test")
    # Made up for the test: vectors one position short of their layout, as a damaged file would hold.
    short = ts.vectors.withColumn("features", F.slice("features", 1, ts.layout.width - 1))
    store_training_sets(type(ts)(short, ts.layout, ts.bounds), path)
    with pytest.raises(ValueError, match="layout width"):
        load_training_sets(spark, path)


def test_forecast_manifest(spark, sf001):
    ts = build_training_sets(Tables(spark, sf001))
    path = fresh_dir(spark, "manifest-test")
    write_forecast_manifest(ts.vectors, path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["opg_flt_no", "local_flt_dt", "total_capacity"]
    want = ts.vectors.selectExpr("cast(opg_flt_no as string)", "cast(local_dep_dt as string)", "cast(total_capacity as string)")
    assert _differs(back, want.toDF(*back.columns)) == 0
