"""Estimators checked against closed forms and their stated objectives.

The regression rows are made up for the tests: random features with a
duplicated and a constant column, and a noisy linear label.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcurve.models import forest, mlp
from loadcurve.models.forest import fit_random_forest
from loadcurve.models.linear import fit_least_squares, fit_linear_svr, fit_ridge
from loadcurve.models.mlp import fit_mlp
from loadcurve.operators.features import FeatureLayout

WIDTH = 6


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    n = 60
    x = rng.normal(50, 10, size=(n, WIDTH))
    x[:, 3] = x[:, 1]
    x[:, 5] = 2019.0
    y = 3 + x[:, 0] * 0.5 - x[:, 2] * 0.25 + rng.normal(0, 2, n) + 40
    rows = [
        (600 + i, dt.date(2019, 1, 1) + dt.timedelta(days=i), "train" if i < 45 else "test", x[i].tolist(), float(y[i]))
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "opg_flt_no int, local_dep_dt date, split string, features array<double>, label double")
    return df, x, y


def _pred(model, df):
    return np.array([r["prediction"] for r in model.transform(df).orderBy("opg_flt_no").collect()])


def test_least_squares_fitted_values(data):
    df, x, y = data
    train = df.where(F.col("split") == "train")
    m = fit_least_squares(train, WIDTH)
    xt, yt = x[:45], y[:45]
    z = np.hstack([xt, np.ones((45, 1))])
    ref = z @ np.linalg.lstsq(z, yt, rcond=None)[0]
    got = _pred(m, train)
    assert np.allclose(got, ref, rtol=1e-6, atol=1e-6)


def test_ridge_closed_form(data):
    df, x, y = data
    train = df.where(F.col("split") == "train")
    m = fit_ridge(train, WIDTH, alpha=1.0)
    xt, yt = x[:45], y[:45]
    mx, my = xt.mean(axis=0), yt.mean()
    xc = xt - mx
    norm = np.sqrt((xc**2).sum(axis=0))
    keep = norm > 0
    xs = xc[:, keep] / norm[keep]
    beta = np.linalg.solve(xs.T @ xs + np.eye(keep.sum()), xs.T @ (yt - my))
    ref = xs @ beta + my
    assert np.allclose(_pred(m, train), ref, rtol=1e-6)


def test_svr_beats_mean_objective(data):
    df, x, y = data
    train = df.where(F.col("split") == "train")
    m = fit_linear_svr(train, WIDTH)
    yt = y[:45]
    mean_obj = np.abs(yt - yt.mean()).sum()
    obj = 0.5 * float(m.coef @ m.coef) + np.abs(yt - x[:45] @ m.coef - m.intercept).sum()
    assert obj <= mean_obj + 1e-9
    assert np.all(np.isfinite(_pred(m, df)))


def _small(spark, xs, ys):
    return spark.createDataFrame([([float(x)], float(y)) for x, y in zip(xs, ys)], "features array<double>, label double").coalesce(2)


def test_svr_reports_its_distance_to_the_best_objective(spark):
    """Two rows at -1 and 1 pull a slope of at most 2; a tube of half a passenger spares each row that much."""
    for epsilon, best in ((0.0, 8.0), (0.5, 7.0)):
        m = fit_linear_svr(_small(spark, [-1, 1], [-5, 5]), 1, epsilon=epsilon)
        assert m.params["converged"] and best <= m.params["objective"] + 1e-9 <= best + m.params["gap"] + 2e-9
        assert m.params["gap"] <= 0.005 * m.params["objective"] and m.coef[0] == pytest.approx(2.0, abs=0.3)


def test_svr_matches_a_search_over_all_lines(spark):
    rng = np.random.default_rng(4)
    xs, ys = rng.normal(0, 2, 12), rng.normal(20, 6, 12)
    slopes, levels = np.meshgrid(np.linspace(-6, 6, 601), np.linspace(0, 40, 801))
    for epsilon in (0.0, 2.0):
        errors = np.maximum(np.abs(ys[:, None, None] - xs[:, None, None] * slopes - levels) - epsilon, 0).sum(axis=0)
        best = (0.5 * slopes**2 + errors).min()
        m = fit_linear_svr(_small(spark, xs, ys), 1, epsilon=epsilon)
        assert m.params["objective"] - m.params["gap"] <= best + 1e-9
        assert m.params["objective"] <= best * 1.005 + 1e-9


def test_mlp_non_negative_and_better_than_mean(data):
    df, x, y = data
    m = fit_mlp(df, WIDTH, epochs=60, seed=3)
    p = _pred(m, df)
    assert np.all(p >= 0)
    yt = y[:45]
    assert np.mean((p[:45] - yt) ** 2) < np.var(yt)
    assert len(m.history) == 60 and m.history[0][0] == 1


def test_epoch_errors_make_a_table(spark, data):
    """The history goes into a DataFrame as it is; without other rows than train there is no validation error."""
    df, _, _ = data
    for rows, validated in ((df, 3), (df.where(F.col("split") == "train"), 0)):
        history = fit_mlp(rows, WIDTH, epochs=3, seed=3).history
        table = spark.createDataFrame(history, "epoch int, train_mae double, val_mae double")
        assert table.agg(F.count("train_mae"), F.count("val_mae")).first() == (3, validated)


def test_network_trains_in_slices_and_shards(data):
    """Averaged shards still learn, also where a round sees only a slice of the rows."""
    df, _, y = data
    for batches in (14, 1):
        m = fit_mlp(df, WIDTH, epochs=60, seed=3, shards=5, round_batches=batches)
        assert np.mean((_pred(m, df)[:45] - y[:45]) ** 2) < np.var(y[:45])
        assert [h[0] for h in m.history] == list(range(1, 61)) and m.params["shards"] == 5


def test_learning_curve_has_a_row_for_every_epoch(spark, sf001):
    from loadcurve.plans import modelling

    got = modelling.learning_curve(spark, sf001).orderBy("epoch").collect()
    assert [r["epoch"] for r in got] == list(range(1, 301)) and all(r["train_mae"] >= 0 and r["val_mae"] >= 0 for r in got)


def test_rounds_follow_from_what_shards_hold(spark, data, tmp_path, monkeypatch):
    """A pass is one round, however many mini-batches it takes, until the shards can't hold the flights."""
    df, _, y = data
    for rows, rounds in ((1000, 8), (5, 16)):
        monkeypatch.setattr(mlp, "SHARD_ROWS", rows)
        path = str(tmp_path / f"progress-{rows}")
        m = fit_mlp(df, WIDTH, epochs=8, seed=3, shards=5, round_batches=1, progress_path=path)
        assert spark.read.parquet(path).count() == rounds and [h[0] for h in m.history] == list(range(1, 9))
        assert np.mean((_pred(m, df)[:45] - y[:45]) ** 2) < np.var(y[:45])


def test_stopped_network_goes_on_from_its_last_round(spark, data, tmp_path, monkeypatch):
    df, _, _ = data
    want = fit_mlp(df, WIDTH, epochs=40, seed=3, round_batches=14)
    path, store = str(tmp_path / "progress"), mlp._store_round
    rounds = []

    def stop_after_two(session, where, number, state, errors):
        store(session, where, number, state, errors)
        rounds.append(number)
        if len(rounds) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(mlp, "_store_round", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        fit_mlp(df, WIDTH, epochs=40, seed=3, round_batches=14, progress_path=path)
    got = fit_mlp(df, WIDTH, epochs=40, seed=3, round_batches=14, progress_path=path)
    assert rounds == list(range(len(rounds))) and len(rounds) > 2
    assert np.allclose(_pred(got, df), _pred(want, df)) and np.allclose(got.history, want.history)


def test_order_and_partitioning_do_not_change_predictions(data):
    df, _, _ = data
    shuffled = df.orderBy(F.rand(11)).repartition(5)
    for fit in (
        lambda d: fit_ridge(d.where(F.col("split") == "train"), WIDTH),
        lambda d: fit_linear_svr(d.where(F.col("split") == "train"), WIDTH),
        lambda d: fit_mlp(d, WIDTH, epochs=20, seed=1),
        lambda d: fit_random_forest(d.where(F.col("split") == "train"), trees=10, seed=2),
    ):
        a = _pred(fit(df), df)
        b = _pred(fit(shuffled), df)
        assert np.allclose(a, b, rtol=1e-9, atol=1e-9)


def test_forest_does_not_depend_on_shuffle_partitions(spark, data, monkeypatch):
    df, _, _ = data
    # Several partitions also for these few rows.
    monkeypatch.setattr(forest, "PARTITION_ROWS", 20)
    before, fits = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in (4, 40):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fits.append(_pred(fit_random_forest(df.where(F.col("split") == "train"), trees=10, seed=2), df))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert np.array_equal(*fits)


def test_trees_split_by_spark_equal_those_of_one_task(data, monkeypatch):
    df, _, y = data
    fits = []
    for rows in (1000, 10):
        monkeypatch.setattr(forest, "PARTITION_ROWS", rows)
        fits.append(_pred(fit_random_forest(df.where(F.col("split") == "train"), trees=10, seed=2), df))
    assert np.allclose(*fits) and np.mean((fits[0][:45] - y[:45]) ** 2) < np.var(y[:45]) / 2


def test_group_errors_add_up_to_split_errors(spark, sf001):
    from loadcurve.plans import modelling

    by_group = modelling.route_group_errors(spark, sf001)
    overall = modelling.error_metrics(spark, sf001)
    for r in overall.collect():
        parts = by_group.where(F.col("split") == r["split"]).collect()
        assert sum(p["n"] for p in parts) == r["n"]
        sq = sum(p["n"] * p["rmse"] ** 2 for p in parts) / r["n"]
        assert sq ** 0.5 == pytest.approx(r["rmse"], rel=1e-9)
        assert sum(p["n"] * p["mae"] for p in parts) / r["n"] == pytest.approx(r["mae"], rel=1e-9)


def test_forecasts_equal_test_split_predictions(spark, sf001):
    from loadcurve.plans import modelling
    from loadcurve.plans.panel import build_training_sets
    from loadcurve.sources.tables import Tables

    got = modelling.forecast_vs_actual(spark, sf001)
    ts = build_training_sets(Tables(spark, sf001), horizon=7)
    test = modelling.fit_model(ts, "ridge").transform(ts.vectors.where(F.col("split") == "test"))
    want = test.select("opg_flt_no", F.col("local_dep_dt").alias("local_flt_dt"),
                       F.col("prediction").cast("long").alias("want_pax"))
    both = got.join(want, ["opg_flt_no", "local_flt_dt"], "inner").collect()
    assert len(both) > 0
    assert all(r["predicted_flown_pax"] == r["want_pax"] for r in both)
    flown = [r for r in got.collect() if r["actual_flown_pax"] is not None]
    assert flown and all(r["error_pax"] == r["predicted_flown_pax"] - r["actual_flown_pax"] for r in flown)
