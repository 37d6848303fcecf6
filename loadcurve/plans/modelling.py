"""Jobs that fit, evaluate, store and apply the flight-load models."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.columns import seat_factor, whole_passengers
from loadcurve.functions.constants import DEFAULTS
from loadcurve.models import metrics as mt
from loadcurve.models.forest import fit_random_forest
from loadcurve.models.linear import fit_least_squares, fit_linear_svr, fit_ridge
from loadcurve.models.mlp import fit_mlp
from loadcurve.models.store import check_layout, load_model, save_model
from loadcurve.operators import flown as fl
from loadcurve.operators.features import CONSTANTS, MARKET, check_levels
from loadcurve.plans.panel import TrainingSets, build_clean_panel, build_forecast_vectors, build_training_sets, flown_pax_once
from loadcurve.sources.staging import stored
from loadcurve.sources.vectors import write_forecast_manifest
from loadcurve.sources.tables import Tables, fresh_dir

MODEL_KINDS = ("linear", "ridge", "svr", "forest", "mlp")
SCORED_COLUMNS = ("opg_flt_no", "local_dep_dt", "split", "label", "prediction")


def fit_model(ts: TrainingSets, kind: str, seed: int = 0):
    """Fit one model kind on the train rows of the training sets."""
    return fit_vectors(ts.vectors, ts.layout.width, kind, seed)


def fit_vectors(vectors: DataFrame, width: int, kind: str, seed: int = 0):
    """Fit one model kind on the rows of split ``train``, with vectors of ``width`` values."""
    train = vectors.where(F.col("split") == "train")
    if kind == "linear":
        return fit_least_squares(train, width)
    if kind == "ridge":
        return fit_ridge(train, width, alpha=1.0)
    if kind == "svr":
        return fit_linear_svr(train, width, c=1.0, epsilon=0.0)
    if kind == "forest":
        return fit_random_forest(train, trees=100, seed=seed)
    if kind == "mlp":
        return fit_mlp(vectors, width, seed=seed)
    raise ValueError(f"unknown model {kind!r}; choose one of {MODEL_KINDS}")


def score(model, vectors: DataFrame) -> DataFrame:
    """Raw predictions for every flight of both splits."""
    return model.transform(vectors).select(*SCORED_COLUMNS)


def fit_and_store(spark: SparkSession, ts: TrainingSets, kind: str, seed: int = 0, path: str | None = None):
    """Fit, store with the layout under the shared folder, and score both splits."""
    model = fit_model(ts, kind, seed)
    path = path or fresh_dir(spark, f"model-{kind}")
    save_model(spark, model, ts.layout, path)
    return model, score(model, ts.vectors), path


def _fit_query(spark: SparkSession, base_dir: str, kind: str, seed: int = 0) -> DataFrame:
    ts = build_training_sets(Tables(spark, base_dir))
    _, scored, _ = fit_and_store(spark, ts, kind, seed)
    return scored


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares regression with an intercept; train and test predictions, model stored."""
    return _fit_query(spark, base_dir, "linear")


def fit_ridge_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge regression (alpha 1) on unit-norm columns; train and test predictions, model stored."""
    return _fit_query(spark, base_dir, "ridge")


def fit_linear_svr_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVR (C 1, epsilon 0) on unscaled vectors; train and test predictions, model stored."""
    return _fit_query(spark, base_dir, "svr")


def fit_random_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 100 bootstrap trees over all features; train and test predictions, model stored."""
    return _fit_query(spark, base_dir, "forest")


def fit_mlp_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 48-unit ReLU layer, ReLU output, Adam 5e-5, 300 epochs of 32; predictions, model stored."""
    return _fit_query(spark, base_dir, "mlp")


def _scored_default(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    ts = build_training_sets(Tables(spark, base_dir))
    return stored(score(fit_model(ts, kind), ts.vectors), "scored")


def error_metrics(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    """RMSE and MAE per split of a fitted model, on truncated values."""
    return mt.error_metrics(_scored_default(spark, base_dir, kind))


def r_squared(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    """R squared per split of a fitted model, from raw predictions."""
    return mt.r_squared(_scored_default(spark, base_dir, kind))


def prediction_spread(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    """Population standard deviation of predictions and labels per split."""
    return mt.prediction_spread(_scored_default(spark, base_dir, kind))


def raw_loss_metrics(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    """MSE and MAE of raw predictions per split."""
    return mt.raw_loss_metrics(_scored_default(spark, base_dir, kind))


def spot_check(spark: SparkSession, base_dir: str, kind: str = "ridge", split: str = "test", n: int = 15,
               seed: int = 0) -> DataFrame:
    """A seeded draw of flights of one split with predicted and actual passengers."""
    return mt.spot_check(spark, _scored_default(spark, base_dir, kind), split, n, seed)


def route_group_errors(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    """Error of a fitted model per split and route group of the flight's destination.

    The overall metrics can hide a route group that is forecast badly (a
    holiday destination whose demand the features miss); this breaks the
    truncated RMSE and MAE down by group and adds the mean raw error, whose
    sign says whether the group is forecast too high or too low.
    """
    ts = build_training_sets(Tables(spark, base_dir))
    scored = fit_model(ts, kind).transform(ts.vectors).select("split", "group", "label", "prediction")
    return mt.error_by_group(scored).select(
        "split", F.col("group").alias("route_group"), "n", "rmse", "mae", "bias", "mean_label"
    )


def model_training_report(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    """Fit the named model, store it and report n, r2, rmse, mae and spreads per split."""
    ts = build_training_sets(Tables(spark, base_dir))
    _, scored, _ = fit_and_store(spark, ts, kind)
    return mt.training_report(scored)


def model_comparison(spark: SparkSession, base_dir: str, kinds: tuple[str, ...] = MODEL_KINDS,
                     seed: int = 0) -> DataFrame:
    """Fit every model kind on one training set and rank them by test RMSE."""
    ts = build_training_sets(Tables(spark, base_dir))

    def tested(kind: str) -> tuple:
        rep = mt.training_report(score(fit_model(ts, kind, seed), ts.vectors)).where(F.col("split") == "test").first()
        return (kind, rep["rmse"], rep["mae"], rep["r2"]) if rep else (kind, None, None, None)

    # The network takes many small steps that leave most of a cluster free for the others.
    with ThreadPoolExecutor(len(kinds)) as pool:
        rows = list(pool.map(tested, kinds))
    # One row per model kind: five rows.
    report = spark.createDataFrame(rows, "model string, rmse double, mae double, r2 double")
    return mt.rank_models(report)


def forecast_backtest(spark: SparkSession, base_dir: str, kind: str = "ridge",
                      horizons: tuple[int, ...] = (42, 35, 28, 21, 14, 7)) -> DataFrame:
    """Refit at each horizon on the DTDs at or above it and score the test flights."""
    t = Tables(spark, base_dir)
    clean = build_clean_panel(t, drop_incomplete=False)
    rows = []
    for h in horizons:
        ts = build_training_sets(t, horizon=h, clean=clean)
        scored = score(fit_model(ts, kind), ts.vectors)
        rep = {r["split"]: r for r in mt.training_report(scored).collect()}
        tr, te = rep.get("train"), rep.get("test")
        rows.append(
            (h, tr["n"] if tr else 0, te["n"] if te else 0, te["rmse"] if te else None, te["mae"] if te else None,
             te["r2"] if te else None)
        )
    return spark.createDataFrame(rows, "horizon int, n_train bigint, n_test bigint, rmse double, mae double, r2 double")


def walk_forward_validation(spark: SparkSession, base_dir: str, kind: str = "ridge") -> DataFrame:
    """Error of each month's flights under a model fitted on all earlier flights, to see whether accuracy drifts.

    The earliest month only trains. Errors are of whole passengers; ``bias`` is the mean raw error,
    above 0 where the forecast is too high.
    """
    ts = build_training_sets(Tables(spark, base_dir))
    vectors = stored(ts.vectors.withColumn("month", F.trunc("local_dep_dt", "month")), "monthly-vectors")
    # One row per calendar month.
    months = sorted(r[0] for r in vectors.select("month").distinct().collect())
    rows = []
    for month in months[1:]:
        seen = vectors.where(F.col("month") <= F.lit(month)).withColumn(
            "split", F.when(F.col("month") < F.lit(month), "train").otherwise("test")
        )
        scored = fit_model(TrainingSets(seen, ts.layout, ts.bounds), kind).transform(seen)
        error = whole_passengers("prediction") - whole_passengers("label")
        test = F.col("split") == "test"
        rows.append((month, *scored.agg(
            F.count_if(~test), F.count_if(test),
            F.sqrt(F.avg(F.when(test, error * error))), F.avg(F.when(test, F.abs(error))),
            F.avg(F.when(test, F.col("prediction") - F.col("label"))),
        ).first()))
    return spark.createDataFrame(rows, "month date, n_train bigint, n_test bigint, rmse double, mae double, bias double")


def forecast_ranges(spark: SparkSession, base_dir: str, kind: str = "ridge", coverage: float = 0.9, fit_share: float = 0.75) -> DataFrame:
    """Each test flight's forecast with a range that should hold the flown passengers in ``coverage`` of all cases.

    The model is fitted on the earlier ``fit_share`` of the train dates. Its errors on the flights of the later
    ones, which it hasn't seen, set one half-width for all ranges: the error that ``coverage`` of them don't exceed.
    ``inside`` tells whether the flown passengers fell in the range. Without later train dates there is no range.
    """
    ts = build_training_sets(Tables(spark, base_dir))
    train = F.col("split") == "train"
    # One row per calendar day.
    dates = sorted(r[0] for r in ts.vectors.where(train).select("local_dep_dt").distinct().collect())
    fitted = dates[: math.floor(fit_share * len(dates))]
    if not fitted:
        raise ValueError(f"{len(dates)} train dates are too few to fit on a share of {fit_share}")
    later = train & (F.col("local_dep_dt") > F.lit(fitted[-1]))
    vectors = ts.vectors.withColumn("split", F.when(later, "calibrate").otherwise(F.col("split")))
    scored = stored(score(fit_vectors(vectors, ts.layout.width, kind), vectors), "scored")
    errors = scored.where(F.col("split") == "calibrate").select(F.abs(F.col("prediction") - F.col("label")).alias("error"))
    m = errors.count()
    width = mt.kth_smallest(errors, "error", min(m, math.ceil(round(coverage * (m + 1), 9))))
    half = F.lit(width).cast("double")
    low, high = F.col("prediction") - half, F.col("prediction") + half
    return scored.where(F.col("split") == "test").select(
        "opg_flt_no", "local_dep_dt", "prediction", low.alias("low"), high.alias("high"), "label",
        F.col("label").between(low, high).alias("inside"),
    )


def input_group(name: str) -> str:
    """The group of inputs that a position of the feature vector belongs to, by its name."""
    if name.endswith("_hist") or name.startswith("psjs_ly"):
        return "last_year"
    if name.startswith("held_"):
        return "bookings"
    if name in MARKET:
        return "seats" if name == "seats_avl" else "fares"
    if name in CONSTANTS:
        return "capacity" if name.startswith("capacity") else "calendar"
    return "route_group"


def input_group_value(spark: SparkSession, base_dir: str, kind: str = "ridge", side_by_side: int = 4) -> DataFrame:
    """Test error of the model refitted without each group of inputs, to see which extracts improve the forecast.

    The flights are the same in every fit. ``rmse_change`` is above 0 where the error grows without the group.
    ``side_by_side`` models are fitted at a time.
    """
    ts = build_training_sets(Tables(spark, base_dir))
    groups = [input_group(name) for _, name, _, _ in ts.layout.positions()]

    def tested(removed: str) -> tuple:
        left = [i for i, group in enumerate(groups) if group != removed]
        positions = F.array(*[F.lit(i) for i in left])
        vectors = ts.vectors.withColumn("features", F.transform(positions, lambda i: F.col("features")[i]))
        scored = score(fit_vectors(vectors, len(left), kind), vectors)
        test = mt.error_metrics(scored.where(F.col("split") == "test")).first()
        return (removed, len(left), *((test["rmse"], test["mae"]) if test else (None, None)))

    # The fits don't depend on each other.
    with ThreadPoolExecutor(side_by_side) as pool:
        rows = list(pool.map(tested, ("none", *sorted(set(groups)))))
    whole = rows[0][2]
    rows = [(*row, None if whole is None else row[2] - whole) for row in rows]
    # One row per group of inputs.
    return spark.createDataFrame(rows, "removed string, n_features int, rmse double, mae double, rmse_change double")


def learning_curve(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Train and validation MAE after each epoch of the network (test flights as validation)."""
    ts = build_training_sets(Tables(spark, base_dir))
    model = fit_mlp(ts.vectors, ts.layout.width, seed=seed)
    return spark.createDataFrame(model.history, "epoch int, train_mae double, val_mae double")


def feature_correlations(spark: SparkSession, base_dir: str, threshold: float = 0.90) -> DataFrame:
    """Pairs of feature positions with |Pearson r| above the threshold over training flights."""
    ts = build_training_sets(Tables(spark, base_dir))
    corr, _ = mt.correlation_stats(ts.vectors.where(F.col("split") == "train"), ts.layout.width)
    names = [_position_name(p) for p in ts.layout.positions()]
    return mt.feature_pairs(spark, corr, names, threshold)


def label_correlations(spark: SparkSession, base_dir: str, threshold: float = 0.75) -> DataFrame:
    """Feature positions whose |Pearson r| with the label exceeds the threshold over training flights."""
    ts = build_training_sets(Tables(spark, base_dir))
    _, corr_y = mt.correlation_stats(ts.vectors.where(F.col("split") == "train"), ts.layout.width)
    names = [_position_name(p) for p in ts.layout.positions()]
    return mt.label_pairs(spark, corr_y, names, threshold)


def _position_name(p) -> str:
    _, name, dtd, cabin = p
    parts = [name]
    if dtd is not None:
        parts.append(f"dtd{dtd}")
    if cabin is not None:
        parts.append(cabin)
    return "_".join(parts)


def forecast_flights(
    spark: SparkSession,
    base_dir: str,
    model_path: str,
    horizon: int | None = DEFAULTS.dtd_lo,
    out_path: str | None = None,
    manifest_path: str | None = None,
    tables: Tables | None = None,
) -> DataFrame:
    """Forecast passengers and seat factor for every complete flight with a stored model.

    The stored layout must equal the data's (width, DTDs, levels) and every
    flight's route group must be a stored level; otherwise nothing is scored.
    The forecast file is written with a header and ISO dates; with
    ``manifest_path`` the list of flights to score is written there first.
    ``tables`` lets a job that has just trained on the same tables reuse the
    panel base it kept.
    """
    t = tables or Tables(spark, base_dir)
    model, model_layout = load_model(spark, model_path)
    clean = build_clean_panel(t, forecast=True, drop_incomplete=False, keep_base=tables is not None)
    vec, layout = build_forecast_vectors(t, horizon, clean=clean, fills=model_layout.fills)
    check_layout(model_layout, layout)
    check_levels(vec, model_layout)
    if manifest_path is not None:
        write_forecast_manifest(vec, manifest_path)
    out = stored(forecast_columns(model.transform(vec)), "forecast-rows")
    write_forecast(out, out_path or fresh_dir(spark, "forecast"))
    return out


def forecast_columns(predicted: DataFrame, *more: str) -> DataFrame:
    """Flight, capacity, whole passengers and seat factor from raw predictions, with ``more`` columns after the date."""
    pax = whole_passengers("prediction")
    return predicted.select(
        "opg_flt_no",
        F.col("local_dep_dt").alias("local_flt_dt"),
        *more,
        "total_capacity",
        pax.alias("predicted_flown_pax"),
        seat_factor(pax, "total_capacity").alias("predicted_sf"),
    )


def write_forecast(out: DataFrame, path: str) -> None:
    """Write a forecast as comma-separated files with a header and ISO dates, sorted by flight across the files."""
    (
        out.select(
            "opg_flt_no",
            F.date_format("local_flt_dt", "yyyy-MM-dd").alias("local_flt_dt"),
            "total_capacity",
            "predicted_flown_pax",
            F.col("predicted_sf").cast("decimal(12,6)").alias("predicted_sf"),
        )
        .orderBy("opg_flt_no", "local_flt_dt")
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def forecast_vs_actual(spark: SparkSession, base_dir: str, kind: str = "ridge",
                       horizon: int | None = DEFAULTS.dtd_lo) -> DataFrame:
    """Forecasts of the test period's flights beside the passengers that flew.

    The model is fitted on the training split only. Every complete flight of
    the test period is then forecast the way a live forecast is made, from the
    forecast-mode panel that reads no flown data, and joined to the
    passengers flown in cabins C and M on its date. A flight that was
    cancelled keeps its forecast with no actual. Seat factors use the
    flight's total capacity from the vector for both values.
    """
    t = Tables(spark, base_dir)
    clean = build_clean_panel(t, drop_incomplete=False, keep_base=True)
    ts = build_training_sets(t, horizon=horizon, clean=clean)
    model = fit_model(ts, kind)
    fclean = build_clean_panel(t, forecast=True, drop_incomplete=False, keep_base=True)
    vec, layout = build_forecast_vectors(t, horizon, clean=fclean, fills=ts.layout.fills)
    check_layout(ts.layout, layout)
    lo, hi = ts.bounds["test"]
    period = vec.where(F.col("local_dep_dt").between(F.lit(lo), F.lit(hi)))
    pred = model.transform(period)
    actual = fl.flight_label(flown_pax_once(t)).withColumnRenamed("label", "actual")
    both = pred.join(actual, ["opg_flt_no", "local_dep_dt"], "left")
    pax = whole_passengers("prediction")
    act = F.col("actual").cast("long")
    return both.select(
        "opg_flt_no",
        F.col("local_dep_dt").alias("local_flt_dt"),
        "total_capacity",
        pax.alias("predicted_flown_pax"),
        act.alias("actual_flown_pax"),
        seat_factor(pax, "total_capacity").alias("predicted_sf"),
        seat_factor(act, "total_capacity").alias("actual_sf"),
        (pax - act).alias("error_pax"),
    )


def flight_forecast(spark: SparkSession, base_dir: str, kind: str = "ridge",
                    horizon: int | None = DEFAULTS.dtd_lo) -> DataFrame:
    """Fit and store a model on the training sets, then forecast every complete flight with it.

    Training and forecasting read the same panel base (held measures and
    capacity), which is built once and kept in the shared folder; only the
    flown values differ between the two.
    """
    t = Tables(spark, base_dir)
    clean = build_clean_panel(t, drop_incomplete=False, keep_base=True)
    ts = build_training_sets(t, horizon=horizon, clean=clean)
    _, _, path = fit_and_store(spark, ts, kind)
    return forecast_flights(spark, base_dir, path, horizon, tables=t)
