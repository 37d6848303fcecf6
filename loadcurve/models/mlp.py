"""A one-hidden-layer ReLU network trained by Adam on squared error.

Training is data parallel and goes in rounds. A small table is passed over several times in a round and a larger one
once. A table that its shards can't hold is cut into slices, one for each round, so a task
holds a bounded number of flights whatever the table's size. In each round every
shard trains from the current weights (``applyInPandas``). The shards' weights and Adam moments are then averaged in a
task, weighted by row count, so the driver receives one set of weights a round. As each of ``n`` shards takes only an ``n``-th of the steps, its steps are ``n`` times as long,
so training advances as far as on one machine. Slices and shards follow from a hash of the flight and not from how the
input is ordered or partitioned. Scoring is a JVM expression over the stored weights.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadcurve.models.stats import _stack, moments
from loadcurve.sources.staging import read_staged, stored


ROUND_COLUMNS = "weight double, t long, flat array<double>, hist array<array<double>>"
# Flights that a shard trains on in one round at most, about.
SHARD_ROWS = 20_000


@dataclass
class MLPModel:
    """Weights of ``relu(relu(x W1 + b1) w2 + b2)``."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    history: list = field(default_factory=list)
    params: dict = field(default_factory=dict)
    kind: str = "mlp"

    def predict_column(self, features: str = "features") -> Column:
        x = F.col(features)
        hidden = []
        for j in range(self.w1.shape[1]):
            wj = F.array(*[F.lit(float(v)) for v in self.w1[:, j]])
            dot = F.aggregate(F.zip_with(x, wj, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
            hidden.append(F.greatest(dot + F.lit(float(self.b1[j])), F.lit(0.0)) * F.lit(float(self.w2[j])))
        out = hidden[0]
        for h in hidden[1:]:
            out = out + h
        return F.greatest(out + F.lit(float(self.b2)), F.lit(0.0))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.predict_column())

    def predict_numpy(self, x: np.ndarray) -> np.ndarray:
        return _forward(x, self.w1, self.b1, self.w2, self.b2)[1]


def _forward(x, w1, b1, w2, b2):
    h = np.maximum(x @ w1 + b1, 0.0)
    z = h @ w2 + b2
    return h, np.maximum(z, 0.0), z


def _train_shard(
    x: np.ndarray,
    y: np.ndarray,
    is_train: np.ndarray,
    order_key: np.ndarray,
    state: dict,
    epochs: int,
    batch: int,
    lr: float,
    epoch0: int,
    seed: int,
):
    """Run ``epochs`` of Adam over this shard's train rows; report MAE per epoch."""
    w1, b1, w2, b2 = state["w1"].copy(), state["b1"].copy(), state["w2"].copy(), float(state["b2"])
    m = {k: v.copy() for k, v in state["m"].items()}
    v = {k: vv.copy() for k, vv in state["v"].items()}
    t = int(state["t"])
    beta1, beta2, eps = 0.9, 0.999, 1e-7
    xt, yt = x[is_train], y[is_train]
    keys = order_key[is_train]
    xv, yv = x[~is_train], y[~is_train]
    hist = []
    for e in range(epochs):
        ep = epoch0 + e
        rng = np.random.default_rng(abs(hash((seed, ep))) % (1 << 32))
        # A shuffle that depends only on the rows' keys, the seed and the epoch.
        perm = np.argsort(keys ^ rng.integers(0, 1 << 62, dtype=np.int64), kind="stable")
        for s in range(0, len(perm), batch):
            idx = perm[s : s + batch]
            xb, yb = xt[idx], yt[idx]
            h, p, z = _forward(xb, w1, b1, w2, b2)
            g_out = 2.0 * (p - yb) / len(idx) * (z > 0)
            grads = {
                "w2": h.T @ g_out,
                "b2": np.array([g_out.sum()]),
            }
            g_h = np.outer(g_out, w2) * (h > 0)
            grads["w1"] = xb.T @ g_h
            grads["b1"] = g_h.sum(axis=0)
            t += 1
            params = {"w1": w1, "b1": b1, "w2": w2, "b2": np.array([b2])}
            for k, g in grads.items():
                m[k] = beta1 * m[k] + (1 - beta1) * g
                v[k] = beta2 * v[k] + (1 - beta2) * g * g
                mh = m[k] / (1 - beta1**t)
                vh = v[k] / (1 - beta2**t)
                params[k] = params[k] - lr * mh / (np.sqrt(vh) + eps)
            w1, b1, w2, b2 = params["w1"], params["b1"], params["w2"], float(params["b2"][0])
        tr_abs = float(np.abs(_forward(xt, w1, b1, w2, b2)[1] - yt).sum()) if len(yt) else 0.0
        va_abs = float(np.abs(_forward(xv, w1, b1, w2, b2)[1] - yv).sum()) if len(yv) else 0.0
        hist.append((ep + 1, tr_abs, len(yt), va_abs, len(yv)))
    return {"w1": w1, "b1": b1, "w2": w2, "b2": b2, "m": m, "v": v, "t": t}, hist


def fit_mlp(
    rows: DataFrame,
    width: int,
    hidden: int = 48,
    epochs: int = 300,
    batch: int = 32,
    lr: float = 5e-5,
    seed: int = 0,
    shards: int = 8,
    round_batches: int = 300,
    progress_path: str | None = None,
) -> MLPModel:
    """Fit on rows with ``split == 'train'``; rows with another split are only scored.

    ``rows`` needs ``opg_flt_no``, ``local_dep_dt``, ``split``, ``features``
    and ``label``. Hidden weights start Glorot-uniform from the seed, the
    output weights at zero and the output bias at the train label mean, so
    the ReLU output starts alive at the mean predictor. The history holds,
    per epoch, the mean absolute error of the shards' current weights on
    train rows and on the other rows.

    A round takes about ``round_batches`` mini-batches over all ``shards``, or one pass where that is more.
    With ``progress_path`` the state after every round is stored there, and a
    stopped fit with the same arguments goes on from the last one.
    """
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    count, _, my = moments(train, width)
    rng = np.random.default_rng(seed)
    limit = np.sqrt(6.0 / (width + hidden))
    state = {
        "w1": rng.uniform(-limit, limit, size=(width, hidden)),
        "b1": np.zeros(hidden),
        "w2": np.zeros(hidden),
        "b2": float(my),
        "t": 0,
    }
    state["m"] = {"w1": np.zeros((width, hidden)), "b1": np.zeros(hidden), "w2": np.zeros(hidden), "b2": np.zeros(1)}
    state["v"] = {k: np.zeros_like(a) for k, a in state["m"].items()}
    batches = max(1.0, count / batch)
    slices = int(np.ceil(count / (shards * SHARD_ROWS)))
    epochs_each = max(1, int(round_batches // batches))
    place = F.xxhash64(F.lit(seed), "opg_flt_no", "local_dep_dt")
    keyed = rows.select(
        F.pmod(place, F.lit(shards)).alias("shard"),
        F.pmod(F.shiftright(place, 20), F.lit(slices)).alias("slice"),
        F.xxhash64(F.lit(seed + 1), "opg_flt_no", "local_dep_dt").alias("okey"),
        (F.col("split") == "train").alias("is_train"),
        "features",
        F.col("label").cast("double").alias("label"),
    )
    keyed = stored(keyed, "mlp-shards")
    rounds = [(e, min(epochs_each, epochs - e), part) for e in range(0, epochs, epochs_each) for part in range(slices)]
    errors: dict[int, np.ndarray] = {}
    first = 0
    if progress_path and (last := _last_round(spark, progress_path)):
        first, state = last["round"] + 1, _unflatten(np.asarray(last["flat"]), width, hidden) | {"t": last["t"]}
        errors = {int(e): np.array(sums) for e, *sums in last["errors"]}
    for number, (done, n_ep, part) in list(enumerate(rounds))[first:]:
        run = _shard_runner(state, n_ep, done, batch, lr * shards, seed)
        trained = keyed.where(F.col("slice") == part).groupBy("shard").applyInPandas(run, "shard long, " + ROUND_COLUMNS)
        for r in trained.groupBy().applyInPandas(_average, ROUND_COLUMNS).collect():
            for epoch, *sums in r["hist"]:
                errors[int(epoch)] = errors.get(int(epoch), np.zeros(4)) + sums
            if r["weight"]:
                state = _unflatten(np.asarray(r["flat"]), width, hidden) | {"t": r["t"]}
        if progress_path:
            _store_round(spark, progress_path, number, state, errors)
    history = [
        (e, float(s[0] / s[1]) if s[1] else None, float(s[2] / s[3]) if s[3] else None) for e, s in sorted(errors.items())
    ]
    return MLPModel(state["w1"], state["b1"], state["w2"], float(state["b2"]), history,
                    {"hidden": hidden, "epochs": epochs, "batch": batch, "lr": lr, "seed": seed, "shards": shards})


def _average(shards: pd.DataFrame) -> pd.DataFrame:
    """One row for a round: the shards' weights averaged by row count, and their errors added up by epoch."""
    # One small row per shard, always added up in the same order.
    shards = shards.sort_values("shard")
    weight = shards["weight"].sum()
    flat = sum(f * w for f, w in zip(shards["flat"], shards["weight"], strict=True)) / (weight or 1.0)
    epochs = [np.stack(h) for h in shards["hist"]]
    hist = np.hstack([epochs[0][:, :1], sum(e[:, 1:] for e in epochs)])
    return pd.DataFrame({"weight": [weight], "t": [shards["t"].max()], "flat": [flat.tolist()], "hist": [hist.tolist()]})


def _store_round(spark: SparkSession, path: str, number: int, state: dict, errors: dict[int, np.ndarray]) -> None:
    """Add the state after a round, one small row, to those under ``path``."""
    sums = [[float(e), *map(float, s)] for e, s in errors.items()]
    row = (number, int(state["t"]), _flatten(state).tolist(), sums)
    schema = "round int, t long, flat array<double>, errors array<array<double>>"
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def _last_round(spark: SparkSession, path: str) -> Row | None:
    """The latest state under ``path``, or None where there is none."""
    rounds = read_staged(spark, path)
    return None if rounds is None else rounds.orderBy(F.desc("round")).first()


def _flatten(state: dict) -> np.ndarray:
    """Weights and Adam moments in one row of numbers."""
    names = ("w1", "b1", "w2", "b2")
    return np.concatenate([np.ravel(group[k]) for group in (state, state["m"], state["v"]) for k in names])


def _shard_runner(st: dict, n_ep: int, epoch0: int, batch: int, lr: float, seed: int):
    """The per-shard training function for one round (a one-argument closure)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("okey", kind="stable")
        x = _stack(pdf["features"])
        y = pdf["label"].to_numpy(dtype=float)
        new, hist = _train_shard(
            x, y, pdf["is_train"].to_numpy(bool), pdf["okey"].to_numpy(np.int64), st, n_ep, batch, lr, epoch0, seed
        )
        return pd.DataFrame(
            {
                "shard": [pdf["shard"].iloc[0]],
                "weight": [float(pdf["is_train"].sum())],
                "t": [new["t"]],
                "flat": [_flatten(new).tolist()],
                "hist": [[list(map(float, h)) for h in hist]],
            }
        )

    return run


def _unflatten(flat: np.ndarray, width: int, hidden: int) -> dict:
    sizes = [width * hidden, hidden, hidden, 1]
    parts = []
    pos = 0
    for _ in range(3):
        group = []
        for s in sizes:
            group.append(flat[pos : pos + s])
            pos += s
        parts.append(group)
    p, m, v = parts

    def shape(g):
        return {"w1": g[0].reshape(width, hidden), "b1": g[1].copy(), "w2": g[2].copy(), "b2": g[3].copy()}

    state = shape(p)
    state["b2"] = float(state["b2"][0])
    state["m"] = shape(m)
    state["v"] = shape(v)
    return state
