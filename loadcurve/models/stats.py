"""Distributed sufficient statistics for regression on array features.

Each partition folds its rows into one small matrix with NumPy inside
``mapInPandas``; Spark then sums the per-partition matrices with
``Summarizer`` (partial aggregation, then one final merge). Only a matrix of
the feature width squared reaches the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in series.to_numpy()])


def summed(df: DataFrame, fold: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum ``fold(X, y)`` over all partitions; ``fold`` returns a flat array of ``size``."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(size)
        for b in batches:
            if len(b) == 0:
                continue
            acc += fold(_stack(b["features"]), b["label"].to_numpy(dtype=float))
        yield pd.DataFrame({"s": [acc.tolist()]})

    parts = df.select("features", "label").mapInPandas(per_partition, "s array<double>")
    row = parts.select(Summarizer.sum(array_to_vector(F.col("s"))).alias("t")).first()
    return np.asarray(row["t"].toArray(), dtype=float)


def moments(df: DataFrame, width: int) -> tuple[int, np.ndarray, float]:
    """Row count, column means of the features and the label mean (first pass)."""

    def fold(x, y):
        return np.concatenate([[len(y)], x.sum(axis=0), [y.sum()]])

    s = summed(df, fold, width + 2)
    n = int(round(s[0]))
    if n == 0:
        raise ValueError("no rows to fit on")
    return n, s[1 : width + 1] / n, s[width + 1] / n


def centred_gram(df: DataFrame, width: int, mx: np.ndarray, my: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Centred cross-products ``Xc'Xc``, ``Xc'yc`` and ``yc'yc`` (second pass).

    Centring inside each partition, with the means of the first pass, keeps
    the sums accurate for columns with a large offset such as the year.
    """

    def fold(x, y):
        xc = x - mx
        yc = y - my
        return np.concatenate([(xc.T @ xc).ravel(), xc.T @ yc, [yc @ yc]])

    s = summed(df, fold, width * width + width + 1)
    xtx = s[: width * width].reshape(width, width)
    xty = s[width * width : width * width + width]
    return xtx, xty, float(s[-1])
