"""Linear models fitted from distributed statistics: least squares, ridge, linear SVR.

All three keep the training rows on the executors. Least squares and ridge
need two passes (means, then centred cross-products) and a solve of a
``width x width`` system on the driver. Linear SVR repeats a weighted pass per
iteration. Scoring is a JVM expression (a dot product over the feature
array), so predictions need no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.models.stats import centred_gram, moments, summed


@dataclass
class LinearModel:
    """``prediction = features . coef + intercept``."""

    kind: str
    coef: np.ndarray
    intercept: float
    params: dict = field(default_factory=dict)

    def predict_column(self, features: str = "features") -> Column:
        coef = F.array(*[F.lit(float(c)) for c in self.coef])
        dot = F.aggregate(F.zip_with(F.col(features), coef, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        return dot + F.lit(float(self.intercept))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.predict_column())

    def predict_numpy(self, x: np.ndarray) -> np.ndarray:
        return x @ self.coef + self.intercept


def _standardised(train: DataFrame, width: int):
    n, mx, my = moments(train, width)
    xtx, xty, _ = centred_gram(train, width, mx, my)
    scale = np.sqrt(np.clip(np.diag(xtx), 0.0, None))
    keep = scale > 1e-12 * max(1.0, float(scale.max(initial=0.0)))
    s = np.where(keep, scale, 1.0)
    g = xtx / np.outer(s, s)
    b = xty / s
    g[~keep, :] = 0.0
    g[:, ~keep] = 0.0
    b[~keep] = 0.0
    return n, mx, my, g, b, s, keep


def fit_least_squares(train: DataFrame, width: int) -> LinearModel:
    """Ordinary least squares with an intercept on columns scaled to unit norm.

    Columns are centred and scaled to unit L2 norm; the minimum-norm solution
    (pseudo-inverse) is taken, so duplicated or constant columns still give
    the unique least-squares fitted values.
    """
    n, mx, my, g, b, s, keep = _standardised(train, width)
    beta = np.linalg.lstsq(g, b, rcond=1e-10)[0]
    beta[~keep] = 0.0
    coef = beta / s
    return LinearModel("linear", coef, float(my - mx @ coef), {"n": n})


def fit_ridge(train: DataFrame, width: int, alpha: float = 1.0) -> LinearModel:
    """Ridge: squared error plus ``alpha`` times the squared coefficients.

    The penalty applies to columns centred and scaled to unit L2 norm; the
    intercept is not penalised. The closed form ``(G + alpha I)^-1 b`` is
    solved on the driver from the distributed cross-products.
    """
    n, mx, my, g, b, s, keep = _standardised(train, width)
    beta = np.linalg.solve(g + alpha * np.eye(width), b)
    beta[~keep] = 0.0
    coef = beta / s
    return LinearModel("ridge", coef, float(my - mx @ coef), {"n": n, "alpha": alpha})


def _svr_pass(train: DataFrame, width: int, centre, old, new, c: float, floor: float):
    """One pass over the rows at the function ``new``, which was solved with the weights of ``old``.

    Returns its objective, a value that no linear function's objective is below, and the weighted sums of the next solve.
    Any pull of the rows on the function that stays within ``c`` a row and sums to zero bounds the best objective
    from below (duality). The pull taken is the one that balanced the last solve, cut to ``c``; then the
    heavier of the upward and downward pulls is scaled down until both are equal, and both by one best factor.
    """
    mx, my = centre
    k = width + 1

    def residual(x, y, theta):
        return y - x @ theta[:width] - theta[width]

    def weight(r):
        return c / np.maximum(np.abs(r), floor)

    def fold(x, y):
        r = residual(x, y, new)
        pull = np.clip(weight(residual(x, y, old)) * r, -c, c)
        sides = [np.concatenate([[p.sum()], p @ (x - mx), [p @ (y - my)]]) for p in (np.maximum(pull, 0.0), np.maximum(-pull, 0.0))]
        z = np.hstack([x, np.ones((len(y), 1))])
        zw = z * weight(r)[:, None]
        return np.concatenate([[np.abs(r).sum()], *sides, (zw.T @ z).ravel(), zw.T @ y])

    s = summed(train, fold, 1 + 2 * (width + 2) + k * k + k)
    value = 0.5 * float(new[:width] @ new[:width]) + c * float(s[0])
    up, down, sums = np.split(s[1:], [width + 2, 2 * (width + 2)])
    bound = 0.0
    total = min(up[0], down[0])
    if total > 0.0:
        both = up * (total / up[0]) - down * (total / down[0])
        gain, norm = float(both[-1]), float(both[1:-1] @ both[1:-1])
        factor = min(1.0, gain / norm) if norm > 0.0 else 1.0
        bound = max(0.0, factor * gain - 0.5 * factor**2 * norm)
    return value, bound, sums[: k * k].reshape(k, k), sums[k * k :]


def fit_linear_svr(
    train: DataFrame,
    width: int,
    c: float = 1.0,
    epsilon: float = 0.0,
    iterations: int = 30,
    floor: float = 1e-3,
    tolerance: float = 5e-3,
) -> LinearModel:
    """Linear support-vector regression on unscaled inputs.

    Minimises ``0.5 |w|^2 + c * sum(max(|y - x.w - b| - epsilon, 0))`` by
    iteratively reweighted least squares: each absolute error is bounded by a
    quadratic touching it at the current residual, so one iteration is one
    pass and a small solve. The intercept is not penalised. The
    start is the train mean and the best objective seen is kept, so the fit
    is never worse than predicting the mean. An error beyond ``epsilon`` is half the sum of the absolute
    errors against the labels ``y - epsilon`` and ``y + epsilon``, less ``epsilon``, so a tube doubles the rows.

    The model's parameters hold its ``objective`` and ``gap``, the most by which the best
    linear function could lie below it. Fitting stops once the gap is at most ``tolerance`` of the
    objective (``converged``), or after ``iterations``.
    """
    n, mx, my = moments(train, width)
    rows, pull, spared = train, c, 0.0
    if epsilon > 0.0:
        shifts = F.explode(F.array(F.lit(-epsilon), F.lit(epsilon))).alias("_shift")
        rows = train.select("features", "label", shifts).withColumn("label", F.col("label") + F.col("_shift"))
        pull, spared = c / 2, c * epsilon * n
    penalty = np.eye(width + 1)
    penalty[width, width] = 0.0
    old = new = np.append(np.zeros(width), my)
    best, bound = (np.inf, new), 0.0
    for step in range(iterations + 1):
        value, lower, ztz, zty = _svr_pass(rows, width, (mx, my), old, new, pull, floor)
        bound = max(bound, lower - spared)
        if value - spared < best[0]:
            best = (value - spared, new)
        if best[0] - bound <= tolerance * best[0] or step == iterations:
            break
        old, new = new, np.linalg.lstsq(ztz + penalty, zty, rcond=None)[0]
    gap = max(0.0, best[0] - bound)
    params = {"n": n, "c": c, "epsilon": epsilon, "objective": best[0], "gap": gap, "converged": gap <= tolerance * best[0]}
    return LinearModel("svr", best[1][:width], float(best[1][width]), params)
