"""Iterative learners written as Spark aggregations: Lloyd's k-means from
given centres, full-batch least-squares gradient descent and summed-gradient
logistic regression.

Per round, one aggregation over the data produces model-sized statistics
(centre sums, a gradient) and only those reach the driver. Least squares is
linear in the weights, so its gradient steps run on the d x d normal
statistics from a single pass instead of one pass per step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre)), F.lit(0.0))


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared distance, ties to the lowest index.

    The centres are literals in the expression, so assignment runs inside
    generated code with no join or broadcast variable.
    """
    best = F.lit(0)
    best_d = _sq_dist(cols, centres[0])
    for i in range(1, len(centres)):
        d = _sq_dist(cols, centres[i])
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best


def lloyd_kmeans(df: DataFrame, cols: Sequence[str], start: Sequence[Sequence[float]], tol: float, max_rounds: int = 1000) -> tuple[list[list[float]], list[int], int]:
    """Lloyd iterations until the summed squared centre movement is <= tol.

    Returns the final centres, the sizes assigned in the last round and the
    number of rounds. A centre that receives no point stays where it is.
    """
    centres = [list(map(float, c)) for c in start]
    data = df.select(*cols).persist()
    try:
        for rounds in range(1, max_rounds + 1):
            assigned = data.withColumn("_k", nearest_centre(cols, centres))
            stats = assigned.groupBy("_k").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in cols]).collect()
            new = [list(c) for c in centres]
            sizes = [0] * len(centres)
            for r in stats:
                sizes[r["_k"]] = r["n"]
                new[r["_k"]] = [r[c] / r["n"] for c in cols]
            moved = sum((a - b) ** 2 for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
            centres = new
            if moved <= tol:
                return centres, sizes, rounds
        raise RuntimeError(f"k-means did not converge in {max_rounds} rounds")
    finally:
        data.unpersist()


def normal_statistics(df: DataFrame, xs: Sequence[str], y: str) -> tuple[np.ndarray, np.ndarray, int]:
    """X^T X, X^T y and n in one aggregation (d x d + d + 1 numbers)."""
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(xs) for j, b in enumerate(xs) if j >= i]
    aggs += [F.sum(F.col(a) * F.col(y)).alias(f"xy_{i}") for i, a in enumerate(xs)]
    aggs.append(F.count(F.lit(1)).alias("n"))
    r = df.agg(*aggs).first()
    d = len(xs)
    xx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            xx[i, j] = xx[j, i] = r[f"xx_{i}_{j}"] or 0.0
    xy = np.array([r[f"xy_{i}"] or 0.0 for i in range(d)])
    return xx, xy, int(r["n"])


def least_squares_gd(xx: np.ndarray, xy: np.ndarray, n: int, steps: int, step0: float, w0: np.ndarray | None = None) -> np.ndarray:
    """``steps`` full-batch steps of w -= (step0 / sqrt(t)) * mean((w.x - y) x),
    using mean gradient = (X^T X w - X^T y) / n."""
    w = np.zeros(len(xy)) if w0 is None else w0.astype(float).copy()
    if n == 0:
        return w
    for t in range(1, steps + 1):
        g = (xx @ w - xy) / n
        w = w - (step0 / np.sqrt(t)) * g
    return w


def logistic_summed_gd(df: DataFrame, xs: Sequence[str], y: str, steps: int, step: float = 1.0) -> np.ndarray:
    """Labels in {-1, +1}; w -= step * sum (sigmoid(y w.x) - 1) y x, no
    intercept or penalty. One aggregation per step."""
    w = np.zeros(len(xs))
    data = df.select(*xs, y).persist()
    try:
        for _ in range(steps):
            margin = sum((F.col(c) * F.lit(float(wi)) for c, wi in zip(xs, w)), F.lit(0.0)) * F.col(y)
            coef = (1.0 / (1.0 + F.exp(-margin)) - 1.0) * F.col(y)
            g = data.agg(*[F.sum(coef * F.col(c)).alias(c) for c in xs]).first()
            w = w - step * np.array([g[c] or 0.0 for c in xs])
        return w
    finally:
        data.unpersist()
