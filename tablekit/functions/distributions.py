"""Tail probabilities of the chi-square, Student t and Kolmogorov distributions.

Tests compute their statistics with Spark aggregations; only the final
p-value needs special functions. They are applied as Arrow-batched pandas
UDFs to the (usually one-row) aggregate, so nothing is collected to the
driver and the result stays a DataFrame column.

Chi-square and t tails are integrals of the density. With a suitable variable
its logarithm is concave with its maximum, 0, at 0, for any number of degrees
of freedom, so one quadrature serves both.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: What lies where the density is below exp(-DEPTH) of its height doesn't count.
DEPTH = 45.0
PANELS = 256
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)

#: The normal distribution function on a grid, from which other values are expanded.
_GRID = 64
_NORMAL = np.array([math.erfc(-i / _GRID / math.sqrt(2)) / 2 for i in range(-9 * _GRID, 9 * _GRID + 1)])

LogDensity = Callable[[np.ndarray], np.ndarray]


def _reach(log_density: LogDensity, at: float, way: int) -> float:
    """How far from ``at`` the density counts, within a factor of two."""
    floor, far = log_density(at) - DEPTH, 1.0
    while log_density(at + way * far) > floor:
        far *= 2
    while log_density(at + way * far / 2) < floor:
        far /= 2
    return far


def _area(log_density: LogDensity, start: float, stop: float) -> float:
    half = (stop - start) / PANELS / 2
    middles = start + half * (2 * np.arange(PANELS) + 1)
    return float((np.exp(log_density(middles[:, None] + half * _NODES)) @ _WEIGHTS).sum() * half)


def _share_above(log_density: LogDensity, x: float) -> float:
    """The part of the density's mass that lies above ``x``."""
    with np.errstate(over="ignore"):
        low, high = -_reach(log_density, 0.0, -1), _reach(log_density, 0.0, 1)
        if x <= low:
            return 1.0
        if x > 0 and log_density(x) < -745:  # smaller than any double
            return 0.0
        below = _area(log_density, low, min(x, high))
        above = _area(log_density, x, x + _reach(log_density, x, 1) if x > 0 else high)
        return above / (above + below)


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail P(X >= stat) of a chi-square with ``dof`` degrees of freedom."""
    if stat is None or dof is None or math.isnan(stat) or not 0 < dof < math.inf:
        return float("nan")
    if stat <= 0:
        return 1.0
    if math.isinf(stat):
        return 0.0
    # The variable is log(X / dof).
    return _share_above(lambda v: dof / 2 * (v - np.expm1(v)), math.log(stat / dof))


def t_two_sided(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t statistic with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or not 0 < dof < math.inf:
        return float("nan")
    if math.isinf(t):
        return 0.0
    # The variable is asinh(t / sqrt(dof)), the density cosh(v) ** -dof.
    return 2 * _share_above(
        lambda v: -dof * (np.abs(v) + np.log1p(np.expm1(-2 * np.abs(v)) / 2)), math.asinh(abs(t) / math.sqrt(dof)))


def kolmogorov_sf(lam: float) -> float:
    """P(K > lam) for the asymptotic Kolmogorov distribution."""
    if lam is None or math.isnan(lam):
        return float("nan")
    if lam <= 0:
        return 1.0
    k = np.arange(1, 21)
    if lam < 1:  # of the two equal series, the one that converges fast here
        return float(1 - math.sqrt(2 * math.pi) / lam * np.exp(-(((2 * k - 1) * math.pi / lam) ** 2) / 8).sum())
    return float(2 * (np.exp(-2 * (k * lam) ** 2) * np.where(k % 2, 1, -1)).sum())


def _series_map(fn, *cols: pd.Series) -> pd.Series:
    return pd.Series(
        [fn(*(None if pd.isna(v) else float(v) for v in vals)) if not any(pd.isna(v) for v in vals) else None
         for vals in zip(*cols)],
        dtype="float64",
    )


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _series_map(chi2_sf, stat, dof)


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _series_map(t_two_sided, t, dof)


@F.pandas_udf(DoubleType())
def _kolmogorov_sf_udf(lam: pd.Series) -> pd.Series:
    return _series_map(kolmogorov_sf, lam)


def chi2_p_value(stat: Column, dof: Column) -> Column:
    """Column: upper-tail chi-square p-value."""
    return _chi2_sf_udf(stat.cast("double"), dof.cast("double"))


def t_p_value(t: Column, dof: Column) -> Column:
    """Column: two-sided Student t p-value."""
    return _t_two_sided_udf(t.cast("double"), dof.cast("double"))


def kolmogorov_p_value(lam: Column) -> Column:
    """Column: asymptotic Kolmogorov tail probability of sqrt(n)·D."""
    return _kolmogorov_sf_udf(lam.cast("double"))


def normal_values(z: np.ndarray) -> np.ndarray:
    """The standard normal distribution function, by Taylor expansion from the nearest grid point."""
    z = np.clip(z, -9.0, 9.0)
    near = np.rint(np.nan_to_num(z) * _GRID)
    x, d = near / _GRID, z - near / _GRID
    slope = np.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    series = d * (1 - d / 2 * (x - d / 3 * (x**2 - 1 - d / 4 * (x**3 - 3 * x - d / 5 * (x**4 - 6 * x**2 + 3)))))
    return _NORMAL[near.astype(int) + 9 * _GRID] + slope * series


@F.pandas_udf(DoubleType())
def _normal_cdf_udf(x: pd.Series, mean: pd.Series, sd: pd.Series) -> pd.Series:
    return pd.Series(normal_values(((x - mean) / sd).to_numpy(float)))


def normal_cdf(x: Column, mean: float, sd: float) -> Column:
    """Column: normal distribution function N(mean, sd) evaluated at ``x``."""
    return _normal_cdf_udf(x.cast("double"), F.lit(float(mean)), F.lit(float(sd)))
