"""Statistics as distributed aggregations: column summaries, correlation,
rank correlation, chi-square tests, Kolmogorov-Smirnov, kernel density and
Welch's t-test.

Each statistic is computed by Spark aggregations over the whole table; only
the final p-value step runs a small Arrow UDF over the one-row result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.distributions import chi2_p_value, kolmogorov_p_value, normal_cdf, t_p_value
from tablekit.operators.cumulative import running_sums


def finite(c: str | Column) -> Column:
    """The value when it is neither null nor NaN, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def unpivot_rows(df: DataFrame, names: Sequence[str], fields: Sequence[str], key: str) -> DataFrame:
    """Turn a one-row frame with ``{name}_{field}`` columns into one row per name."""
    parts = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}_{f}`" for f in fields) for n in names
    )
    cols = ", ".join([key, *fields])
    return df.selectExpr(f"stack({len(names)}, {parts}) AS ({cols})")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column,
    skipping nulls and NaN, in one pass."""
    aggs = []
    for c in columns:
        v = finite(c)
        aggs += [
            F.count(v).alias(f"{c}_count"),
            F.avg(v).alias(f"{c}_mean"),
            F.stddev_samp(v).alias(f"{c}_stddev"),
            F.min(v).alias(f"{c}_min"),
            F.max(v).alias(f"{c}_max"),
        ]
    return unpivot_rows(df.agg(*aggs), columns, ["count", "mean", "stddev", "min", "max"], "column")


def vector_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per slot: count, mean, sample variance, non-zeros, min, max, L1, L2."""
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}_count"),
            F.avg(x).alias(f"{c}_mean"),
            F.var_samp(x).alias(f"{c}_variance"),
            F.count_if(x != 0).alias(f"{c}_nonzeros"),
            F.min(x).alias(f"{c}_min"),
            F.max(x).alias(f"{c}_max"),
            F.sum(F.abs(x)).alias(f"{c}_l1"),
            F.sqrt(F.sum(x * x)).alias(f"{c}_l2"),
        ]
    fields = ["count", "mean", "variance", "nonzeros", "min", "max", "l1", "l2"]
    out = unpivot_rows(df.agg(*aggs), columns, fields, "name")
    slot = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("name")) - 1
    return out.select(slot.cast("int").alias("slot"), *fields)


def pearson_matrix(df: DataFrame, columns: Sequence[str], name: str = "r") -> DataFrame:
    """Pearson correlation of every ordered pair, from one aggregation."""
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            aggs.append(F.corr(a, b).alias(f"{a}__{b}"))
    row = df.agg(*aggs) if aggs else df.limit(1)
    pairs = []
    for a in columns:
        for b in columns:
            if a == b:
                val = "CAST(1.0 AS DOUBLE)"
            else:
                x, y = (a, b) if columns.index(a) < columns.index(b) else (b, a)
                val = f"`{x}__{y}`"
            pairs.append(f"'{a}', '{b}', {val}")
    return row.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (a, b, {name})")


def average_ranks(df: DataFrame, column: str, buckets: int = 64) -> DataFrame:
    """``(value, rank)`` for each distinct value of ``column``: ranks 1..n in
    ascending order, tied values sharing the mean of their ranks. Built from
    per-value counts and a range-partitioned running sum."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("c"))
    cum = running_sums(counts, "value", ["c"], buckets=buckets)
    return cum.select("value", (F.col("cum_c") - F.col("c") + (F.col("c") + 1) / 2.0).alias("rank"))


def spearman_matrix(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks."""
    ranked = df.select(key, *columns)
    for c in columns:
        r = average_ranks(df, c).withColumnRenamed("value", c).withColumnRenamed("rank", f"_r_{c}")
        ranked = ranked.join(r, c)
    rank_cols = ranked.select(*[F.col(f"_r_{c}").alias(c) for c in columns])
    return pearson_matrix(rank_cols, list(columns), name="rho")


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square test of independence between columns ``a`` and ``b``.

    Empty cells count, but are never materialised: with margins r_i, c_j and
    total N, the sum over all cells of (o - e)^2 / e equals N times the sum
    over observed cells of o^2 / (r_i c_j), minus N. Only observed cells and
    the two margin tables are built, each a distributed aggregate.
    """
    # Products of large counts overflow a long.
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("o"))
    ra = cells.groupBy(a).agg(F.sum("o").alias("ra"))
    cb = cells.groupBy(b).agg(F.sum("o").alias("cb"))
    joined = cells.join(ra, a).join(cb, b)
    out = joined.agg(
        F.sum(F.col("o") * F.col("o") / (F.col("ra") * F.col("cb"))).alias("q"),
        F.sum("o").alias("n"),
        F.count_distinct(a).alias("ka"),
        F.count_distinct(b).alias("kb"),
    ).select(
        (F.col("q") * F.col("n") - F.col("n")).alias("statistic"),
        ((F.col("ka") - 1) * (F.col("kb") - 1)).cast("long").alias("dof"),
    )
    return out.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof")))


def ks_normal(values: DataFrame, column: str, mean: float, sd: float, buckets: int = 64) -> DataFrame:
    """One-sample two-sided Kolmogorov-Smirnov test against N(mean, sd).

    D is checked on both sides of every step of the empirical distribution:
    at each distinct value x with cumulative count C (including x) and count
    c at x, D >= C/n - F(x) and D >= F(x) - (C - c)/n.
    """
    counts = values.groupBy(F.col(column).alias("x")).agg(F.count(F.lit(1)).alias("c"))
    n = counts.agg(F.sum("c").alias("n")).first().n or 0
    cum = running_sums(counts, "x", ["c"], buckets=buckets)
    cdf = normal_cdf(F.col("x"), mean, sd)
    gap = F.greatest(F.col("cum_c") / F.lit(n) - cdf, cdf - (F.col("cum_c") - F.col("c")) / F.lit(n))
    d = cum.agg(F.max(gap).alias("d"))
    return d.select(
        F.lit(n).cast("long").alias("n"), "d", kolmogorov_p_value(F.sqrt(F.lit(float(n))) * F.col("d")).alias("p_value")
    )


def gaussian_kde(values: DataFrame, column: str, points: Sequence[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density at each of ``points``: one aggregation with one
    sum per point, so the data is read once and never joined."""
    norm = 1.0 / (bandwidth * math.sqrt(2.0 * math.pi))
    x = F.col(column)
    aggs = [
        F.avg(F.exp(-(((F.lit(float(p)) - x) / bandwidth) ** 2) / 2.0) * norm).alias(f"p{i}")
        for i, p in enumerate(points)
    ]
    row = values.agg(*aggs)
    parts = ", ".join(f"CAST({float(p)!r} AS DOUBLE), p{i}" for i, p in enumerate(points))
    return row.selectExpr(f"stack({len(points)}, {parts}) AS (point, density)")


def moments(values: DataFrame, group: Column, value: str) -> DataFrame:
    """Per group: count, mean and sum of squared deviations (M2), from one
    aggregation; these merge across batches (Chan et al.)."""
    v = F.col(value)
    return values.groupBy(group.alias("g")).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_samp(v) * (F.count(v) - 1)).alias("m2")
    )


def welch_from_moments(nc: Column, mc: Column, vc: Column, nt: Column, mt: Column, vt: Column) -> list[Column]:
    """Welch t statistic, Welch-Satterthwaite dof and two-sided p-value from
    per-arm counts, means and sample variances."""
    se2c, se2t = vc / nc, vt / nt
    t = (mt - mc) / F.sqrt(se2c + se2t)
    dof = (se2c + se2t) ** 2 / (se2c**2 / (nc - 1) + se2t**2 / (nt - 1))
    return [t.alias("t"), dof.alias("dof"), t_p_value(t, dof).alias("p_value")]
