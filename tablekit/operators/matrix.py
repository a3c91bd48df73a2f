"""Distributed matrices held as DataFrames of rows ``(id, values array)``.

The tall, narrow products here (A^T A, sampled column similarities) are
computed per input batch with NumPy inside ``mapInPandas`` tasks, each
emitting a d x d block of partial sums; one aggregation adds the blocks. The
shuffle carries d^2 numbers per task, independent of the row count. Only
d x d results ever reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ENTRY_SCHEMA = "i int, j int, value double"


def _entries(block: np.ndarray, upper_only: bool) -> pd.DataFrame:
    d = block.shape[0]
    ii, jj = np.triu_indices(d) if upper_only else np.indices((d, d)).reshape(2, -1)
    return pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), "value": block[ii, jj]})


def gram_entries(rows: DataFrame, values: str) -> DataFrame:
    """A^T A as ``(i, j, value)`` for every slot pair (the matrix is symmetric)."""

    def partial(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[values].map(lambda v: np.asarray(v, dtype="float64")).values)
            g = x.T @ x
            acc = g if acc is None else acc + g
        if acc is not None:
            yield _entries(acc, upper_only=False)

    parts = rows.select(values).mapInPandas(partial, _ENTRY_SCHEMA)
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))


def column_cosine(rows: DataFrame, values: str) -> DataFrame:
    """Exact cosine similarity of every column pair i < j; null when a
    column has zero norm."""
    g = gram_entries(rows, values)
    diag = g.where(F.col("i") == F.col("j")).select(F.col("i").alias("k"), F.sqrt("value").alias("norm"))
    # One row per column: a d-row table.
    di = F.broadcast(diag.select(F.col("k").alias("i"), F.col("norm").alias("ni")))
    dj = F.broadcast(diag.select(F.col("k").alias("j"), F.col("norm").alias("nj")))
    off = g.where(F.col("i") < F.col("j")).join(di, "i").join(dj, "j")
    den = F.col("ni") * F.col("nj")
    return off.select("i", "j", F.when(den != 0, F.col("value") / den).alias("cosine"))


def column_norms(rows: DataFrame, values: str) -> np.ndarray:
    g = gram_entries(rows, values).where(F.col("i") == F.col("j")).collect()
    norms = np.zeros(len(g))
    for r in g:
        norms[r.i] = math.sqrt(r.value)
    return norms


def column_cosine_sampled(rows: DataFrame, values: str, threshold: float, seed: int = 42) -> DataFrame:
    """DIMSUM estimate of column cosines, tuned for similarities >= threshold.

    Each entry a_ri is kept with probability min(1, sqrt(gamma) / |c_i|) and
    scaled by 1 / min(sqrt(gamma), |c_i|), with gamma = 10 ln(d) / threshold;
    summed products of kept pairs estimate the cosine. Sampling happens in
    the tasks; only the d column norms are broadcast with the task code.
    """
    norms = column_norms(rows, values)
    d = len(norms)
    gamma = 10.0 * math.log(d) / threshold if d > 1 else 1.0
    sg = math.sqrt(gamma)
    keep_p = np.where(norms > 0, np.minimum(1.0, sg / np.where(norms > 0, norms, 1.0)), 0.0)
    scale = np.where(norms > 0, 1.0 / np.minimum(sg, np.where(norms > 0, norms, 1.0)), 0.0)

    def partial(index_and_batches):
        acc = None
        for pdf in index_and_batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[values].map(lambda v: np.asarray(v, dtype="float64")).values)
            rng = np.random.default_rng([seed, int(pdf["_pid"].iloc[0]), int(pdf["_rid"].iloc[0]) & 0x7FFFFFFF])
            y = np.where(rng.random(x.shape) < keep_p, x * scale, 0.0)
            g = y.T @ y
            acc = g if acc is None else acc + g
        if acc is not None:
            yield _entries(acc, upper_only=True)

    tagged = rows.select(values, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_rid"))
    parts = tagged.mapInPandas(partial, _ENTRY_SCHEMA)
    est = parts.where(F.col("i") < F.col("j")).groupBy("i", "j").agg(F.sum("value").alias("cosine"))
    return est.where(F.col("cosine") != 0)


def top_singular_values(rows: DataFrame, values: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest singular values of A and the right singular vectors,
    from the eigen-decomposition of the d x d matrix A^T A."""
    g = gram_entries(rows, values).collect()
    d = 1 + max(r.i for r in g)
    m = np.zeros((d, d))
    for r in g:
        m[r.i, r.j] = r.value
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1][:k]
    return np.sqrt(np.clip(vals[order], 0.0, None)), vecs[:, order]


def left_singular_vectors(rows: DataFrame, key: str, values: str, s: np.ndarray, v: np.ndarray) -> DataFrame:
    """U = A V / s as ``(key, u array)``, a projection computed row by row."""
    cols = [F.aggregate(
        F.zip_with(F.col(values), F.array(*[F.lit(float(x)) for x in v[:, c]]), lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    ) / F.lit(float(s[c]) if s[c] > 0 else float("nan")) for c in range(v.shape[1])]
    return rows.select(key, F.array(*cols).alias("u"))
