"""Whitening of embeddings by shifted CholeskyQR.

The centred rows are the tall matrix A. Each pass over the table sums the small
matrix A'A from per-task blocks, and its Cholesky factor R turns A into A R^-1,
whose columns are closer to orthonormal. After two or three passes they are
orthonormal to working precision, and the product of the factors is the R of
A = QR. Its singular values and vectors are those of A. Unlike one eigen-
decomposition of A'A, this keeps small components exact when others are large.
A small shift before each factorisation keeps it possible when A lacks full rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import staged
from tablekit.session import ship_package

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Whole entries beyond this are cut to it, so that sums over 2 ** 32 rows stay exact.
LARGEST_ENTRY = 1 << 30
#: Components with less than this share of the variance count as constant.
LEAST_SHARE = 1e-14
_PASSES = 6


def whole_entries(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Rows of ``floor(SCALE * c) + OFFSET``; shorter vectors count as if they ended in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return np.clip(np.floor(out * SCALE) + OFFSET, -LARGEST_ENTRY, LARGEST_ENTRY).astype(np.int64)


def _per_task(rows: DataFrame, width: int, value) -> np.ndarray:
    """Sum over all rows of ``value(entries)``, a matrix of fixed size, added up per task first."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = value(whole_entries(batch.column("vector").slice(at, 4096).to_numpy(zero_copy_only=False), width))
                total = part if total is None else total + part
        if total is not None:
            kind = pa.int64() if total.dtype == np.int64 else pa.float64()
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel(), kind)], ["i", "j", "value"])

    whole = value(np.zeros((1, width), np.int64))
    kind = "long" if whole.dtype == np.int64 else "double"
    out = np.zeros_like(whole)
    parts = rows.select("vector").mapInArrow(emit, f"i long, j long, value {kind}")
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():  # one matrix of fixed size
        out[r.i, r.j] = r.value
    return out


def centred(entries: np.ndarray, whole: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """``x - S / n`` for sums ``S = n * whole + rest``, rounded only once."""
    return ((entries - whole) * n - rest) / n


def factor(rows: DataFrame, width: int, whole: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """R of the QR decomposition of the centred rows."""
    r = np.eye(width)
    scale = 0.0
    for turn in range(_PASSES):
        inverse = np.linalg.inv(r)  # triangular; A R^-1 is formed block by block and never stored

        def gram(entries: np.ndarray, inverse: np.ndarray = inverse) -> np.ndarray:
            q = centred(entries, whole, rest, n) @ inverse
            return q.T @ q

        g = _per_task(rows, width, gram)
        size = float(np.trace(g))
        if not size:
            return np.zeros((width, width))
        scale = scale or size
        if turn and np.abs(g - np.eye(width)).max() < 1e-13 * width:
            return r
        # Enough for the rounding errors of the sums, which grow slower than the number of rows.
        shift = 11 * width * (width + 1) * np.finfo(float).eps * np.linalg.norm(g, 2)
        r = np.linalg.cholesky(g + shift * np.eye(width)).T @ r
    return r


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the strongest components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. An entry c becomes the whole
    number ``floor(1024 * c) + 100000``. All usable vectors serve for the fit.
    Returns a row for each vector and component: ``vec_id, component`` (from 1,
    by falling variance), ``n`` (vectors in the fit), ``deviation`` (sum of
    ``(n * x - S) ** 2`` over the entries x with sums S; null beyond a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (greatest difference between the covariance of ``whitened`` and the identity).

    Vectors that are null or hold null or non-finite entries are left out. Rows
    that share an id all count. A shorter vector counts as if it ended in
    zeros. Vectors of fewer entries than ``components`` have fewer components.
    Where there is no variance left, ``whitened`` and ``explained`` are 0.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where("embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    ).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not n or not width:
        return spark.createDataFrame([], schema)
    sums = _per_task(rows, width, lambda x: x.sum(axis=0, keepdims=True))[0]
    whole, rest = sums // n, sums % n

    _, spread, axes = np.linalg.svd(factor(rows, width, whole, rest, n))
    variance = spread**2 / n
    total, k = variance.sum(), min(components, width)
    explained = variance[:k] / total if total else np.zeros(k)
    used = explained > LEAST_SHARE
    project = np.where(used, axes[:k].T / np.sqrt(np.where(used, variance[:k], 1)), 0.0)

    def moments(entries: np.ndarray) -> np.ndarray:
        w = centred(entries, whole, rest, n) @ project
        return np.vstack([w.sum(axis=0), w.T @ w])

    m = _per_task(rows, width, moments)
    error = float(np.abs(m[1:] / n - np.outer(m[0], m[0]) / n**2 - np.eye(k)).max())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = whole_entries(part.column("vector").to_numpy(zero_copy_only=False), width)
                apart = (x - whole) * n - rest
                deviation = pa.array((apart**2).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) > 9.2e18)
                each = np.repeat(np.arange(len(part)), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array((apart / n @ project).ravel()),
                     pa.array(np.tile(explained, len(part))), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return staged(rows.mapInArrow(emit, schema), "whitened")


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight strongest components."""
    return whitened_components(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
