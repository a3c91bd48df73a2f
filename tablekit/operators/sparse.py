"""Sparse distributed matrices: entries ``(i, j, value)``, rows and blocks.

A block holds the entries of a square of the matrix as three arrays. Products
are formed block by block: the blocks of both factors meet on their common index,
and the pairs that belong to one block of the result are multiplied and added up
in one task. The factors are far smaller than their products, so the pairs are
shuffled, not the products. Where the common index is long, several tasks share a
block of the result, so a column that most rows have a value in fills no task, and
one aggregation adds their sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Side of a block in the result of a product.
SIDE = 1024
#: Blocks along the common index that one task adds up for a block of the result.
RUN = 256


def entries_of_rows(rows: DataFrame, index: str, values: str) -> DataFrame:
    """Entries of a dense matrix given as indexed rows; zeros and nulls give none."""
    entries = rows.select(F.col(index).cast("long").alias("i"), F.posexplode(values).alias("j", "value"))
    return entries.select("i", F.col("j").cast("long").alias("j"), F.col("value").cast("double").alias("value")).where("value != 0")


def rows_of_entries(entries: DataFrame, width: int) -> DataFrame:
    """Dense rows ``i, values`` of ``width`` numbers; rows without entries give none.
    An entry outside the width, or a second one at the same place, is an error."""
    cells = F.map_from_entries(F.collect_list(F.struct("j", "value")))  # refuses repeated keys
    inside = F.when((F.col("j") >= 0) & (F.col("j") < width), F.col("j")).otherwise(F.raise_error(F.lit(f"a column is outside 0 to {width - 1}")))
    filled = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.coalesce(F.element_at("cells", j.cast("long")), F.lit(0.0)))
    return entries.withColumn("j", inside).groupBy("i").agg(cells.alias("cells")).select("i", filled.alias("values"))


def transpose(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def blocks_of_entries(entries: DataFrame, height: int = SIDE, width: int = SIDE) -> DataFrame:
    """Blocks ``bi, bj, rows, columns, values`` of ``height`` times ``width`` places,
    with places counted from the block's corner. Blocks without entries give none."""
    placed = entries.select(
        F.floor(F.col("i") / height).alias("bi"), F.floor(F.col("j") / width).alias("bj"),
        F.struct(F.pmod("i", F.lit(height)).cast("int").alias("r"), F.pmod("j", F.lit(width)).cast("int").alias("c"), "value").alias("e"))
    return placed.groupBy("bi", "bj").agg(F.collect_list("e").alias("e")).select(
        "bi", "bj", F.col("e.r").alias("rows"), F.col("e.c").alias("columns"), F.col("e.value").alias("values"))


def entries_of_blocks(blocks: DataFrame, height: int = SIDE, width: int = SIDE) -> DataFrame:
    e = blocks.select("bi", "bj", F.explode(F.arrays_zip("rows", "columns", "values")).alias("e"))
    return e.select((F.col("bi") * height + F.col("e.rows")).alias("i"), (F.col("bj") * width + F.col("e.columns")).alias("j"), F.col("e.values").alias("value"))


def _sums(cell: tuple[int, int], total: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
    place = np.flatnonzero(terms)
    return pa.RecordBatch.from_arrays(
        [pa.array(cell[0] * SIDE + place // SIDE, pa.int64()), pa.array(cell[1] * SIDE + place % SIDE, pa.int64()),
         pa.array(total[place]), pa.array(terms[place])],
        ["i", "j", "value", "terms"])


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of pairs of blocks, added up over pairs in a row that belong
    to the same block ``ci, cj`` of the result."""
    cell = None
    for batch in batches:
        for row in range(len(batch)):
            part = {name: batch.column(name)[row] for name in batch.schema.names}
            if cell != (here := (part["ci"].as_py(), part["cj"].as_py())):
                if cell is not None:
                    yield _sums(cell, total, terms)
                cell, total, terms = here, np.zeros(SIDE * SIDE), np.zeros(SIDE * SIDE, np.int64)
            ka, i, v, kb, j, w = (part[n].values.to_numpy(zero_copy_only=False) for n in ("ka", "i", "v", "kb", "j", "w"))
            order = np.argsort(kb, kind="stable")
            kb, j, w = kb[order], j[order], w[order]
            first, stop = np.searchsorted(kb, ka), np.searchsorted(kb, ka, "right")
            size = stop - first
            ends = np.cumsum(size)
            cuts = np.searchsorted(ends, np.arange(0, int(ends[-1]) if len(ends) else 0, 1 << 20))  # about a million terms at a time
            for lo, hi in zip(cuts, np.append(cuts[1:], len(ka))):
                left = np.repeat(np.arange(lo, hi), size[lo:hi])
                right = np.arange(len(left)) + np.repeat(first[lo:hi] - (ends[lo:hi] - size[lo:hi] - (ends[lo] - size[lo] if hi > lo else 0)), size[lo:hi])
                place = i[left].astype(np.int64) * SIDE + j[right]
                total += np.bincount(place, v[left] * w[right], SIDE * SIDE)
                terms += np.bincount(place, minlength=SIDE * SIDE)
    if cell is not None:
        yield _sums(cell, total, terms)


def multiply(a: DataFrame, b: DataFrame, upper: bool = False, height: int = SIDE) -> DataFrame:
    """The product of ``a`` and ``b``: ``i, j, value`` and the number of ``terms`` that
    were added. Places without terms give no row. With ``upper``, only places on
    and above the diagonal, up to whole blocks, are worked out. ``height`` is how
    many values of the common index share a block. ``b`` is read twice."""
    left = blocks_of_entries(transpose(a), height).select("bi", F.col("bj").alias("ci"), F.col("rows").alias("ka"), F.col("columns").alias("i"), F.col("values").alias("v"))
    right = blocks_of_entries(b, height).select("bi", F.col("bj").alias("cj"), F.col("rows").alias("kb"), F.col("columns").alias("j"), F.col("values").alias("w"))
    pairs = left.join(right, "bi")
    if upper:
        pairs = pairs.where("ci <= cj")
    run = F.floor(F.col("bi") / RUN)
    sums = pairs.repartition("ci", "cj", run).sortWithinPartitions("ci", "cj").drop("bi").mapInArrow(
        _products, "i long, j long, value double, terms long")
    first, last = b.agg(F.min(F.floor(F.col("i") / (height * RUN))), F.max(F.floor(F.col("i") / (height * RUN)))).first()
    if first == last:  # each block of the result was added up by one task
        return sums
    # Places seldom repeat within a task, so adding up before the shuffle would only fill memory.
    return sums.repartition("i", "j").groupBy("i", "j").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
