"""Hard negatives for contrastive training, scored by Kronecker-packed products.

Vectors are compared by the inner product of their whole-number components.
Components of several candidates, made non-negative by a bias, are packed into
separate fields of one wide number. Multiplying it by one component of an anchor
multiplies all of its fields at once, and the fields of the summed products
are the exact scores but for what the bias adds.

Anchors are taken in blocks of bounded size. For each block every task scores
its part of the table and passes on only what may still count: first the
anchors' positives, then the negatives within reach of each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.common import NO_ID, Workspace, staged
from tablekit.session import ship_package

SCALE = 256
#: Anchors whose vectors are sent to every task at a time.
BLOCK_ANCHORS = 20_000
#: Whole numbers up to 2 ** 53 are exact in floating point, and so are sums of
#: products that stay below it. Vectors that need wider fields use Python's
#: integers, which have any width.
EXACT_BITS = 53
_TILE_ROWS, _TILE_ANCHORS = 2048, 512


def components(vectors: list[np.ndarray | None], scale: int, width: int | None = None) -> np.ndarray:
    """Rows of ``floor(scale * x)``; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width if width is not None else max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return np.floor(out * scale)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products, a row for each anchor and a column for each candidate."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    bias_a, bias_c = -min(0, int(anchors.min())), -min(0, int(candidates.min()))
    most = anchors.shape[1] * max(int(anchors.max()) + bias_a, bias_a) * max(int(candidates.max()) + bias_c, bias_c)
    bits = most.bit_length() + 1
    fields = min(EXACT_BITS // bits, len(candidates))
    if fields:
        a, c = anchors + bias_a, candidates + bias_c
    else:  # too wide for floating point
        fields = min(4, len(candidates))
        a, c = (np.array([[int(x) + bias for x in row] for row in m.tolist()], object) for m, bias in ((anchors, bias_a), (candidates, bias_c)))
    per = -(-len(c) // fields)
    wide = np.zeros((per, c.shape[1]), c.dtype)
    for i in range(fields):
        part = c[i * per : (i + 1) * per]
        wide[: len(part)] += part * (1 << bits * i)
    products = a @ wide.T
    if products.dtype != object:
        products = products.astype(np.int64)
    scores = np.concatenate([(products >> bits * i) & ((1 << bits) - 1) for i in range(fields)], axis=1)[:, : len(c)]
    # (a + p)(c + q) summed is the score, plus q times the sum of a + p, plus p times the sum of c.
    sums_a, sums_c = a.sum(axis=1), c.sum(axis=1) - bias_c * c.shape[1]
    if products.dtype != object:
        return scores - (bias_c * sums_a.astype(np.int64))[:, None] - (bias_a * sums_c.astype(np.int64))[None, :]
    scores = scores - bias_c * sums_a[:, None] - bias_a * sums_c[None, :]
    return np.clip(scores, -(1 << 62), 1 << 62).astype(np.int64)


class _Best:
    """For each of a number of slots, the first ``keep`` entries by score, then id."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.floor = np.full(slots, np.iinfo(np.int64).min)
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = np.append(self.slot, slot), np.append(self.score, score), np.append(self.id, ids)
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        start = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else np.zeros(0, np.int64)
        place = np.arange(len(slot)) - np.repeat(start, np.diff(np.append(start, len(slot))))
        kept = place < self.keep
        full = place == self.keep - 1
        self.floor[slot[full]] = score[full]
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]


def _scan(rows: DataFrame, block: dict, scale: int, keep: int, negatives: bool) -> DataFrame:
    """``slot, score, id``: from every task, the best entries of each slot. A slot is
    an anchor of the block, or with ``negatives`` a band of scores of an anchor."""
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = sent.value
        best = _Best(len(b["low"]), keep)
        for batch in batches:
            for at in range(0, len(batch), _TILE_ROWS):
                tile = batch.slice(at, _TILE_ROWS)
                ids, labels = tile.column("id").to_numpy(), tile.column("label").to_numpy()
                vectors = components(tile.column("vector").to_numpy(zero_copy_only=False), scale)
                width = max(vectors.shape[1], b["vectors"].shape[1])
                vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
                for first in range(0, len(b["vectors"]), _TILE_ANCHORS):
                    anchors = slice(first, first + _TILE_ANCHORS)
                    known = np.pad(b["vectors"][anchors], ((0, 0), (0, width - b["vectors"].shape[1])))
                    scores = packed_scores(known, vectors)
                    wanted = (b["labels"][anchors, None] != labels) if negatives else (b["labels"][anchors, None] == labels)
                    # The slots of one anchor follow each other.
                    for turn in range(int(b["slots"][anchors].max(initial=0))):
                        some = np.flatnonzero(b["slots"][anchors] > turn)
                        slots = b["starts"][anchors][some] + turn
                        hit = wanted[some] & (scores[some] >= np.maximum(b["low"][slots], best.floor[slots])[:, None]) & (scores[some] <= b["high"][slots][:, None])
                        i, j = np.nonzero(hit)
                        best.add(slots[i], scores[some[i], j], ids[j])
        yield pa.RecordBatch.from_arrays([pa.array(best.slot), pa.array(best.score), pa.array(best.id)], ["slot", "score", "id"])

    return rows.mapInArrow(emit, "slot long, score long, id long")


def _merged(found: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` entries of each slot over all tasks, with their ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = SCALE
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks
    the anchors. Components become ``floor(scale * x)`` and a score is the
    inner product with the anchor; higher ones come first, ties by smaller id.
    An anchor's positives are its first ``positives`` other rows of the same
    label. The negatives of a positive are the first ``negatives`` rows of other
    labels whose score is between ``low`` and ``high`` per cent of the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without a label or vector, or with a null or
    non-finite component, take no part. Rows that share an id are rows of their
    own; an absent id comes last. A shorter vector counts as if it ended in
    zeros. Scores beyond 2 ** 62 are cut to it. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where("label is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = usable.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    with Workspace(spark, "hard-negatives") as work:
        anchors = rows.where("anchor").drop("anchor")
        blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
        anchors = work.table(anchors.repartition(blocks).withColumn("block", F.spark_partition_id()), "anchors")
        rows = rows.drop("anchor")
        found = []
        for i in range(blocks):
            part = anchors.where(F.col("block") == i).toPandas()  # about BLOCK_ANCHORS rows
            if not len(part):
                continue
            known = components(list(part["vector"]), scale)
            n, everything = len(part), np.iinfo(np.int64)
            block = {"vectors": known, "labels": part["label"].to_numpy(np.int64), "slots": np.ones(n, np.int64), "starts": np.arange(n),
                     "low": np.full(n, everything.min), "high": np.full(n, everything.max)}
            # An anchor meets itself as well: one more entry is kept, and its own taken out.
            best = _merged(_scan(rows, block, scale, positives + 1, False), positives + 1).toPandas()  # a few rows for each anchor
            entries = {slot: list(zip(e["score"].tolist(), e["id"].tolist())) for slot, e in best.sort_values(["slot", "rank"]).groupby("slot")}
            pairs = []
            for a, anchor in enumerate(part["id"].tolist()):
                near, own = entries.get(a, []), (int(packed_scores(known[a : a + 1], known[a : a + 1])[0, 0]), anchor)
                if own in near:
                    near.remove(own)
                pairs += [(a, anchor, p, s) for s, p in near[:positives]]
            if not pairs:
                continue
            counts = np.bincount([p[0] for p in pairs], minlength=n)
            block |= {"slots": counts, "starts": np.cumsum(counts) - counts,
                      "low": np.array([-((-low * p[3]) // 100) for p in pairs]), "high": np.array([high * p[3] // 100 for p in pairs])}
            named = spark.createDataFrame([(slot, *p[1:]) for slot, p in enumerate(pairs)], "slot long, anchor_id long, positive_id long, positive_score long")
            ranked = _merged(_scan(rows, block, scale, negatives, True), negatives).join(F.broadcast(named), "slot")
            found.append(work.table(ranked.select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), f"found-{i}"))
        result = spark.createDataFrame([], schema)
        for f in found:
            result = result.union(f)
        ids = {c: F.nullif(F.col(c), F.lit(NO_ID)) for c in ("anchor_id", "positive_id", "negative_id")}
        return staged(result.withColumns(ids), "hard-negatives-found")
