"""Word vectors by skip-grams with negative sampling, for vocabularies of any size.

Texts are dealt to parts of bounded size. A task trains the vectors of the words
of its part only, from starting values that follow from the word itself, and the
parts' vectors of a word are then averaged by its occurrences. The model is a
table like any other: neither the driver nor a task holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
NEGATIVES = 5
RATE = 0.05
#: Consecutive words whose pairs are formed by one matrix product.
BLOCK = 32
#: Words trained on per step at most, and the random words that they share as negatives.
BATCH, SHARED = 4096, 64
#: Small parts take smaller steps, so that there are about this many.
STEPS = 500


def deal(texts: DataFrame, parts: int) -> DataFrame:
    """``texts`` with the ``part`` that each belongs to, kept on disk."""
    part = F.pmod(F.xxhash64(*texts.columns), F.lit(parts)).cast("int")
    return texts.withColumn("part", part).repartition(parts, "part").persist(StorageLevel.DISK_ONLY)


def _part_words(dealt: DataFrame) -> DataFrame:
    return dealt.select("part", F.explode("tokens").alias("word")).groupBy("part", "word").agg(F.count("*").alias("n"))


def _ids(tokens: pa.ChunkedArray, words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``words`` and number of the text, for every token found there."""
    text = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy())
    ids = pc.fill_null(pc.index_in(pc.list_flatten(tokens), value_set=words.combine_chunks()), -1).to_numpy()
    return ids[ids >= 0], text[ids >= 0]


def _update(vectors: np.ndarray, moved: np.ndarray, ids: np.ndarray, steps: np.ndarray) -> None:
    """Add each word's summed steps, scaled down by how far it has moved before."""
    order = np.argsort(ids, kind="stable")
    word, first, n = np.unique(ids[order], return_index=True, return_counts=True)
    # Most words occur once in a batch; only the steps of the others need summing.
    step, often = steps[order[first]], n > 1
    if often.any():
        step[often] = np.add.reduceat(steps[order[np.repeat(often, n)]], np.cumsum(n[often]) - n[often])
    moved[word] += np.square(step).mean(1)
    vectors[word] += RATE * step / np.sqrt(moved[word])[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(ids: np.ndarray, text: np.ndarray, counts: np.ndarray, start: np.ndarray, seed: int) -> np.ndarray:
    """Vectors of the words ``0..len(counts)-1`` after one pass over the tokens ``ids``."""
    rng, size = np.random.default_rng(seed), start.shape[1]
    inner, outer = start.copy(), np.zeros_like(start)
    inner_moved, outer_moved = (np.full(len(start), 1e-6, np.float32) for _ in range(2))
    noise = np.cumsum(counts**0.75)
    padding = (WINDOW, WINDOW + -len(ids) % BLOCK)
    ids, text = np.pad(ids, padding), np.pad(text, padding, constant_values=-1)
    gap = np.arange(BLOCK + 2 * WINDOW) - WINDOW - np.arange(BLOCK)[:, None]
    within = (gap != 0) & (abs(gap) <= WINDOW)
    batch = min(BATCH, BLOCK * (1 + len(ids) // (STEPS * BLOCK)))
    for at in range(WINDOW, len(ids) - WINDOW, batch):
        block = np.arange(at, min(at + batch, len(ids) - WINDOW), BLOCK)[:, None]
        here, around = block + np.arange(BLOCK), block + np.arange(-WINDOW, BLOCK + WINDOW)
        pairs = within & (text[here][:, :, None] == text[around][:, None]) & (text[here] >= 0)[:, :, None]
        x, near = inner[ids[here]], outer[ids[around]]
        other = np.minimum(np.searchsorted(noise, rng.random(SHARED) * noise[-1]), len(noise) - 1)
        far = outer[other]
        pull = pairs * (1 - _sigmoid(x @ near.transpose(0, 2, 1)))
        push = _sigmoid(x @ far.T) * (pairs.sum(2, dtype=np.float32) * np.float32(NEGATIVES / SHARED))[:, :, None]
        _update(inner, inner_moved, ids[here].ravel(), (pull @ near - push @ far).reshape(-1, size))
        steps = [(pull.transpose(0, 2, 1) @ x).reshape(-1, size), -push.reshape(-1, SHARED).T @ x.reshape(-1, size)]
        _update(outer, outer_moved, np.concatenate([ids[around].ravel(), other]), np.concatenate(steps))
    return inner


def _vectors(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel(), kind))


def fit_word_vectors(dealt: DataFrame, parts: int, size: int, min_count: int, seed: int) -> DataFrame:
    """``word, n, vector`` for every word that occurs ``min_count`` times or more
    in the ``tokens`` of the texts dealt by :func:`deal`."""
    factors = np.random.default_rng(seed).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def train_part(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids, text = _ids(texts["tokens"], words["word"])
        mixed = words["hash"].to_numpy().astype(np.uint64)[:, None] * factors >> np.uint64(40)
        start = ((mixed / (1 << 24) - 0.5) / size).astype(np.float32)
        vectors = train(ids, text, words["total"].to_numpy(), start, seed) if len(ids) else start
        n = pa.array(np.bincount(ids, minlength=len(start)))
        return pa.table({"word": words["word"], "n": n, "vector": _vectors(vectors, pa.float32())})

    def average(rows: pa.Table) -> pa.Table:
        words = pc.unique(rows["word"])
        word, n = pc.index_in(rows["word"], value_set=words).to_numpy(), rows["n"].to_numpy()
        order = np.argsort(word, kind="stable")
        first = np.searchsorted(word[order], np.arange(len(words)))
        vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, size)
        total = np.add.reduceat(n[order], first)
        mean = np.add.reduceat(vectors[order] * n[order, None], first) / total[:, None]
        return pa.table({"word": words, "n": total, "vector": _vectors(mean, pa.float32())})

    schema = "word string, n long, vector array<float>"
    totals = _part_words(dealt).groupBy("word").agg(F.sum("n").alias("total"), F.collect_list("part").alias("parts"))
    words = totals.where(F.col("total") >= min_count).select(
        F.explode("parts").alias("part"), "word", "total", F.xxhash64("word").alias("hash"))
    trained = dealt.select("part", "tokens").groupBy("part").cogroup(words.groupBy("part")).applyInArrow(train_part, schema)
    # Words are averaged in as many groups as there are parts, so groups don't grow with the input.
    group = F.pmod(F.xxhash64("word"), F.lit(parts))
    return trained.groupBy(group).applyInArrow(average, schema)


def mean_vectors(dealt: DataFrame, model: DataFrame, key: str, size: int) -> DataFrame:
    """``key, vector``: the mean vector of each text's tokens, repeats counted;
    zeros for a text without any. ``model`` must know every token."""

    def average(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids, text = _ids(texts["tokens"], words["word"])
        vectors = pc.list_flatten(words["vector"]).to_numpy().reshape(-1, size).astype(np.float64)
        sums = [np.bincount(text, v[ids], len(texts)) for v in vectors.T]
        means = np.stack(sums, 1) / np.maximum(np.bincount(text, minlength=len(texts)), 1)[:, None]
        return pa.table({key: texts[key], "vector": _vectors(means, pa.float64())})

    words = _part_words(dealt).join(model, "word").select(F.col("part").alias("of"), "word", "vector")
    schema = f"{key} {dealt.schema[key].dataType.simpleString()}, vector array<double>"
    return dealt.groupBy("part").cogroup(words.groupBy("of")).applyInArrow(average, schema)
