"""Latent Dirichlet allocation by expectation maximisation.

The model is a table of k weights per vocabulary term and is all that tasks
share. Each round gives it to every task; a task settles the topics of a few
documents at a time and adds up their terms by topic. Memory therefore depends
on the model, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A term's weight in every topic before any of it is seen.
TERM_PRIOR = 0.1
#: Steps in which a document's own topics settle, per round.
DOCUMENT_STEPS = 4
#: Document terms handled at once; their topic weights are held in memory.
SLICE_TERMS = 1 << 15


class TopicModel:
    """``topics[k, term]``: the share of each term in a topic. ``log_likelihood``
    and ``tokens`` are those of the corpus under the model of the last round."""

    def __init__(self, topics: np.ndarray, log_likelihood: float, tokens: float):
        self.topics, self.log_likelihood, self.tokens = topics, log_likelihood, tokens

    def top_terms(self, n: int) -> list[tuple[int, int, int, float]]:
        """``(topic, rank from 1, term, weight)`` of the ``n`` heaviest terms per topic."""
        order = np.argsort(-self.topics, axis=1, kind="stable")[:, :n]
        return [(t, r + 1, int(w), float(self.topics[t, w])) for t, row in enumerate(order) for r, w in enumerate(row)]


def _slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about ``SLICE_TERMS`` terms each."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_TERMS, "right")) - 1)
        yield first, last
        first = last


def _settle(shares: np.ndarray, counts: np.ndarray, sizes: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """How often each document term comes from each topic, and the log likelihood."""
    starts = np.cumsum(sizes) - sizes
    mix = np.full((len(sizes), shares.shape[1]), 1 / shares.shape[1], np.float32)
    for _ in range(DOCUMENT_STEPS):
        ratio = counts / np.einsum("ij,ij->i", shares, np.repeat(mix, sizes, 0))
        mix = mix * np.add.reduceat(shares * ratio[:, None], starts) + np.float32(prior)
        mix /= mix.sum(1, keepdims=True)
    joint = shares * np.repeat(mix, sizes, 0)
    total = joint.sum(1)
    joint *= (counts / total)[:, None]
    return joint, float(np.log(total, dtype=np.float64) @ counts)


def fit_topics(counts: DataFrame, features: str, terms: int, k: int, rounds: int, seed: int) -> TopicModel:
    """Fit ``k`` topics to the term counts in the sparse vectors ``features``."""
    # Dealt evenly, since a table may be one file; kept on disk for the rounds.
    parts = 2 * counts.sparkSession.sparkContext.defaultParallelism
    kept = counts.select(F.unwrap_udt(features).alias("v")).repartition(parts).persist(StorageLevel.DISK_ONLY)
    rows = kept.select(F.col("v.indices").alias("terms"), F.col("v.values").alias("counts")).where(F.size("terms") > 0)
    prior = 50 / k
    topics = np.random.default_rng(seed).gamma(100, 0.01, (k, terms))
    topics /= topics.sum(1, keepdims=True)
    likelihood = tokens = 0.0

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_term, found = topics.T.astype(np.float32, order="C"), np.zeros((k, terms))
        fit = seen = 0.0
        for batch in batches:
            bounds = np.asarray(batch["terms"].offsets).astype(np.int64)
            bounds -= bounds[0]
            term, count = np.asarray(batch["terms"].flatten()), np.asarray(batch["counts"].flatten()).astype(np.float32)
            for a, b in _slices(bounds):
                part = slice(bounds[a], bounds[b])
                t, n = term[part], count[part]
                from_topic, log_p = _settle(by_term[t], n, np.diff(bounds[a : b + 1]), prior)
                found += [np.bincount(t, w, terms) for w in from_topic.T]
                fit, seen = fit + log_p, seen + n.sum()
        if seen:
            # One row per term, and two after them for the fit.
            sums = np.pad(found.T, ((0, 2), (0, 0)))
            sums[terms:, 0] = fit, seen
            columns = [pa.array(np.arange(len(sums)), pa.int32()), *[pa.array(np.ascontiguousarray(c)) for c in sums.T]]
            yield pa.RecordBatch.from_arrays(columns, names=["term", *names])

    names = [f"t{i}" for i in range(k)]
    schema = "term int, " + ", ".join(f"{n} double" for n in names)
    for _ in range(rounds):
        sums = rows.mapInArrow(expect, schema).groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        sums = sums.sort_values("term")[names].to_numpy()
        if len(sums):
            likelihood, tokens = sums[terms:, 0]
            topics = sums[:terms].T + TERM_PRIOR
            topics /= topics.sum(1, keepdims=True)
    kept.unpersist()
    return TopicModel(topics, float(likelihood), float(tokens))
