"""Remove passages that occur anywhere else in the corpus.

Short word runs, chosen by winnowing, serve as anchors: equal windows of
``length`` words have equal anchors at the same place. Only windows around an
anchor that occurs again are hashed whole, and windows with equal hashes are
repeats. Every word that such a window covers is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import fingerprints as fp
from tablekit.llm import repeats
from tablekit.llm.common import Workspace, keyed, read_documents, staged

#: Words in a seed, at most this many; shorter windows take a third of their length.
SEED_WORDS = 12


def _window_prints(length: int):
    def content(data: np.ndarray, runs: fp.Runs, lo: np.ndarray, sizes: np.ndarray) -> pa.Array:
        at = fp.spread(lo, sizes)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, fp.signed(runs.of(at, at + length)))

    return content


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Word ranges ``k, t, start, stop`` covered by windows of ``length`` words
    that start more than once in ``docs`` (``k, t, text``)."""
    seed = max(1, min(SEED_WORDS, length // 3 + 1))
    with Workspace(docs.sparkSession, "passages") as work:
        places = work.table(
            repeats.repeated_places(docs, repeats.word_sequence, length, seed, _window_prints(length), "array<long>"), "seeds")
        whole = places.groupBy("context").count().where("count > 1").select("context", F.lit(None).cast("int").alias("i"))
        windows = places.select("context", F.posexplode("content").alias("i", "print"))
        shared = (
            windows.groupBy("print").agg(F.min("context").alias("a"), F.max("context").alias("b"))
            .where("a != b").select("print")
        )
        single = windows.join(shared, "print", "left_semi").select("context", "i")
        matches = work.table(
            whole.union(single).groupBy("context").agg(F.max(F.isnull("i")).alias("whole"), F.collect_set("i").alias("starts")),
            "matches",
        )
        at = F.col("first")
        return staged(
            places.select("context", "k", "t", "first", "n").join(matches, "context")
            .select("k", "t", F.explode(F.when(
                F.col("whole"), F.array(F.struct(at.alias("start"), (at + F.col("n") - 1 + length).alias("stop"))),
            ).otherwise(F.transform("starts", lambda i: F.struct((at + i).alias("start"), (at + i + length).alias("stop"))))).alias("r"))
            .select("k", "t", "r.start", "r.stop"), "passage-ranges")


def _without_words(ids: pa.Array, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    words = fp.Words(data, bounds)
    first = words.firsts
    kept = ~repeats.covered(len(words.starts), first[text] + start, first[text] + stop)
    # A kept word that another follows in its text keeps one blank after it.
    place = np.flatnonzero(kept)
    owner = np.searchsorted(first, place, "right") - 1
    followed = np.zeros(len(place), bool)
    followed[:-1] = owner[1:] == owner[:-1]
    ends = words.stops[place] + followed
    data = np.append(data, np.uint8(32))
    data[words.stops[place[followed]]] = 32
    out = repeats.covered(len(data), words.starts[place], ends)
    offsets = np.concatenate([[0], np.cumsum(out)])[bounds]
    left_over = repeats.byte_rows(data[out], offsets).cast(pa.string())
    sizes = np.diff(first)
    left = np.diff(np.concatenate([[0], np.cumsum(kept)])[first])
    return pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(sizes - left), left_over], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word that lies in a passage of ``length`` words found twice.

    Words are what blanks separate. A window of ``length`` consecutive words of
    one text counts as repeated if the same words also start anywhere else, in
    the same text or another, and then all its occurrences go. A repeated row is
    another text. A null text has no words; texts of fewer than ``length`` words
    keep them all.

    Returns ``doc_id, n_words, n_removed, text`` for every row: the remaining
    words joined by one space. Other columns are not read.
    """
    base = keyed(docs)
    return repeats.cut_out(base, repeated_ranges(base, length), _without_words, "doc_id long, n_words long, n_removed long, text string")


def passage_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing passages of 35 repeated words leaves of each document:
    word counts and a digest of the remaining text."""
    result = remove_repeated_passages(read_documents(spark, root), 35)
    return result.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
