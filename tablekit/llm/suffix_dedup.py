"""Remove byte strings that occurred earlier in the corpus.

Places chosen by content are sorted into buckets by a short string there. Those
alone in their bucket are finished. For the others a longer string around
the same place is hashed, and last the strings of the full length. Buckets are
named by fingerprints rather than ranks, so that all tasks agree on them
without a global sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import fingerprints as fp
from tablekit.llm import repeats
from tablekit.llm.common import Workspace, keyed, read_documents, staged

#: Bytes of the first buckets' q-grams; shorter strings take half their length.
GRAM_BYTES = 40

#: Starts that one bucket of the middle level holds together.
STEP = 8


def _bytes_around(length: int):
    def content(data: np.ndarray, runs: fp.Runs, lo: np.ndarray, sizes: np.ndarray) -> pa.Array:
        spans = np.where(sizes > 0, sizes + length - 1, 0)
        return repeats.byte_rows(data[fp.spread(lo, spans)], np.concatenate([[0], np.cumsum(spans)]))

    return content


def _in_shared_buckets(rows: DataFrame, work: Workspace) -> DataFrame:
    """For each ``context``, its ``blocks`` (``i``) whose ``bucket`` is found in other contexts too."""
    shared = work.table(
        rows.groupBy("bucket").agg(F.min("context").alias("a"), F.max("context").alias("b"))
        .where("a != b").select("bucket"), "shared")
    return work.table(rows.join(shared, "bucket", "left_semi").groupBy("context").agg(F.collect_set("i").alias("blocks")), "open")


def earlier_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges ``k, t, start, stop`` covered by strings of ``length`` bytes
    that also start earlier: under a smaller id, or under the same id further up."""
    gram = max(1, min(GRAM_BYTES, length // 2))
    with Workspace(docs.sparkSession, "strings") as work:
        places = work.table(
            repeats.repeated_places(docs, repeats.byte_sequence, length, gram, _bytes_around(length), "binary"), "buckets")
        slim = places.select("context", "k", "t", "first", "n")
        heads = work.table(
            slim.groupBy("context").agg(F.min(F.struct("k", "first", "t", "n")).alias("head"), F.count("*").alias("members")), "heads")
        starts = work.table(_open_starts(places, heads, length, work), "starts")

        # Buckets whose members agree as far as their strings reach: all but the first member go.
        again = (
            slim.join(heads.where("members > 1").select("context", F.col("head.k").alias("hk"), F.col("head.first").alias("hf")), "context")
            .where("k > hk or (k = hk and first > hf)")
            .select("k", "t", F.col("first").alias("start"), (F.col("first") + F.col("n") - 1 + length).alias("stop"))
        )
        again = staged(again, "string-ranges")
        # Full strings that stand in several buckets. One job after another, so that their shuffles don't add up.
        first = work.table(
            starts.groupBy("bucket").agg(F.min(F.struct("k", "start")).alias("head"), F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")
        single = (
            starts.join(first, "bucket").where("k > head.k or (k = head.k and start > head.start)")
            .select("k", "t", "start", (F.col("start") + length).alias("stop"))
        )
        return again.union(staged(single, "string-ranges"))


def _open_starts(places: DataFrame, heads: DataFrame, length: int, work: Workspace) -> DataFrame:
    """Refine the buckets whose q-gram has several contexts: ``k, t, start`` of
    single strings that may stand in several of them, with their ``bucket``.
    Only the first member of a context takes part; the others are gone anyway."""
    step = min(STEP, length)
    around = places.where(F.length("content") > 0).select("context", "content", "lead", "n")
    # `step` neighbouring starts share the string that all of them contain.
    blocks = around.select(
        "context", "lead", "content",
        F.explode(F.sequence(F.floor((F.col("lead") - F.col("n") + 1) / step), F.floor(F.col("lead") / step))).alias("i"),
    ).select("context", "i", F.xxhash64("i", F.expr(f"substring(content, cast(lead - i * {step} + 1 as int), {length - step + 1})")).alias("bucket"))
    open_blocks = _in_shared_buckets(blocks, work)
    return (
        around.join(open_blocks, "context").dropDuplicates(["context"]).join(heads.select("context", "head.k", "head.t", "head.first"), "context")
        .select("k", "t", "first", "lead", "n", "content", F.explode("blocks").alias("b"))
        .select("k", "t", "first", "content", F.explode(F.sequence(
            F.greatest(F.lit(0), F.col("lead") - F.col("b") * step - (step - 1)),
            F.least(F.col("n") - 1, F.col("lead") - F.col("b") * step))).alias("i"))
        .select(F.xxhash64(F.expr(f"substring(content, cast(i + 1 as int), {length})")).alias("bucket"), "k", "t", (F.col("first") + F.col("i")).cast("int").alias("start"))
    )


def _without_bytes(ids: pa.Array, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    gone = repeats.covered(len(data), bounds[text] + start, bounds[text] + stop)
    left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    opens[edges] = gone[edges]
    spans = np.concatenate([[0], np.cumsum(opens)])[bounds]
    sizes = np.diff(bounds)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.array(sizes - np.diff(left)), pa.array(np.diff(spans)), repeats.byte_rows(data[~gone], left)],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "content"])


def remove_earlier_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes seen before.

    Texts are taken as UTF-8 bytes, a null one as empty; no string crosses
    texts. A string has been seen before if it also starts under a smaller
    ``doc_id``, or under the same one at an earlier place. Rows without an id
    count as one document that comes last. Repeats are judged on the input, so
    the first occurrence always stays whole.

    Returns ``doc_id, n_bytes, n_removed, n_spans, content`` for every row: the
    number of maximal removed stretches and the remaining bytes, which may cut
    a character. Other columns are not read.
    """
    base = keyed(docs)
    return repeats.cut_out(base, earlier_ranges(base, length), _without_bytes,
                           "doc_id long, n_bytes long, n_removed long, n_spans long, content binary")


def string_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing earlier strings of 100 bytes leaves of each document:
    byte counts and a digest of the remaining bytes."""
    result = remove_earlier_strings(read_documents(spark, root), 100)
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
