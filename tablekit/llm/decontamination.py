"""Benchmark decontamination over a positional inverted index.

The index holds, for a term, the places where the training texts use it. Test
phrases are looked up from their two rarest terms: the lists of both are
intersected after adjusting for the terms' offsets in the phrase, and only
the places that remain are compared word by word. Since no other lists are
ever asked for, only those of rare test terms are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import fingerprints as fp
from tablekit.llm.common import bit_table, in_table, keyed, read_documents, staged, without

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[0x30:0x3A] = _WORD_BYTES[0x61:0x7B] = _WORD_BYTES[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _words(data: np.ndarray, bounds: np.ndarray) -> fp.Words:
    return fp.Words(_LOWER[data], bounds, _WORD_BYTES)


def phrases(items: DataFrame, length: int) -> DataFrame:
    """``item_id, words``: every run of ``length`` words of an item, as word
    fingerprints; an item of fewer words is one phrase, one without words none."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in fp.pieces(batch, "text"):
                words = _words(data, bounds)
                sizes = np.diff(words.firsts)
                count = np.where(sizes > 0, np.maximum(1, sizes - length + 1), 0)
                starts = fp.spread(words.firsts[:-1], count)
                item = np.repeat(np.arange(len(sizes)), count)
                each = np.minimum(length, sizes[item])
                offsets = np.concatenate([[0], np.cumsum(each)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("item_id").take(pa.array(item)), pa.ListArray.from_arrays(offsets, fp.signed(words.prints[fp.spread(starts, each)]))],
                    ["item_id", "words"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        emit, "item_id string, words array<long>")


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return fp.scramble(a * np.uint64(3) + b)


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``term, n``: how often the texts use each term of the bit table."""
    table = docs.sparkSession.sparkContext.broadcast(terms)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in fp.pieces(batch, "text"):
                prints = _words(data, bounds).prints
                found, n = np.unique(prints[in_table(table.value, prints)], return_counts=True)
                yield pa.RecordBatch.from_arrays([fp.signed(found), pa.array(n)], ["term", "n"])

    return docs.select("text").mapInArrow(emit, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _pair_column(a: str, b: str):
    """``_pair`` over two columns of fingerprints."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in (a, b))
            yield batch.append_column("pair", pa.array(fp.signed(_pair(x, y))))

    return emit


def postings(docs: DataFrame, rare: np.ndarray, pairs: np.ndarray, length: int) -> DataFrame:
    """The part of the index that the tests need, one row for each place
    where a rare term has its partner within ``length`` words: ``pair``,
    document ``k, t``, ``place`` of the term, ``apart`` from its partner, and
    ``around``, the words near it. One more row for each text, without a
    pair, has its number of words as ``place``."""
    sc = docs.sparkSession.sparkContext
    tables = sc.broadcast((rare, pairs))
    reach = length - 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare_terms, rare_pairs = tables.value
        for batch in batches:
            for rows, data, bounds in fp.pieces(batch, "text"):
                words = _words(data, bounds)
                first = words.firsts
                at = np.flatnonzero(in_table(rare_terms, words.prints))
                text = np.searchsorted(first, at, "right") - 1
                found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
                for apart in range(-reach, reach + 1):
                    ok = (at + apart >= first[text]) & (at + apart < first[text + 1])
                    pair = _pair(words.prints[at[ok]], words.prints[at[ok] + apart])
                    hit = in_table(rare_pairs, pair)
                    found.append((at[ok][hit], text[ok][hit], np.full(int(hit.sum()), apart), pair[hit]))
                at, text, apart, pair = (np.concatenate(x) for x in zip(*found))
                near = at[:, None] + np.arange(-reach, reach + 1)
                inside = (near >= first[text][:, None]) & (near < first[text + 1][:, None])
                around = np.where(inside, np.append(words.prints, np.uint64(0))[np.clip(near, 0, len(words.prints))], np.uint64(0))
                n, m = len(rows), len(at)
                who = pa.array(np.concatenate([np.arange(n), text]))
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(fp.signed(pair))]),
                    rows.column("doc_id").take(who), rows.column("k").take(who), rows.column("t").take(who),
                    pa.array(np.concatenate([np.diff(first), at - first[text]]).astype(np.int64)),
                    pa.array(np.concatenate([np.zeros(n, np.int32), apart.astype(np.int32)])),
                    pa.ListArray.from_arrays(
                        np.concatenate([np.zeros(n), np.arange(m + 1) * (2 * reach + 1)]).astype(np.int32), fp.signed(around.ravel())),
                ], ["pair", "doc_id", "k", "t", "place", "apart", "around"])

    return docs.mapInArrow(emit, "pair long, doc_id long, k long, t long, place long, apart int, around array<long>")


def phrase_matches(docs: DataFrame, items: DataFrame, length: int = 10) -> tuple[DataFrame, DataFrame]:
    """Find phrases of ``items`` (``item_id, text``) in ``docs``.

    Returns two tables. The first has ``doc_id, k, t, n_words`` for every row
    of ``docs``. The second has the matches: document ``k, t``, the first word
    ``start`` and length ``n`` of the phrase, its fingerprints ``words``, and
    ``exact``: true if the text has the phrase word by word at ``start``, false
    if it only has all of the phrase's words within ``length`` words of its
    rarest one. Null texts and texts without words match nothing.
    """
    docs = keyed(docs)
    wanted = staged(phrases(items, length).select("words").distinct(), "phrases")
    terms = wanted.select("words", F.posexplode("words").alias("offset", "term"))
    counts = staged(term_counts(docs, bit_table(terms, "term")), "term-counts")
    # A phrase with a word that no text uses can't match.
    ranked = (
        terms.join(counts, "term")
        .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("terms"))
        .where(F.size("terms") == F.size("words"))
        .select("words", F.col("terms")[0].alias("a"), F.coalesce(F.get("terms", F.lit(1)), F.col("terms")[0]).alias("b"))
        .select("words", F.col("a.term").alias("rare"), F.col("a.offset").alias("offset"), F.col("b.term").alias("partner"),
                (F.col("b.offset") - F.col("a.offset")).alias("gap"))
    )
    lookups = staged(ranked.mapInArrow(_pair_column("rare", "partner"), "words array<long>, rare long, offset int, partner long, gap int, pair long"), "lookups")
    index = staged(postings(docs, bit_table(lookups, "rare"), bit_table(lookups, "pair"), length), "postings")
    start, n = F.col("place") - F.col("offset"), F.size("words")
    found = (
        index.where("pair is not null").join(lookups, "pair")
        .select("k", "t", start.alias("start"), n.alias("n"), "words",
                ((F.col("apart") == F.col("gap")) & (F.slice("around", F.lit(length) - F.col("offset"), n) == F.col("words"))).alias("exact"),
                (F.size(F.array_except("words", "around")) == 0).alias("near"))
        .where("exact or near").drop("near")
    )
    return index.where("pair is null").select("doc_id", "k", "t", F.col("place").alias("n_words")), found


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document is test material.

    Returns for every row ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an occurrence of a phrase of ``length`` item words), ``item_ids`` (sorted as
    strings) of the items with such phrases, and the keys ``k, t``. Items
    without an id count under an empty one. Repeated rows get equal results.
    """
    sizes, found = phrase_matches(docs, items, length)
    exact = staged(found.where("exact").select("k", "t", "start", "n", "words").distinct(), "exact-matches")
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("stop"))))
    hit = exact.groupBy("k", "t").agg(F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["upto"], x["start"]))).alias("n"),
            F.greatest(s["upto"], x["stop"]).alias("upto")),
        lambda s: s["n"]).alias("n_hit"))
    owners = phrases(items, length).select("words", F.coalesce("item_id", F.lit("")).alias("item_id")).distinct()
    named = exact.select("k", "t", "words").join(owners, "words").groupBy("k", "t").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (
        sizes.join(hit.join(named, ["k", "t"]), ["k", "t"], "left")
        .select("k", "t", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Drop the documents that hold a phrase of ``length`` words of any item.
    All columns are returned as they are."""
    _, found = phrase_matches(docs, items, length)
    return without(docs, staged(found.where("exact").select("k", "t").distinct(), "contaminated"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in 10-word phrases of the benchmark, with a digest of the items concerned."""
    found = contamination(read_documents(spark, root), read_documents(spark, root, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
