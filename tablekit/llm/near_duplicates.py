"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch takes the least few word k-mers of a text under one hash function,
each labelled with how often it occurred before, and keeps them in text
order. Two texts agree on a sketch with a chance that follows their edit
similarity, so candidates share at least one of several sketches. Candidates
are then aligned word by word inside a band as wide as the allowed edits.

Within a bucket of equal sketches, texts are first compared with the bucket's
most central text, then with the shortest of about their own length, which has
the least beside what all share. That joins most copies to one class. Pairs of a
bucket and of fitting lengths that are still in different classes follow. Marks
of their words tell for most pairs that they differ too much; only the others
are aligned. Pairs of one part of a bucket are aligned together, so that the words
of a text are moved once for all its pairs there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import fingerprints as fp
from tablekit.llm.common import Workspace, bit_table, in_table, keyed, only, read_documents, staged, without

#: Short k-mers, since at the limit every fifth word may differ.
SHINGLE_WORDS = 2
SKETCHES = 32
#: k-mers in each sketch.
KEPT = 2
#: 64-bit columns that hold the marks of a text's words.
MARKS = 32
#: Larger buckets are compared in cells of about this many texts and words a side, by different tasks.
CELL_TEXTS = 1000
CELL_WORDS = 1 << 21
_MARKS = [f"m{i}" for i in range(MARKS)]


def _labelled(prints: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Fingerprints that also tell the first, second, ... occurrence in a text apart."""
    order = np.lexsort((prints, text))
    p, t = prints[order], text[order]
    new = np.ones(len(p), bool)
    new[1:] = (p[1:] != p[:-1]) | (t[1:] != t[:-1])
    start = np.flatnonzero(new)
    nth = np.arange(len(p)) - np.repeat(start, np.diff(np.append(start, len(p))))
    out = np.empty_like(prints)
    out[order] = p + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return fp.scramble(out)


def sketch(words: fp.Words, k: int, sketches: int, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of at least ``k`` words, and their sketches, a row for each text."""
    first = words.firsts
    sizes = np.maximum(0, np.diff(first) - k + 1)
    texts = np.flatnonzero(sizes)
    if not len(texts):
        return texts, np.zeros((0, sketches), np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes[texts])
    grams = _labelled(fp.Runs(words.prints).every(k)[fp.spread(first[:-1][texts], sizes[texts])], owner)
    begins = np.concatenate([[0], np.cumsum(sizes[texts])[:-1]])
    bits = np.uint64(int(len(grams)).bit_length())
    place, most = np.arange(len(grams), dtype=np.uint64), np.uint64(2**64 - 1)
    factors = np.random.default_rng(31415926).integers(0, 2**63, (sketches, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(texts), sketches), np.uint64)
    for i, (a, b) in enumerate(factors):
        rank = (((grams ^ b) * a) >> bits << bits) | place
        chosen = []
        for _ in range(kept):
            least = np.minimum.reduceat(rank, begins)
            at = np.where(least == most, chosen[0] if chosen else 0, (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
            chosen.append(at)
            rank[at] = most
        key = np.full(len(texts), i + 1, np.uint64)
        for at in np.sort(np.stack(chosen), axis=0):  # in text order
            key = fp.scramble(key * np.uint64(0x9E3779B97F4A7C15) + grams[at])
        out[:, i] = key
    return texts, out


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and substitutions turn
    ``a`` into ``b``.

    Bit-parallel alignment (Myers 1999, Hyyro 2003): an integer holds one
    column of the alignment table, but only the diagonals at most ``most``
    away from the main one.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    same = a[: len(b)] == b
    head = len(b) if same.all() else int(np.argmin(same))
    a, b = a[head:], b[head:]
    same = a[len(a) - len(b) :] == b
    tail = len(b) if same.all() else int(np.argmin(same[::-1]))
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if not len(b):
        return len(a) <= most
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    band = (1 << (2 * most + 1)) - 1
    down, up = band >> most << most, 0  # vertical steps of +1 and -1
    edits, watched = len(a) - len(b), 1 << (most + len(a) - len(b))
    for j, x in enumerate(b.tolist()):
        hits = where.get(x, 0)
        hits = (hits >> (j - most) if j >= most else hits << (most - j)) & band
        free = ((((hits & down) + down) ^ down) | hits | up) & band
        right, left = up | (band & ~(free | down)), free & down
        if not free & watched:
            edits += 1
            if edits > most:
                return False
        free >>= 1
        down, up = left | (band & ~(free | right)), free & right
    return True


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, k, t``, the fingerprint ``print`` of the whole word sequence (null: no words),
    its number of words ``n``, its ``sketches``, and the marks ``m0, m1, ...`` of its words."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in fp.pieces(batch, "text"):
                words = fp.Words(data, bounds)
                whole = fp.Runs(words.prints).of(words.firsts[:-1], words.firsts[1:])
                texts, keys = sketch(words, SHINGLE_WORDS, SKETCHES, KEPT)
                sizes = np.zeros(len(rows), np.int64)
                sizes[texts] = SKETCHES
                marks = word_marks(_codes(words.prints), np.diff(words.firsts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("k"), rows.column("t"),
                     pa.array(fp.signed(whole), mask=np.diff(words.firsts) == 0),
                     pa.array(np.diff(words.firsts), pa.int64()),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), fp.signed(keys.ravel())),
                     *(pa.array(marks[:, i]) for i in range(MARKS))],
                    ["doc_id", "k", "t", "print", "n", "sketches", *_MARKS])

    return docs.mapInArrow(emit, "doc_id long, k long, t long, print long, n long, sketches array<long>, " + ", ".join(f"{m} long" for m in _MARKS))


def _codes(prints: np.ndarray) -> np.ndarray:
    """32 bits that stand for each word."""
    return (prints >> np.uint64(32)).astype(np.uint32)


def word_marks(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, ``MARKS`` columns of bits: whether an odd number of its
    words fall on each. An edit changes at most two bits."""
    marks = np.zeros((len(sizes), MARKS), np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    np.bitwise_xor.at(marks, (text, (codes >> 6) % MARKS), np.uint64(1) << (codes & 63).astype(np.uint64))
    return fp.signed(marks)


def _word_lists(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``print, words`` (32 bits for each word) of the texts that ``wanted`` (``print``) names, and of few others."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted, "print"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in fp.pieces(batch, "text"):
                words = fp.Words(data, bounds)
                first = words.firsts
                whole = fp.Runs(words.prints).of(first[:-1], first[1:])
                take = np.flatnonzero(in_table(table.value, whole) & (np.diff(first) > 0))
                sizes = np.diff(first)[take]
                codes = _codes(words.prints[fp.spread(first[:-1][take], sizes)])
                lists = pa.BinaryArray.from_buffers(pa.binary(), len(take), [
                    None, pa.py_buffer((np.concatenate([[0], np.cumsum(sizes)]) * 4).astype(np.int32)), pa.py_buffer(codes)])
                yield pa.RecordBatch.from_arrays([pa.array(fp.signed(whole[take])), lists], ["print", "words"])

    return docs.mapInArrow(emit, "print long, words binary").dropDuplicates(["print"])


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether lengths and marks of the rows ``a`` and ``b`` allow so few edits.

    An edit changes at most two marks, and those that only make one text longer
    change one."""
    differ = sum((F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in _MARKS), F.lit(0))
    longer, shorter = F.greatest(f"{a}.n", f"{b}.n"), F.least(f"{a}.n", f"{b}.n")
    most = F.floor((1 - similarity) * longer + 1e-9)
    return (longer - shorter <= most) & (differ <= 2 * most - (longer - shorter))


def _aligned(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts are similar, by their ``words``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("wa"), batch.column("wb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                similar.append(edits_within(x, y, int((1 - similarity) * max(len(x), len(y)) + 1e-9)))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar, pa.bool_())], ["a", "b", "similar"])

    both = pairs.join(words.toDF("a", "wa"), "a").join(words.toDF("b", "wb"), "b").select("a", "b", "wa", "wb")
    return both.mapInArrow(emit, "a long, b long, similar boolean").where("similar").select("a", "b")


def _numbered(words: np.ndarray) -> np.ndarray:
    """The words in order, the first, second, ... occurrence told apart."""
    words = np.sort(words).astype(np.uint64)
    return words << np.uint64(32) | (np.arange(len(words)) - np.searchsorted(words, words)).astype(np.uint64)


def _aligned_in_cells(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """As ``_aligned``, for pairs with a ``cell`` that many of them share. Each
    word in both texts saves one edit at most, so few pairs need an alignment."""

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        lists = {p.as_py(): np.frombuffer(w.as_buffer(), np.uint32) for p, w in zip(texts["print"], texts["words"])}
        numbered = {p: _numbered(w) for p, w in lists.items()}
        similar = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            x, y = lists[a], lists[b]
            longer = max(len(x), len(y))
            most = int((1 - similarity) * longer + 1e-9)
            common = len(np.intersect1d(numbered[a], numbered[b], assume_unique=True))
            similar.append(longer - common <= most and edits_within(x, y, most))
        return pairs.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    texts = pairs.select(F.col("cell").alias("place"), F.explode(F.array("a", "b")).alias("print")).distinct().join(words, "print")
    return pairs.groupBy("cell").cogroup(texts.groupBy("place")).applyInArrow(compare, "a long, b long")


def _open_pairs(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of one bucket in different classes that may be similar by
    the marks of their words, and a ``cell`` in which they met. ``members`` has
    ``print, bucket, cells, root``."""
    # Each text has a number below the bucket's number of cells a side, and goes to every cell of its row and column.
    placed = (
        members.join(texts.select("print", "n", *_MARKS), "print")
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("cells")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "print", "root", "n", *_MARKS)
    )
    left, right = placed.alias("l"), placed.alias("r")
    once = ((F.col("l.own") == F.col("l.x")) & (F.col("r.own") == F.col("r.y"))
            & ((F.col("l.x") < F.col("l.y")) | (F.col("l.print") < F.col("r.print"))))
    same = (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.x") == F.col("r.x")) & (F.col("l.y") == F.col("r.y"))
    return (
        left.join(right, same & once & (F.col("l.root") != F.col("r.root")) & _may_be_similar("l", "r", similarity))
        .select(F.least("l.print", "r.print").alias("a"), F.greatest("l.print", "r.print").alias("b"), F.xxhash64("l.bucket", "l.x", "l.y").alias("cell"))
        .groupBy("a", "b").agg(F.min("cell").alias("cell"))
    )


def _by_length(members: DataFrame, similarity: float) -> DataFrame:
    """Part buckets by length, so that two texts of fitting lengths still share
    one, and leave out those whose members are in one class. ``members`` has
    ``print, n, bucket, root``; adds ``size``, ``shortest``, a text of each bucket, and
    ``cells``, how many parts a side are compared apart."""
    band = F.floor(F.log("n") / (math.log(1 / similarity) + 1e-6))
    parted = members.withColumn("band", F.explode(F.array(band, band + 1))).select("print", "root", "n", F.xxhash64("bucket", "band").alias("bucket"))
    several = parted.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.struct("n", "print")).alias("least"), F.min("root").alias("low"), F.max("root").alias("high"))
    cells = F.ceil(F.col("size") * F.greatest(F.lit(1 / CELL_TEXTS), F.col("least.n") / CELL_WORDS)).cast("int")
    return parted.join(several.where("low != high").select("bucket", "size", F.col("least.print").alias("shortest"), cells.alias("cells")), "bucket")


def similar_texts(work: Workspace, docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between different texts, named by fingerprint, that are
    similar enough. Any two similar texts with a common sketch are linked,
    directly or through others."""
    buckets = texts.select("print", F.explode("sketches").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = work.table(buckets.join(shared, "bucket"), "members")
    # A text is central if its buckets are full: its sketches are those that most others kept.
    centrality = members.groupBy("print").agg(F.sum("size").alias("score"))
    centres = work.table(
        members.join(centrality, "print").groupBy("bucket").agg(F.max(F.struct("score", "print")).alias("c")).select("bucket", F.col("c.print").alias("centre")), "centres")

    def with_texts(pairs: DataFrame) -> DataFrame:
        marked = texts.select("print", "n", *_MARKS)
        a, b = marked.alias("x"), marked.alias("y")
        return (pairs.join(a, F.col("a") == F.col("x.print")).join(b, F.col("b") == F.col("y.print"))
                .where(_may_be_similar("x", "y", similarity)).select("a", "b"))

    def aligned(pairs: DataFrame, name: str, align: Callable[[DataFrame, DataFrame, float], DataFrame] = _aligned) -> DataFrame:
        """Those of the pairs that are similar."""
        with Workspace(docs.sparkSession, name) as own:
            pairs = own.table(pairs, "pairs")
            words = own.table(_word_lists(docs, pairs.select(F.explode(F.array("a", "b")).alias("print"))), "words")
            return work.table(align(pairs, words, similarity), name)

    def pairs_with(table: DataFrame, other: str) -> DataFrame:
        return table.where(F.col("print") != F.col(other)).select(F.least("print", other).alias("a"), F.greatest("print", other).alias("b")).distinct()

    links = aligned(with_texts(pairs_with(members.join(centres, "bucket"), "centre")), "centre-links")
    # The centre has met all others of its bucket. Those are done as well if they are in one class.
    roots = components(work, links, "centre-classes").withColumnRenamed("v", "print")
    rest = members.where("size > 2").join(centres, "bucket").where("print != centre").select("print", "bucket")
    rest = work.table(_by_length(
        rest.join(texts.select("print", "n"), "print").join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), similarity), "rest")
    links = links.union(aligned(with_texts(pairs_with(rest, "shortest")), "short-links"))
    roots = components(work, links, "short-classes").withColumnRenamed("v", "print")
    rest = work.table(
        rest.where("size > 2 and print != shortest").drop("root").join(roots, "print", "left")
        .select("print", "bucket", "cells", F.coalesce("root", "print").alias("root")), "open")
    several = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    return links.union(aligned(_open_pairs(rest.join(several, "bucket"), texts, similarity), "other-links", _aligned_in_cells)).distinct()


def components(work: Workspace, links: DataFrame, name: str = "classes") -> DataFrame:
    """``v, root``: the least vertex that each vertex of ``links`` (``a, b``) is
    connected with, by alternating large-star and small-star steps (Kiveris et al. 2014)."""
    edges, before, n = work.table(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("root")).distinct(), f"{name}-edges-0"), None, 0
    while True:
        both = edges.union(edges.select(F.col("root").alias("v"), F.col("v").alias("root"))).toDF("v", "u")
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("root")).distinct()
        n += 1
        large = work.table(large, f"{name}-large-{n}")
        least = large.groupBy("v").agg(F.min("root").alias("m"))
        joined = large.join(least, "v")
        step = joined.where("root != m").select(F.col("root").alias("v"), F.col("m").alias("root")).union(least.toDF("v", "root")).distinct()
        edges = work.table(step, f"{name}-edges-{n}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents whose texts are equal or nearly so.

    Texts are sequences of blank-separated words. Two are similar if at most
    ``1 - similarity`` of the longer one's words must be edited. Texts linked
    directly or through others form a class. Returns for every row ``doc_id``,
    ``class_id`` (the least id in its class), ``n_links`` (how many different
    texts its own was compared with and found similar to; texts that others
    already join to one class are not all compared), ``first`` (true for the one row of
    each class that stands for it), ``has_words`` and the keys ``k, t``. Null texts
    and texts without words are like nothing, each a class of its own; of rows
    equal in id and text the result says ``first`` for all.
    """
    base = keyed(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        rows = work.table(_sketched(base), "sketches")
        texts = work.table(rows.where("print is not null").select("print", "n", "sketches", *_MARKS).dropDuplicates(["print"]), "texts")
        links = work.table(similar_texts(work, base, texts, similarity), "links")
        roots = components(work, links)
        degrees = links.union(links.select("b", "a")).groupBy("a").count()
        groups = work.table(
            texts.select("print").join(roots.withColumnRenamed("v", "print"), "print", "left")
            .join(degrees.toDF("print", "n_links"), "print", "left")
            .select("print", F.coalesce("root", "print").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "groups")
        named = work.table(rows.select("doc_id", "k", "t", "print").join(groups, "print", "left"), "named")
        heads = work.table(named.where("root is not null").groupBy("root").agg(F.min(F.struct("k", "t", "doc_id")).alias("head")), "heads")
        return staged(
            named.join(heads, "root", "left").select(
                "doc_id", "k", "t",
                F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                (F.col("root").isNull() | ((F.col("k") == F.col("head.k")) & (F.col("t") == F.col("head.t")))).alias("first"),
                F.isnotnull("root").alias("has_words")),
            "duplicate-classes")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one document of every class that ``near_duplicate_classes`` finds,
    the one with the least id, and all documents without words. All columns
    are returned as they are."""
    classes = near_duplicate_classes(docs, similarity)
    kept = without(docs, staged(classes.where(~F.col("first")).select("k", "t").distinct(), "duplicates"))
    repeated = staged(classes.where("first and has_words").groupBy("k", "t").count().where("count > 1").select("k", "t"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    return without(kept, repeated).union(only(kept, repeated).dropDuplicates(["doc_id", "text"]))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each document at an edit similarity of 0.8."""
    return near_duplicate_classes(read_documents(spark, root), 0.8).select("doc_id", "class_id", "n_links", "first")
