"""Documents whose sets of word shingles overlap, by a grouped prefix join.

Put the shingles of every set in one global order, rare ones first. Two sets
whose Jaccard similarity reaches the limit then share a shingle among the
first few of each, their prefixes. Documents of equal size and prefix form one
group, so copies are joined once. Groups that share a prefix shingle are
paired if their sizes and the places of that shingle allow enough overlap.
Only then are the groups' members compared, by their whole sets.

A family of many slightly different copies would give a pair for any two of
them. Its members are first compared with a few pivots of each list of groups;
after that, only members that are still in different components are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm import fingerprints as fp
from tablekit.llm.common import NO_ID, Workspace, bit_table, in_table, keyed, read_documents, staged
from tablekit.llm.near_duplicates import MARKS, components, word_marks

SHINGLE_WORDS = 5
PERCENT = 80
#: The table of shingle frequencies has 2 ** FREQUENCY_BITS bytes for any input.
#: Shingles that share an entry are ordered by their common count; that may
#: cost more comparisons, but never a result.
FREQUENCY_BITS = 25
_PART_BITS = 16
#: Longer lists of groups are dealt to several tasks, about this many groups each.
LIST_GROUPS = 2000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Sets:
    """The shingle sets of one piece of texts, end to end: ``of[i]`` is the text
    that ``values[i]`` belongs to, ``sizes`` the number of shingles of each text.
    A text of fewer than ``SHINGLE_WORDS`` words, but not none, has one shingle."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        words = fp.Words(_LOWER[data], bounds)
        first, count = words.firsts, np.diff(words.firsts)
        runs = fp.Runs(words.prints)
        long, short = np.flatnonzero(count >= SHINGLE_WORDS), np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
        sizes = count[long] - SHINGLE_WORDS + 1
        values = np.concatenate([runs.every(SHINGLE_WORDS)[fp.spread(first[:-1][long], sizes)], runs.of(first[:-1][short], first[1:][short])])
        of = np.concatenate([np.repeat(long, sizes), short])
        order = np.lexsort((values, of))
        values, of = values[order], of[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
        self.values, self.of = values[new], of[new]
        self.sizes = np.bincount(self.of, minlength=len(count))
        self.ends = np.cumsum(self.sizes)
        self.prints = fp.Runs(self.values).of(self.ends - self.sizes, self.ends)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(fp.signed(values)))


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents hold a shingle, for each value of its leading
    ``FREQUENCY_BITS`` bits, as ``1 + 8 * log2(count)`` in one byte."""
    part_size = 1 << _PART_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(slots: list[np.ndarray]) -> pa.RecordBatch:
            slot, n = np.unique(np.concatenate(slots), return_counts=True)
            parts, start = np.unique(slot >> _PART_BITS, return_index=True)
            stop = np.append(start[1:], len(slot))
            places, counts = (slot & (part_size - 1)).astype(np.uint16), np.minimum(n, 65535).astype(np.uint16)
            return pa.RecordBatch.from_arrays(
                [pa.array(parts.astype(np.int32)), pa.array([places[a:b].tobytes() for a, b in zip(start, stop)], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in zip(start, stop)], pa.binary())], ["part", "places", "counts"])

        kept, size = [], 0
        for batch in batches:
            for _, data, bounds in fp.pieces(batch, "text"):
                kept.append((_Sets(data, bounds).values >> np.uint64(64 - FREQUENCY_BITS)).astype(np.uint32))
                size += len(kept[-1])
                if size > 1 << 22:
                    yield packed(kept)
                    kept, size = [], 0
        if size:
            yield packed(kept)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, counts in zip(*(batch.column(i) for i in range(3))):
                total = totals.setdefault(part.as_py(), np.zeros(part_size, np.uint32))
                total[np.frombuffer(places.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint16)
        if totals:
            levels = [np.minimum(255, np.where(t > 0, 1 + 8 * np.log2(np.maximum(t, 1)), 0)).astype(np.uint8).tobytes() for t in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    parts = docs.select("text").mapInArrow(count, "part int, places binary, counts binary").repartition(1 << max(0, FREQUENCY_BITS - _PART_BITS - 3), "part").mapInArrow(add, "part int, levels binary")
    table = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    for row in parts.toLocalIterator():  # FREQUENCY_BITS bound the size
        table[row.part * part_size : (row.part + 1) * part_size] = np.frombuffer(row.levels, np.uint8)
    return table


def _prefixes(docs: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """``doc_id, k, t``, the size ``n`` of the document's set, a ``print`` of it
    (null: empty), its ``prefix``, and ``g``, which names the group of its size and prefix."""
    table = docs.sparkSession.sparkContext.broadcast(frequencies)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in fp.pieces(batch, "text"):
                sets = _Sets(data, bounds)
                level = table.value[(sets.values >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                values = sets.values[np.lexsort((sets.values, level, sets.of))]
                length = np.where(sets.sizes > 0, sets.sizes - (percent * sets.sizes + 99) // 100 + 1, 0)
                values = values[fp.spread(sets.ends - sets.sizes, length)]
                ends = np.cumsum(length)
                group = fp.scramble(fp.Runs(values).of(ends - length, ends) + sets.sizes.astype(np.uint64))
                empty = sets.sizes == 0
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("k"), rows.column("t"), pa.array(sets.sizes, pa.int64()),
                     pa.array(fp.signed(sets.prints), mask=empty), pa.array(fp.signed(group), mask=empty),
                     _lists(values, length)],
                    ["doc_id", "k", "t", "n", "print", "g", "prefix"])

    return docs.mapInArrow(emit, "doc_id long, k long, t long, n long, print long, g long, prefix array<long>")


def _chosen_sets(batch: pa.RecordBatch, table: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``prints``, shingles end to end and sizes of the sets that are in the bit ``table``."""
    for _, data, bounds in fp.pieces(batch, "text"):
        sets = _Sets(data, bounds)
        take = np.flatnonzero(in_table(table, sets.prints) & (sets.sizes > 0))
        if len(take):
            sizes = sets.sizes[take]
            yield pa.array(fp.signed(sets.prints[take])), sets.values[fp.spread((sets.ends - sets.sizes)[take], sizes)], sizes


def _set_marks(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``print`` and marks ``m0, m1, ...`` of the sets that ``wanted`` (``print``) names, and of few others."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted, "print"))
    names = [f"m{i}" for i in range(MARKS)]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prints, values, sizes in _chosen_sets(batch, table.value):
                marks = word_marks(values.view(np.int64) & ((1 << 62) - 1), sizes)
                yield pa.RecordBatch.from_arrays([prints, *(pa.array(marks[:, i]) for i in range(MARKS))], ["print", *names])

    found = docs.select("text").mapInArrow(emit, "print long, " + ", ".join(f"{m} long" for m in names))
    return found.groupBy("print").agg(*(F.first(m).alias(m) for m in names))


def _whole_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``print`` and the sorted ``shingles`` of the sets that ``pairs`` (``a, b``) name, and of few others."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("print"))
    table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted, "print"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prints, values, sizes in _chosen_sets(batch, table.value):
                ends = (np.concatenate([[0], np.cumsum(sizes)]) * 8).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [prints, pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])],
                    ["print", "shingles"])

    return docs.select("text").mapInArrow(emit, "print long, shingles binary").groupBy("print").agg(F.first("shingles").alias("shingles"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, linked``: whether the whole sets of each pair are similar enough."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("xa"), batch.column("xb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return (
        pairs.select("a", "b").join(sets.select(F.col("print").alias("a"), F.col("shingles").alias("xa")), "a")
        .join(sets.select(F.col("print").alias("b"), F.col("shingles").alias("xb")), "b")
        .select("a", "b", "xa", "xb").mapInArrow(emit, "a long, b long, linked boolean")
    )


def _enough(room: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these ``sizes`` in all can be similar if they share ``room`` shingles at most."""
    return (100 + percent) * room >= percent * sizes


def _group_lists(work: Workspace, groups: DataFrame, percent: int) -> DataFrame:
    """Groups by shared prefix shingle: ``token, size, g, n, at``, ``at`` being the
    shingle's place in the group's order. A group of several texts is also a list of its own.
    ``pair`` says that the list holds two texts only."""
    list_of = Window.partitionBy("token")  # for both steps below, places are shuffled and sorted once
    room = F.col("n") - F.col("at")
    places = groups.select("g", "n", "texts", F.posexplode("prefix").alias("at", "token")).withColumns(
        {"all": F.count("*").over(list_of), "least": F.min("n").over(list_of), "most": F.max(room).over(list_of)})
    fitting = places.where((F.col("all") > 1) & _enough(F.least(room, F.col("most")), F.col("n") + F.col("least"), percent))
    shared = fitting.withColumns({"size": F.count("*").over(list_of), "pair": F.sum("texts").over(list_of) == 2}).where("size > 1")
    alone = groups.where("texts > 1").select(F.col("g").alias("token"), F.lit(1).cast("long").alias("size"), (F.col("texts") == 2).alias("pair"), "g", "n", F.lit(0).alias("at"))
    return work.table(shared.select("token", "size", "pair", "g", "n", "at").union(alone), "lists")


def _alike(a: str, b: str, percent: int) -> tuple[Column, Column]:
    """In how many marks the texts ``a`` and ``b`` of a join differ, and whether their sets can be similar then."""
    differ = sum((F.bit_count(F.col(f"{a}.m{i}").bitwiseXOR(F.col(f"{b}.m{i}"))) for i in range(MARKS)), F.lit(0))
    # Shingles in one set only are at most this share of both sizes; each changes one mark at most.
    return differ, differ <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n")) / (100 + percent)


def _pivot_pairs(lists: DataFrame, texts: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Every text of a list's groups with the first text of each of four groups: the
    one with the fewest rarer shingles, which is likely in the middle, and three at random.
    Many share a shingle by chance only; marks rule those pairs out before whole sets are read."""
    by_chance = [F.min_by("g", F.xxhash64("g", F.lit(i))) for i in range(3)]
    pivots = lists.groupBy("token").agg(F.array_distinct(F.array(F.min_by("g", F.struct("at", "g")), *by_chance)).alias("pivots"))
    pairs = lists.join(pivots, "token").select("g", F.explode("pivots").alias("pivot")).distinct()
    heads = texts.groupBy("g").agg(F.min("print").alias("head"))
    pairs = (
        pairs.join(heads.withColumnRenamed("g", "pivot"), "pivot").join(texts.select("g", "print"), "g").where("print != head")
        .select(F.least("print", "head").alias("pa"), F.greatest("print", "head").alias("pb")).distinct()
    )
    members = texts.select("print", "n").join(marks, "print")
    return (
        pairs.join(members.alias("a"), F.col("pa") == F.col("a.print")).join(members.alias("b"), F.col("pb") == F.col("b.print"))
        .where(_alike("a", "b", percent)[1]).select(F.col("pa").alias("a"), F.col("pb").alias("b"))
    )


def _open_pairs(lists: DataFrame, texts: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of texts in different components ``ra, rb`` that may be similar.
    Groups are paired and filtered first, then expanded to their texts."""
    spans = texts.groupBy("g").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    placed = lists.join(spans, "g")
    several = (
        placed.groupBy("token").agg(F.min("low").alias("first"), F.max("high").alias("last"), F.max_by("low", F.xxhash64("g")).alias("main"))
        .where("first != last").select("token", "main")
    )
    parts = F.ceil(F.col("size") / LIST_GROUPS).cast("int")
    placed = placed.join(several, "token").withColumn("parts", parts)
    # Two groups of the list's main component need no comparison, so one of each pair is from outside.
    left = placed.where("low != main or high != main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("l")
    right = placed.withColumn("part", F.pmod(F.xxhash64("g"), F.col("parts")).cast("int")).alias("r")
    sizes = F.col("l.n") + F.col("r.n")
    # The list of the first shingle that both prefixes hold allows all overlap there is, so this drops no similar pair.
    room = F.least(F.col("l.n") - F.col("l.at"), F.col("r.n") - F.col("r.at"))
    fits = (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n")) & _enough(room, sizes, percent)
    one = (F.col("l.low") == F.col("l.high")) & (F.col("r.low") == F.col("r.high")) & (F.col("l.low") == F.col("r.low"))
    pairs = (
        left.join(right, (F.col("l.token") == F.col("r.token")) & (F.col("l.part") == F.col("r.part")) & fits & ~one)
        .select(F.least("l.g", "r.g").alias("ga"), F.greatest("l.g", "r.g").alias("gb")).distinct()
    )
    members = texts.join(marks, "print")
    a, b = members.alias("a"), members.alias("b")
    differ, alike = _alike("a", "b", percent)
    return (
        pairs.join(a, F.col("ga") == F.col("a.g")).join(b, F.col("gb") == F.col("b.g"))
        .where((F.col("a.root") != F.col("b.root")) & alike)
        .select(F.col("a.print").alias("a"), F.col("b.print").alias("b"), F.col("a.root").alias("ra"), F.col("b.root").alias("rb"), differ.alias("differ"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.when(F.col("a") < F.col("b"), F.col("ra")).otherwise(F.col("rb")).alias("ra"),
                F.when(F.col("a") < F.col("b"), F.col("rb")).otherwise(F.col("ra")).alias("rb"), "differ").distinct()
    )


def _similar_sets(work: Workspace, docs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """``v, root``: the component of every set that is similar to another one."""
    texts = work.table(rows.where("print is not null").groupBy("print").agg(F.first("g").alias("g"), F.first("n").alias("n")), "texts")
    groups = work.table(
        rows.where("print is not null").groupBy("g").agg(*(F.first(c).alias(c) for c in ("n", "prefix")))
        .join(texts.groupBy("g").agg(F.count("*").alias("texts")), "g"), "groups")
    lists = _group_lists(work, groups, percent)
    texts = work.table(texts.join(lists.select("g").distinct(), "g", "left_semi"), "open-texts")
    marks = work.table(_set_marks(docs, texts), "marks")
    pivots = work.table(_pivot_pairs(lists, texts, marks, percent), "pivots")
    tested = work.table(_linked(pivots, work.table(_whole_sets(docs, pivots), "pivot-sets"), percent), "pivot-links")
    lists = work.table(lists.where("not pair"), "longer-lists")  # the two texts of a pair have met
    links, share, n = tested.where("linked").select("a", "b"), 1024, 0
    while True:
        n += 1
        roots = components(work, links, f"components-{n}")
        known = texts.join(roots.withColumnRenamed("v", "print"), "print", "left").select("print", "g", "n", F.coalesce("root", "print").alias("root"))
        left = _open_pairs(lists, work.table(known, f"known-{n}"), marks, percent).join(tested, ["a", "b"], "left_anti")
        left = work.table(left, f"open-{n}")
        if left.isEmpty():
            return roots
        if n == 1:  # later rounds leave some of these pairs, never others
            sets = work.table(_whole_sets(docs, left), "sets")
        # One link joins two components. So the likeliest pair of a text and another component goes first,
        # with one in 1,024 of the others, then one in 32 of those still open, then all that are left.
        likeliest = left.groupBy("a", "rb").agg(F.min_by("b", F.struct("differ", "b")).alias("b")).select("a", "b")
        chosen = likeliest.union(left.where(F.pmod(F.xxhash64("a", "b"), F.lit(share)) == 0).select("a", "b")).distinct()
        now = work.table(_linked(chosen, sets, percent), f"links-{n}")
        tested, links, share = tested.union(now), links.union(now.where("linked").select("a", "b")), max(1, share // 32)


def similar_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Join documents whose shingle sets are similar, and name the components.

    A document's set holds its distinct runs of five blank-separated words, A-Z
    in lower case; fewer words are one run. Two documents are linked if at least
    ``percent`` of the shingles in either set are in both. Returns for every row
    ``doc_id``, ``n_shingles`` and ``component_id``, the least id among all that
    links reach. Null texts and texts without words are linked with nothing.
    Rows that share an id count as documents of their own; an absent id counts
    as the greatest. Other columns are not read.
    """
    base = keyed(docs)
    with Workspace(docs.sparkSession, "ngram-join") as work:
        rows = work.table(_prefixes(base, shingle_frequencies(base), percent), "prefixes")
        roots = _similar_sets(work, base, rows, percent)
        named = work.table(
            rows.select("doc_id", "k", "n", "print").join(roots.withColumnRenamed("v", "print"), "print", "left")
            .select("doc_id", "k", "n", F.coalesce("root", "print").alias("root")), "named")
        least = named.where("root is not null").groupBy("root").agg(F.min("k").alias("least"))
        return staged(
            named.join(least, "root", "left").select(
                "doc_id", F.col("n").alias("n_shingles"), F.nullif(F.coalesce("least", "k"), F.lit(NO_ID)).alias("component_id")),
            "similar-components")


def similar_components_report(spark: SparkSession, root: str) -> DataFrame:
    """The component of each document under a shingle similarity of 0.8."""
    return similar_components(read_documents(spark, root))
