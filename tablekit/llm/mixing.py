"""Mixing sources to target weights.

Every document has a hash-random key. Sorted by it within each source, the
documents before the point where the running sum of sizes reaches the
source's budget form a random sample of exactly that size. The running sum is
distributed: sums over equal ranges of the key first, then single documents
only in the one range of each source that holds the cut. A budget beyond the
source's size takes whole epochs before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import doc_number, read_documents, small, staged, text_mark

#: Documents in one range of the key, on average.
RANGE_ROWS = 2_000

WORD = r"[^\x20\x09-\x0D]+"


def random_key(seed: int) -> Column:
    """A key in [0, 2**63) that depends on the document alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_number(), text_mark()), 1)


def word_count() -> Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source, n, source_size, target``: divide ``share`` of all words among
    the sources by weight. ``weights`` go to the sources in code point order,
    null last, and repeat. A target stops at ``most`` times its source's size;
    what is over goes to the others by weight, until none is above."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = staged(
        sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
        .withColumn("weight", weight).withColumn("most", most * F.col("source_size")), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        taken, left = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0.0)) / left if left else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.select("source", "n", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """How many words of each document a mix takes.

    Returns for every row ``doc_id, source, size`` (words), ``source_size``,
    ``target`` and ``taken``. Within a source each document is taken as often
    as there are whole epochs in the target, and those first in random order
    once more; the last of them only in part, so that a source's words add up
    to its target. Rows equal in id and text share alike. A null text has size
    0. The same documents always give the same mix.
    """
    sizes = staged(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"), random_key(seed).alias("key")), "sizes")
    return planned(sizes, weights, share, most)


def planned(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """The plan for a staged table with ``source, size, key``."""
    cuts = small(staged(cut_points(sizes, source_targets(sizes, weights, share, most)), "cuts").withColumnRenamed("source", "of"))
    once_more = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.least("size", "part")).otherwise(0)
    return (
        sizes.join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("taken", (F.col("epochs") * F.col("size") + once_more).cast("long"))
        .drop("key", "of", "epochs", "cut", "part")
    )


def cut_points(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, epochs``, the key ``cut`` at which the
    last epoch ends, and how many words to take ``part`` from the document there."""
    goals = staged(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("n") / RANGE_ROWS)).withColumnRenamed("source", "of"), "goals")
    # Equal ranges of the key hold about equally many documents.
    ranged = sizes.join(small(goals.select("of", "ranges")), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "key", "size", F.floor(F.shiftright("key", 31) * F.col("ranges") / F.lit(float(1 << 32))).alias("range"))
    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("of", "range").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    same = F.col("of").eqNullSafe(F.col("goal_of"))
    last = staged(
        sums.join(small(goals.select(F.col("of").alias("goal_of"), "rest")), same)
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("goal_of", F.col("range").alias("goal_range"), (F.col("rest") - F.col("before")).alias("rest")), "cut-ranges")
    running = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        ranged.join(small(last), same & (F.col("range") == F.col("goal_range")))
        .groupBy("of", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(F.col("of").alias("goal_of"), F.col("key").alias("cut"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("part"))
    )
    return goals.join(cut, same, "left").select(
        F.col("of").alias("source"), "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut"), F.coalesce("part", F.lit(0)).alias("part"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """The mixed corpus itself: documents as often as ``mixing_plan`` takes
    them. The one document of a source that is taken in part comes as its
    first words, joined by one space. All columns are returned as they are,
    but for ``text`` there."""
    sizes = staged(docs.select(F.col("source").cast("string").alias("source"), word_count().alias("size"), random_key(seed).alias("key")), "sizes")
    cuts = small(staged(cut_points(sizes, source_targets(sizes, weights, share, most)), "cuts")
                 .select(F.struct("source", "epochs", "cut", "part").alias("mix_cut")))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"].cast("string").alias("of"), random_key(seed).alias("key"))
    at_cut = (F.col("key") == F.col("mix_cut.cut")) & (F.col("mix_cut.part") > 0)
    copies = F.col("mix_cut.epochs") + ((F.col("key") < F.col("mix_cut.cut")) | at_cut).cast("long")
    taken = (
        row.join(cuts, F.col("of").eqNullSafe(F.col("mix_cut.source"))).where(copies > 0)
        .select("row", "mix_cut", at_cut.alias("at_cut"), F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("copy"))
    )
    words = F.filter(F.split("row.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.when(F.col("at_cut") & (F.col("copy") > F.col("mix_cut.epochs")), F.array_join(F.slice(words, 1, F.col("mix_cut.part").cast("int")), " ")).otherwise(F.col("row.text"))
    return taken.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents with source weights 5, 2, 1 takes of each, at 150 % of their words."""
    return mixing_plan(read_documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")
