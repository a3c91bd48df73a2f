"""Host-level quality rules.

Each document is measured and checked against simple rules. One failed rule
says little about a host with few documents, so failure rates are shrunk
towards the rate of all hosts, with a beta prior fitted to the spread of the
hosts' rates. A host whose shrunk rate is too high loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import Workspace, doc_number, read_documents, small, staged, text_mark, without

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

#: A host is rejected if more than this share of its documents fails, after shrinking.
MOST_FAILING = 0.5


def measures(docs: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` and what the rules need to know of each text:
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``
    and ``n_dup_lines`` (lines with a word, and those equal to an earlier one),
    ``n_repeat_words`` (words in runs of eight that occur twice in the text).
    A null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select(
        *keep,
        F.filter(F.split(text, BLANKS), lambda w: w != "").alias("_words"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    kept = [c for c in first.columns if not c.startswith("_")]
    counted = first.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_prints"),
    )
    kept += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    runs = counted.select(*kept, F.when(F.size("_prints") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_prints") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_prints", i, WINDOW)))).alias("_runs"))
    # Most texts repeat no run; only the others are sorted to find which.
    some = runs.select(*kept, F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.array_sort(F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))).alias("_sorted"))
    again = F.filter("_sorted", lambda x, i: F.coalesce(x["run"] == F.get("_sorted", i - 1)["run"], F.lit(False))
                     | F.coalesce(x["run"] == F.get("_sorted", i + 1)["run"], F.lit(False)))
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
        lambda s: s["n"])
    return some.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or mostly made of repeated runs of words."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def any_rule_failed() -> Column:
    """A base rule, too many symbols, or too many repeated lines."""
    return base_failed() | (10 * F.col("n_symbols") > F.col("word_chars")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``host, n, failed, rate, host_ok``: the failure rate of each host
    (null is a host too), shrunk by a beta prior fitted by moments."""
    hosts = staged(measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(any_rule_failed().cast("long")).alias("failed")), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"), F.sum(1 / F.col("n")).alias("inverse")).first()
    mean = total.failed / total.n if total.n else 0.0
    spread = hosts.agg(F.avg((F.col("failed") / F.col("n") - mean) ** 2).alias("v")).first().v or 0.0
    chance = mean * (1 - mean)
    # What the rates vary beyond chance tells how far hosts really differ.
    beyond = spread - chance * (total.inverse or 0.0) / max(1, total.hosts)
    strength = min(1e6, max(1.0, chance / beyond - 1)) if beyond > 0 else 1e6
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("rate", rate).withColumn("host_ok", rate <= MOST_FAILING)


def judged(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to staged measures with a ``host``."""
    bad = small(staged(host_verdicts(measured).where(~F.col("host_ok")).select(F.col("host").alias("bad_host"), F.lit(True).alias("bad")), "bad-hosts"))
    failed = base_failed()
    return (
        measured.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left")
        .withColumn("base_failed", failed).withColumn("kept", ~failed & F.isnull("bad")).drop("bad_host", "bad")
    )


def quality_filter(docs: DataFrame) -> DataFrame:
    """Drop the documents that fail a base rule or come from a rejected host.

    The host of a document is its ``source``; documents without one share a
    host. Rows equal in id and text are kept or dropped together. Null and
    empty texts fail. All columns are returned as they are.
    """
    with Workspace(docs.sparkSession, "quality") as work:
        measured = work.table(measures(docs, doc_number().alias("k"), text_mark().alias("t"), F.col("source").alias("host")), "measures")
        rejected = staged(judged(measured).where(~F.col("kept")).select("k", "t").distinct(), "rejected")
    return without(docs, rejected)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures of each document, whether it fails a base rule, and whether it is kept."""
    measured = staged(measures(read_documents(spark, root), F.col("doc_id"), F.col("source").alias("host")), "measures")
    return judged(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
