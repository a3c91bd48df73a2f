"""Batch word counts over the socket feed (``feed_lines``) and the text
folder round trip. The streaming jobs over the same feed live in
:mod:`tablekit.streaming.feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import words_space_tab
from tablekit.session import fresh_path, read_table


def count_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each non-empty space- or tab-separated word, case kept.

    Hot words are combined map-side, so each reducer receives one partial
    count per input partition and word.
    """
    return lines.select(F.explode(words_space_tab(value)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over all feed lines (split on space and tab, case kept)."""
    return count_words(read_table(spark, root, "feed_lines", ["value"]))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(value, '[ \t]')) AS word FROM feed_lines)
WHERE word <> '' GROUP BY word
"""


def text_roundtrip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed's lines as a text folder, read it back and count words;
    raises when the re-read counts differ from the table's own counts."""
    lines = read_table(spark, root, "feed_lines", ["value"])
    path = fresh_path(spark, "feed-text")
    lines.write.text(path)
    reread = count_words(spark.read.text(path)).persist()
    original = count_words(lines)
    diff = reread.join(original.withColumnRenamed("n", "n0"), "word", "full_outer").where(
        ~F.col("n").eqNullSafe(F.col("n0"))
    )
    bad = diff.limit(5).collect()
    if bad:
        raise ValueError(f"text round trip changed word counts, e.g. {[r.asDict() for r in bad]}")
    return reread
