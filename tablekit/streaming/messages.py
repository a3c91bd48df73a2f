"""Word counts over message-topic streams.

Messages have the Kafka record shape (key, value as bytes, topic,
partition, offset, timestamp). :func:`subscribe` reads them from a broker
with Spark's Kafka source (which must be on the classpath); any stream of
the same shape works with the rest of this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import words
from tablekit.session import fresh_path
from tablekit.streaming import sinks as S


def subscribe(spark: SparkSession, servers: str, topics: Sequence[str] | None = None, pattern: str | None = None, starting: str = "earliest") -> DataFrame:
    """Stream records of the named topics, or of topics matching ``pattern``."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("startingOffsets", starting)
    if topics:
        reader = reader.option("subscribe", ",".join(topics))
    elif pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        raise ValueError("give topics or a pattern")
    return reader.load()


def select_topics(messages: DataFrame, topics: Sequence[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Records of the named topics, or of topics whose whole name matches ``pattern``."""
    if topics:
        return messages.where(F.col("topic").isin(list(topics)))
    if pattern:
        return messages.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return messages


def decode_values(messages: DataFrame) -> DataFrame:
    """Message values decoded from UTF-8 bytes to text; keys are ignored."""
    return messages.select(F.col("value").cast("string").alias("value"))


def message_word_counts(messages: DataFrame, name: str = "topic_word_counts") -> DataFrame:
    """Running word totals (space-separated, case kept) over the decoded
    message values, in complete mode; returns the totals after all input."""
    spark = messages.sparkSession
    totals = decode_values(messages).select(F.explode(words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    sink = fresh_path(spark, name)
    query = (
        totals.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(S.batch_folder_writer(sink))
        .option("checkpointLocation", fresh_path(spark, f"{name}-checkpoint"))
        .trigger(processingTime="0 seconds")
        .start()
    )
    S.run_to_end(query)
    return S.latest_batch(spark, sink)
