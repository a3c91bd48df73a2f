"""Idempotent sinks for micro-batch output and readers that turn them back
into final tables.

Each micro-batch writes to its own folder ``batch_id=N`` in overwrite mode,
so a batch replayed after a failure replaces its earlier output instead of
adding to it. Aggregates emitted in update mode are resolved by keeping, for
each key, the row of the latest batch (last write wins); complete-mode
output is resolved by taking the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch folders under ``path`` with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def last_write_wins(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch that emitted the key."""
    df = read_batches(spark, path)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest batch id (complete-mode output)."""
    df = read_batches(spark, path)
    top = df.agg(F.max("batch_id").alias("m")).first().m
    return df.where(F.col("batch_id") == top).drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Process everything the sources offer now, then stop the query;
    errors raised in batches propagate."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")
