"""What the corpus operators share: row keys, staged tables, sized joins."""

from __future__ import annotations

import gc
import time

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import fresh_path, ship_package

#: A table of at most this many narrow rows is sent to every executor when joined.
BROADCAST_ROWS = 200_000

#: Bits of the tables that tell tasks which values occur elsewhere. They have
#: this size for any input; a false hit only costs a row that a join drops.
SLOT_BITS = 24

#: Stands for an absent document id, and so orders such documents last.
NO_ID = (1 << 63) - 1


def doc_number() -> Column:
    """The document id as a key that is never null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def text_mark() -> Column:
    """Tells apart texts that carry the same document id. Few do, so 32 bits
    are enough and keep shuffles small; documents without an id get all 64."""
    return _mark(F.col("doc_id"), F.col("text"))


def _mark(doc_id: Column, text: Column) -> Column:
    text = text.cast("string")
    return F.when(doc_id.isNull(), F.xxhash64(F.isnull(text), text)).otherwise(F.hash(text).cast("long"))


def keyed(docs: DataFrame) -> DataFrame:
    """Only what text operators read: ``doc_id``, ``text``, and ``k`` and ``t``,
    which name a document in joins and are never null."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_number().alias("k"), text_mark().alias("t"), F.col("text").cast("string").alias("text"))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now. It does so once
    their plans have been collected as garbage, in Python and in the JVM. The
    last plan goes late: listeners hold it for a moment after its job."""
    for pause in (0.2, 0):
        gc.collect()
        time.sleep(pause)
        spark.sparkContext._jvm.System.gc()


def _write(df: DataFrame, path: str) -> DataFrame:
    spark, schema = df.sparkSession, df.schema
    df.write.parquet(path)
    del df
    free_shuffles(spark)
    return spark.read.schema(schema).parquet(path)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Whatever follows starts from the written table: it is computed once, and a
    lost executor costs a re-read. The files stay below the folder named by
    ``spark.checkpoint.dir``, like checkpoints.
    """
    return _write(df, fresh_path(df.sparkSession, label))


class Workspace:
    """Staged tables that only serve to make another one: on leaving the
    ``with`` block, the folder that this workspace created is deleted."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.path = spark, fresh_path(spark, label)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        return _write(df, f"{self.path}/{name}")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.delete()

    def delete(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table for broadcast if it has at most ``rows`` rows; a
    larger one is left to an ordinary distributed join."""
    return F.broadcast(df) if df.count() <= rows else df


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bit_table(df: DataFrame, column: str) -> np.ndarray:
    """A table of ``2 ** SLOT_BITS`` bits with one set for the leading bits of each value."""
    slot = F.shiftrightunsigned(column, 64 - SLOT_BITS) + 1
    parts = df.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(1 << (SLOT_BITS - 3), np.uint8)
    for row in parts.collect():  # SLOT_BITS bound the size
        table[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def in_table(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slots = (prints.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _matched(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    wanted = small(keys.toDF("wanted_k", "wanted_t"))
    k = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))
    t = _mark(docs["doc_id"], docs["text"])
    return docs.join(wanted, (k == wanted["wanted_k"]) & (t == wanted["wanted_t"]), how)


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` less those whose keys are in the staged table ``keys`` (``k, t``)."""
    return _matched(docs, keys, "left_anti")


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Those ``docs`` whose keys are in the staged table ``keys`` (``k, t``)."""
    return _matched(docs, keys, "left_semi")
