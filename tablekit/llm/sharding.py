"""Sharding by extendible hashing.

A directory maps prefixes of the documents' hash bits to shards. All start in
the shard of the empty prefix; a shard over its byte limit splits on the next
bit, and only such shards do. The directory is worked out from sums over hash
cells, eight bits at a time, so documents are never moved to find it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import doc_number, read_documents, small, staged, text_mark

BITS = 8
SHARD_BYTES = 64 << 20


def _cell(level: int) -> Column:
    """The eight hash bits of a level: first those of the content, then, to
    part rows that are equal, those of the row number."""
    hashed, place = ("content_hash", level) if level < 64 // BITS else ("row_hash", level - 64 // BITS)
    return F.shiftrightunsigned(hashed, 64 - BITS * (place + 1)).bitwiseAND((1 << BITS) - 1)


def _located(rows: DataFrame, directory: DataFrame, level: int) -> DataFrame:
    """Rows with the ``shard`` that a level's directory names for them, or else the ``prefix`` that goes on."""
    return (
        rows.join(small(directory), F.isnull("shard") & (F.col("prefix") == F.col("parent")) & (_cell(level) == F.col("parent_cell")), "left")
        .withColumn("shard", F.coalesce("shard", "leaf")).withColumn("prefix", F.coalesce("child", "prefix"))
        .drop("parent", "parent_cell", "leaf", "child")
    )


def _unplaced(rows: DataFrame) -> DataFrame:
    return rows.withColumn("prefix", F.lit("")).withColumn("shard", F.lit(None).cast("string"))


def directories(rows: DataFrame, limit: int, levels: int = 2 * 64 // BITS) -> list[DataFrame] | None:
    """The directory of each level for a staged table that has ``n_bytes``,
    ``content_hash`` and ``row_hash``; None if ``levels`` are not enough."""
    open_rows, found = _unplaced(rows.select("n_bytes", "content_hash", "row_hash")), []
    prefixes = rows.sparkSession.createDataFrame([("",)], "prefix string")
    for level in range(levels):
        # Cells without rows are listed as well, so that every hash has a shard.
        every = prefixes.select("prefix", F.explode(F.sequence(F.lit(0).cast("long"), F.lit((1 << BITS) - 1).cast("long"))).alias("cell"), F.lit(0), F.lit(0))
        cells = (
            open_rows.where("shard is null").select("prefix", _cell(level).alias("cell"), "n_bytes", F.lit(1).alias("n")).union(every)
            .groupBy("prefix", "cell").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n"))
        )
        bits = F.lpad(F.bin("cell"), BITS, "0")
        together = Window.partitionBy("prefix", "bits")  # at most 2 ** BITS cells
        fits = (F.sum("n_bytes").over(together) <= limit) | (F.sum("n").over(together) <= 1)
        directory = staged(
            cells.select("prefix", "cell", "n_bytes", "n", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BITS)), lambda d: F.substring(bits, F.lit(1), d))).alias("bits"))
            .withColumn("fits", fits).groupBy("prefix", "cell")
            .agg(F.min_by("bits", F.when(F.col("fits"), F.length("bits"))).alias("bits"))
            .select(F.col("prefix").alias("parent"), F.col("cell").alias("parent_cell"), F.concat("prefix", "bits").alias("leaf"),
                    F.concat("prefix", F.lpad(F.bin("cell"), BITS, "0")).alias("child")), f"directory-{level}")
        found.append(directory)
        if directory.where("leaf is null").isEmpty():
            return found
        prefixes = directory.where("leaf is null").select(F.col("child").alias("prefix"))
        open_rows = _located(open_rows, directory, level)
    return None


def assign_shards(rows: DataFrame, found: list[DataFrame]) -> DataFrame:
    """Replace ``content_hash`` and ``row_hash`` by ``shard``, a string of hash
    bits. The bytes of a shard add up to the limit at most, unless it holds a
    single row."""
    rows = _unplaced(rows)
    for level, directory in enumerate(found):
        rows = _located(rows, directory, level)
    return rows.drop("prefix", "content_hash", "row_hash")


def _hashed(docs: DataFrame, row_hash: Column, *columns: Column) -> DataFrame:
    return docs.select(
        *columns, F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(doc_number(), text_mark()).alias("content_hash"), row_hash.alias("row_hash"))


def _sharded(docs: DataFrame, limit: int, *columns: Column) -> DataFrame:
    """The columns with ``n_bytes`` and ``shard``. Hashes of the content place
    documents without writing them down. Only if equal documents alone are too
    large for a shard do rows get numbers, which must be written to stay."""
    rows = _hashed(docs, F.lit(0).cast("long"), *columns)
    found = directories(staged(rows.select("n_bytes", "content_hash", "row_hash"), "hashed"), limit, 64 // BITS)
    if found is None:
        rows = staged(_hashed(docs, F.xxhash64(F.monotonically_increasing_id()), *columns), "numbered")
        found = directories(rows, limit)
    return assign_shards(rows, found)


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """All documents with their ``shard``, each shard's rows together.

    A shard's texts have ``limit`` bytes at most, unless it is a single longer
    text. Null texts have no bytes. Equal documents are in one shard as long as
    that fits. A column named ``shard`` in the input is replaced.
    """
    columns = [c for c in docs.columns if c != "shard"]
    return _sharded(docs, limit, F.struct(*columns).alias("row")).repartition("shard").select("row.*", "shard")


def sharding_report(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, for shards of 64 MiB."""
    return _sharded(read_documents(spark, root), SHARD_BYTES, F.col("doc_id")).select("doc_id", "n_bytes", "shard")
