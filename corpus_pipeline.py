"""From raw documents to training shards.

Each stage reads what the one before it has written: quality rules drop bad
documents, of near duplicates one stays, documents with benchmark passages
go, sources are mixed to their weights, and the mix is cut into shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablekit.llm import decontamination, mixing, near_duplicates, quality, sharding
from tablekit.llm.common import Workspace, read_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.quality_filter(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharding.shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``. What a stage
    has written is deleted once the next one is done."""
    docs, before = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        work = Workspace(spark, name.replace(" ", "-"))
        docs = work.table(stage(spark, docs, sf_dir), "documents")
        if before:
            before.delete()
        before = work
    return docs
