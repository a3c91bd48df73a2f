"""Frequent itemsets, association rules and basket suggestions over shop
baskets, by parallel FP-growth (``pyspark.ml.fpm.FPGrowth``).

FP-growth shards the transactions by item prefix, so no basket list is ever
gathered in one place; only the frequent itemsets and rules come out.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.similarity import minhash_index, minhash_neighbors
from tablekit.session import fresh_path, read_table

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.8
SEED = 42


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Non-null baskets with each item once (items compared exactly)."""
    return (
        read_table(spark, root, "baskets", ["basket_id", "items"])
        .where(F.col("items").isNotNull())
        .select("basket_id", F.array_distinct("items").alias("items"))
    )


def fit_itemsets(spark: SparkSession, root: str, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> FPGrowthModel:
    return FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(transactions(spark, root))


def basket_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Itemsets in at least ceil(0.2 n) of the n non-null baskets, items sorted."""
    model = fit_itemsets(spark, root)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def basket_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules (S minus c) => c with confidence >= 0.8 from frequent itemsets."""
    model = fit_itemsets(spark, root)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent", F.col("confidence").cast("double").alias("confidence")
    )


def basket_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Per non-null basket: consequents of rules whose antecedent it holds and
    that it does not already contain, distinct and sorted.

    Rules are few at this support (each is a frequent itemset), so scoring
    ships them to every task with the model rather than joining baskets.
    """
    model = fit_itemsets(spark, root)
    scored = model.transform(transactions(spark, root))
    return scored.select("basket_id", F.array_sort(F.array_distinct("prediction")).alias("suggestions"))


def basket_lookalikes(spark: SparkSession, root: str, k: int = 2, tables: int = 24) -> DataFrame:
    """The ``k`` baskets that share most with the one of the smallest id, found
    through an index of min-hashes."""
    filled = transactions(spark, root).where("size(items) > 0 and not exists(items, x -> x is null)")
    given = filled.orderBy("basket_id").first()
    if given is None:
        return spark.createDataFrame([], "basket_id long, distance double")
    others = filled.where(F.col("basket_id") != given.basket_id).dropDuplicates(["basket_id"])
    path = fresh_path(spark, "basket-index")
    minhash_index(others, "basket_id", "items", tables, SEED).sortWithinPartitions("bucket").write.parquet(path)
    return minhash_neighbors(others, spark.read.parquet(path), "basket_id", "items", given["items"], k, tables, SEED)
