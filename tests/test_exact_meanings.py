"""Meanings that a plausible but different result would break."""

import os

from pyspark.sql import functions as F
from tablekit.operators.stats import chi_square_independence
from tablekit.plans import specimen_models, specimens, trial, web


def test_clusters_cover_labelled_specimens_only(spark, sf001):
    n = specimens.labelled(spark, sf001).count()
    assert specimen_models.specimen_kmeans(spark, sf001).count() == n
    assert specimen_models.specimen_bisecting_kmeans(spark, sf001).count() == n


def test_predicted_median_lies_between_quantiles(spark, sf001):
    assert web.visit_survival(spark, sf001).where("prediction <= q30 or prediction >= q60").isEmpty()


def test_normal_columns_share_no_draws(spark, sf001):
    t = trial.random_normal_table(spark, sf001, rows_per_partition=300)
    assert t.rdd.getNumPartitions() > 2
    assert t.select("x1").intersect(t.select("x2")).isEmpty() and t.select("x2").intersect(t.select("x3")).isEmpty()


def test_chi_square_counts_are_doubles(spark):
    df = spark.range(8).select((F.col("id") % 2).alias("a"), F.floor(F.col("id") / 4).alias("b"))
    assert chi_square_independence(df, "a", "b").first().statistic == 0.0
