"""Sampling: per-stratum Bernoulli samples and exact-size stratified samples.

The exact sampler never sorts a whole stratum. Each row draws a seeded
uniform key; a histogram of keys per stratum (a few thousand counts per
stratum) locates the bucket that holds the k-th smallest key, every row in a
lower bucket is taken, and only the rows of that one boundary bucket are
ranked. A stratum holding a third of all rows is thus ranked over a
1/4096 slice of itself.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIST_BUCKETS = 4096


def stratified_sample(df: DataFrame, stratum: str, fractions: Mapping[str, float], seed: int) -> DataFrame:
    """Keep each row of stratum s independently with probability fractions[s];
    strata not listed are left out."""
    return df.where(F.col(stratum).isin(list(fractions))).sampleBy(stratum, dict(fractions), seed)


def sample_shares(sample: DataFrame, population: DataFrame, stratum: str) -> DataFrame:
    """Per stratum: population size, sample size and their ratio."""
    pop = population.groupBy(stratum).agg(F.count(F.lit(1)).alias("population"))
    got = sample.groupBy(stratum).agg(F.count(F.lit(1)).alias("sampled"))
    return pop.join(got, stratum, "left").fillna(0, ["sampled"]).withColumn(
        "share", F.col("sampled") / F.col("population")
    )


def stratified_sample_exact(df: DataFrame, stratum: str, fractions: Mapping[str, float], seed: int) -> DataFrame:
    """Exactly ceil(f * n_s) rows from each stratum s of n_s rows, chosen by a
    seeded uniform key (smallest keys win; ties broken by row identity)."""
    keyed = (
        df.where(F.col(stratum).isin(list(fractions)))
        .withColumn("_u", F.rand(seed))
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_b", F.least(F.floor(F.col("_u") * HIST_BUCKETS), F.lit(HIST_BUCKETS - 1)).cast("int"))
    )
    hist = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    sizes = hist.groupBy(stratum).agg(F.sum("_c").alias("_n"))
    frac = F.create_map(*[x for s, f in fractions.items() for x in (F.lit(s), F.lit(float(f)))])
    want = sizes.select(stratum, F.ceil(frac[F.col(stratum)] * F.col("_n") - 1e-9).cast("long").alias("_k"))
    # Running count of rows below each bucket, per stratum: a table of at most
    # strata x HIST_BUCKETS rows, partitioned by stratum.
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        hist.withColumn("_below", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        .join(want, stratum)
        .where((F.col("_below") < F.col("_k")) & (F.col("_below") + F.col("_c") >= F.col("_k")))
        .select(stratum, F.col("_b").alias("_edge"), (F.col("_k") - F.col("_below")).alias("_need"))
    )
    tagged = keyed.join(F.broadcast(cut), stratum)
    inside = tagged.where(F.col("_b") < F.col("_edge"))
    edge = tagged.where(F.col("_b") == F.col("_edge"))
    rank = F.row_number().over(Window.partitionBy(stratum, "_b").orderBy("_u", "_rid"))
    edge_taken = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    return inside.unionByName(edge_taken).drop("_u", "_rid", "_b", "_edge", "_need")


def expected_size(n: int, f: float) -> int:
    return math.ceil(f * n - 1e-9)
