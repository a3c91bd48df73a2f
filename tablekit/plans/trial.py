"""Statistics over the A/B trial observations (``trial_samples``): a
normality test, a kernel density estimate and a seeded random table of the
same size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import stats as ST
from tablekit.session import read_table

KDE_POINTS = [0.0, 5.0, 10.0, 15.0, 20.0]


def trial_values(spark: SparkSession, root: str) -> DataFrame:
    """One value per sample (copies share a sample_id), null and NaN dropped."""
    df = read_table(spark, root, "trial_samples", ["sample_id", "in_treatment", "value"]).dropDuplicates(["sample_id"])
    return df.where(F.col("value").isNotNull() & ~F.isnan("value"))


TRIAL_VALUES_SQL = "SELECT * FROM (SELECT DISTINCT ON (sample_id) * FROM trial_samples) WHERE value IS NOT NULL AND NOT isnan(value)"


def trial_value_ks(spark: SparkSession, root: str, mean: float = 10.0, sd: float = 3.0) -> DataFrame:
    """Kolmogorov-Smirnov test of all trial values against N(10, 3)."""
    return ST.ks_normal(trial_values(spark, root), "value", mean, sd)


def trial_value_density(spark: SparkSession, root: str, bandwidth: float = 3.0) -> DataFrame:
    """Gaussian kernel density of trial values at 0, 5, 10, 15 and 20."""
    return ST.gaussian_kde(trial_values(spark, root), "value", KDE_POINTS, bandwidth)


TRIAL_VALUE_DENSITY_SQL = f"""
WITH v AS ({TRIAL_VALUES_SQL}), p AS (SELECT unnest([0.0, 5.0, 10.0, 15.0, 20.0]) AS point)
SELECT CAST(point AS DOUBLE) AS point, avg(exp(-0.5 * power((point - value) / 3.0, 2)) / (3.0 * sqrt(2 * pi()))) AS density
FROM p, v GROUP BY point
"""


#: Spark adds the partition number to a seed, so seeds of independent columns lie further apart than that.
SEED_STEP = 1 << 32


def random_normal_table(spark: SparkSession, root: str, seed: int = 7, rows_per_partition: int = 1_000_000) -> DataFrame:
    """Standard-normal draws x1, x2, x3 for indices 0..n-1, n the trial row count.

    The partition count is derived from n, so the same seed and input always
    give the same rows, whatever the session's default parallelism.
    """
    n = read_table(spark, root, "trial_samples", ["sample_id"]).count()
    parts = max(1, -(-n // rows_per_partition))
    base = spark.range(0, n, 1, parts).withColumnRenamed("id", "idx")
    return base.select("idx", *[F.randn(seed + i * SEED_STEP).alias(f"x{i + 1}") for i in range(3)])
