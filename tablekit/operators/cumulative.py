"""Global running sums without a single-partition window.

A window with no ``PARTITION BY`` moves every row to one task. Here the
ordering column is first cut into ranges at approximate quantiles (a handful
of boundary values reach the driver), running sums are taken inside each
range in parallel, and each range adds the total of the ranges before it,
taken from a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_bucket(df: DataFrame, order_col: str, buckets: int, descending: bool) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if buckets > 1 else []
    b = F.lit(0)
    for cut in cuts:
        b = b + F.when(F.col(order_col) > F.lit(cut), 1).otherwise(0)
    if descending:
        b = F.lit(len(cuts)) - b
    return df.withColumn("_bucket", b)


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    buckets: int = 64,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows up to and including this
    one in ``order_col`` order. ``order_col`` must be unique (aggregate to
    distinct values first) and non-null.
    """
    bucketed = _range_bucket(df, order_col, buckets, descending)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    # One row per range: a bounded table, safe to broadcast.
    out = bucketed.join(F.broadcast(offsets), "_bucket")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])
