"""Model evaluation over scored tables: threshold curves, areas under ROC and
precision-recall, best threshold, multiclass and regression metrics.

The input is any table with a score (or prediction) and a label, so these
work for a model's output and for a rule written in SQL alike. Threshold
curves aggregate to one row per distinct score and then take range-bucketed
running sums, so no step moves all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.cumulative import running_sums


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def threshold_counts(scored: DataFrame, score: str = "score", label: str = "label") -> tuple[DataFrame, int, int]:
    """Per distinct score (descending): rows at it and cumulative true and
    false positives when it is the threshold (score >= threshold is positive).
    Also returns the positive and negative totals."""
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    totals = per.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    cum = running_sums(per, "threshold", ["pos", "neg"], descending=True)
    cum = cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
    return cum, int(totals.p or 0), int(totals.n or 0)


def binary_curves(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per threshold: tp, fp, precision, recall, false positive rate, F1, F0.5."""
    cum, p, n = threshold_counts(scored, score, label)
    tp, fp = F.col("tp"), F.col("fp")
    precision = _safe_div(tp.cast("double"), (tp + fp).cast("double"))
    recall = _safe_div(tp.cast("double"), F.lit(float(p)))

    def f_beta(beta: float) -> Column:
        b2 = beta * beta
        den = b2 * F.col("precision") + F.col("recall")
        return F.when(den != 0, (1 + b2) * F.col("precision") * F.col("recall") / den).otherwise(F.lit(0.0))

    out = cum.select(
        "threshold",
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        precision.alias("precision"),
        recall.alias("recall"),
        (fp / F.lit(float(n)) if n > 0 else F.lit(None).cast("double")).alias("fpr"),
    )
    return out.withColumn("f1", f_beta(1.0)).withColumn("f05", f_beta(0.5))


def binary_areas(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid areas under ROC (from (0,0) through every threshold to (1,1))
    and precision-recall (from (0, first precision)).

    Each threshold contributes the trapezoid between its point and the
    previous one; both points follow from the cumulative counts before and at
    the threshold, so the sum is one aggregation.
    """
    cum, p, n = threshold_counts(scored, score, label)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    roc = (F.col("neg") / F.lit(float(n))) * (tp0 + tp) / F.lit(2.0 * p)
    prec = tp / (tp + fp)
    first = tp0 + fp0 == 0
    prec0 = F.when(first, prec).otherwise(tp0 / (tp0 + fp0))
    pr = (F.col("pos") / F.lit(float(p))) * (prec + prec0) / 2.0
    # The closing ROC segment to (1, 1) has zero width: the last threshold
    # already counts every row positive.
    return cum.agg(F.sum(roc).alias("roc_auc"), F.sum(pr).alias("pr_auc"))


def best_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """The threshold with the largest F1, ties to the larger threshold."""
    curves = binary_curves(scored, score, label)
    return curves.agg(F.max_by("threshold", F.struct("f1", "threshold")).alias("t")).first().t


def multiclass_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(metric, label, value)`` rows: a 'count' per (true, predicted) pair
    written 'true>predicted' (zero cells included); per true label precision,
    recall, F1 and false positive rate; and with a null label accuracy and
    the label-share-weighted precision, recall and F1. Zero denominators give 0.

    Classes are the labels and predictions seen. Only the class list (a
    handful of values) and the row total reach the driver; the zero cells
    come from exploding that list.
    """
    cells = scored.groupBy(F.col(label).cast("string").alias("t"), F.col(prediction).cast("string").alias("p")).agg(
        F.count(F.lit(1)).alias("c")
    ).persist()
    seen = cells.agg(F.array_sort(F.array_union(F.collect_set("t"), F.collect_set("p"))).alias("k"), F.sum("c").alias("n")).first()
    classes, total = list(seen.k), float(seen.n)
    pairs = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.lit(q).alias("p")) for t in classes for q in classes]))
    grid = cells.sparkSession.range(1).select(pairs.alias("g")).select("g.t", "g.p")
    full = grid.join(cells, ["t", "p"], "left").fillna(0, ["c"])
    per_class = full.groupBy("t").agg(
        F.sum("c").alias("actual"), F.sum(F.when(F.col("t") == F.col("p"), F.col("c")).otherwise(0)).alias("tp")
    )
    predicted = full.groupBy(F.col("p").alias("t")).agg(F.sum("c").alias("predicted"))
    k = per_class.join(predicted, "t").select(
        "t",
        _safe_div(F.col("tp").cast("double"), F.col("predicted").cast("double")).alias("precision"),
        _safe_div(F.col("tp").cast("double"), F.col("actual").cast("double")).alias("recall"),
        _safe_div((F.col("predicted") - F.col("tp")).cast("double"), F.lit(total) - F.col("actual")).alias("fpr"),
        (F.col("actual") / F.lit(total)).alias("share"),
        (F.col("tp") / F.lit(total)).alias("acc_part"),
    ).withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    counts = full.select(
        F.lit("count").alias("metric"), F.concat_ws(">", "t", "p").alias("label"), F.col("c").cast("double").alias("value")
    )
    per = k.select(
        "t",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ["precision", "recall", "f1", "fpr"]])
        ).alias("m"),
    ).select("m.metric", F.col("t").alias("label"), "m.value")
    overall = k.agg(
        F.sum("acc_part").alias("accuracy"),
        F.sum(F.col("share") * F.col("precision")).alias("weighted_precision"),
        F.sum(F.col("share") * F.col("recall")).alias("weighted_recall"),
        F.sum(F.col("share") * F.col("f1")).alias("weighted_f1"),
    ).selectExpr(
        "stack(4, 'accuracy', accuracy, 'weighted_precision', weighted_precision, "
        "'weighted_recall', weighted_recall, 'weighted_f1', weighted_f1) AS (metric, value)"
    ).select("metric", F.lit(None).cast("string").alias("label"), "value")
    return counts.unionByName(per).unionByName(overall)


def regression_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE, R squared and explained variance (mean of squared
    deviations of predictions from the label mean), in two aggregations."""
    mean_label = scored.agg(F.avg(label).alias("m")).first().m
    y, p = F.col(label), F.col(prediction)
    row = scored.agg(
        F.avg((p - y) ** 2).alias("mse"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.sum((p - y) ** 2).alias("sse"),
        F.sum((y - F.lit(mean_label)) ** 2).alias("sst"),
        F.avg((p - F.lit(mean_label)) ** 2).alias("explained_variance"),
    )
    return row.select(
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (1 - F.col("sse") / F.col("sst")).alias("r2"),
        "explained_variance",
    )
