"""Statistics, features, sampling and file round trips over plant
measurements (``specimens``).

Two cleanings recur. *Measured* specimens have all four measurements
present and not NaN. *Labelled* specimens are also measured and have a
species, trimmed and lower-cased. Both keep one row per ``specimen_id``
(rows sharing an id are delivery copies).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators import evaluation as E
from tablekit.operators import sampling as SA
from tablekit.operators import stats as ST
from tablekit.operators.learners import UnitConverter
from tablekit.session import fresh_path, read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPECIES_RATES = {"arvensis": 0.1, "lutescens": 0.6, "palustris": 0.3}
SEED = 42


def raw_specimens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "specimens")


def species_label(c: Column | str = "species") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(col, F.lit(" \t\n\r\f\x0b")))


def measured(spark: SparkSession, root: str) -> DataFrame:
    """Specimens with all four measurements known, one row per id."""
    df = raw_specimens(spark, root)
    ok = F.lit(True)
    for c in MEASURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(ok).dropDuplicates(["specimen_id"])


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Measured specimens with a species, normalised to trimmed lower case."""
    return measured(spark, root).where(F.col("species").isNotNull()).withColumn("species", species_label())


_CLEAN_SQL = """
SELECT * FROM (SELECT DISTINCT ON (specimen_id) * FROM specimens
               WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length)
                 AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)
                 AND petal_length IS NOT NULL AND NOT isnan(petal_length)
                 AND petal_width IS NOT NULL AND NOT isnan(petal_width))
"""

_LABELLED_SQL = f"""
SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width,
       lower(trim(species, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS species
FROM ({_CLEAN_SQL}) WHERE species IS NOT NULL
"""


def _vector(cols: list[str] = MEASURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


# ------------------------------------------------------------------ statistics


def specimen_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each measurement over all
    rows, nulls and NaN skipped."""
    return ST.describe(raw_specimens(spark, root), MEASURES)


SPECIMEN_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
               min(v) AS min, max(v) AS max
        FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM specimens)"""
    for c in MEASURES
)


def specimen_vector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot summary of the measured specimens' four-slot vectors."""
    return ST.vector_summary(measured(spark, root), MEASURES)


SPECIMEN_VECTOR_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT CAST({i} AS INTEGER) AS slot, count({c}) AS count, avg({c}) AS mean, var_samp({c}) AS variance,
               count(*) FILTER (WHERE {c} <> 0) AS nonzeros, min({c}) AS min, max({c}) AS max,
               sum(abs({c})) AS l1, sqrt(sum({c} * {c})) AS l2
        FROM ({_CLEAN_SQL})"""
    for i, c in enumerate(MEASURES)
)


def measurement_pearson(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation matrix of the four measurements (16 rows)."""
    return ST.pearson_matrix(measured(spark, root), MEASURES)


MEASUREMENT_PEARSON_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, " + ("CAST(1.0 AS DOUBLE) AS r" if a == b else f"corr({a}, {b}) AS r FROM ({_CLEAN_SQL})")
    for a in MEASURES
    for b in MEASURES
)


def measurement_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation matrix, ties at their average rank."""
    return ST.spearman_matrix(measured(spark, root), "specimen_id", MEASURES)


_RANKED_SQL = f"""
SELECT {", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in MEASURES)}
FROM ({_CLEAN_SQL})
"""

MEASUREMENT_SPEARMAN_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, " + ("CAST(1.0 AS DOUBLE) AS rho" if a == b else f"corr({a}, {b}) AS rho FROM ({_RANKED_SQL})")
    for a in MEASURES
    for b in MEASURES
)


def species_chi_square_features(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square independence of species against each measurement, each
    distinct value a category."""
    df = labelled(spark, root).persist()
    tests = [ST.chi_square_independence(df, c, "species").select(F.lit(c).alias("feature"), "*") for c in MEASURES]
    out = tests[0]
    for t in tests[1:]:
        out = out.unionByName(t)
    return out


def species_feature_select(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """The ``keep`` measurements most dependent on species: p-value ascending,
    then statistic descending, then column order."""
    tests = species_chi_square_features(spark, root)
    order = F.array_position(F.array(*[F.lit(c) for c in MEASURES]), F.col("feature"))
    ranked = tests.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), order.asc()).limit(keep)
    # At most ``keep`` rows: a single-partition window is fine here.
    w = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), order.asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("pos"), "feature")


# ------------------------------------------------------------------ features


def _per_slot_stats(df: DataFrame, fn) -> list[float]:
    row = df.agg(*[fn(c).alias(c) for c in MEASURES]).first()
    return [row[c] for c in MEASURES]


def specimen_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement divided by its sample standard deviation (0 where it is 0)."""
    df = measured(spark, root)
    sd = _per_slot_stats(df, F.stddev_samp)
    scaled = [
        (F.col(c) / F.lit(s)) if s not in (None, 0.0) and not math.isnan(s) else F.lit(0.0) for c, s in zip(MEASURES, sd)
    ]
    return df.select("specimen_id", F.array(*scaled).alias("scaled"))


SPECIMEN_STANDARD_SCALE_SQL = f"""
WITH c AS ({_CLEAN_SQL}), s AS (SELECT {", ".join(f"stddev_samp({m}) AS s_{m}" for m in MEASURES)} FROM c)
SELECT specimen_id, [{", ".join(f"CASE WHEN s_{m} = 0 THEN 0.0 ELSE {m} / s_{m} END" for m in MEASURES)}] AS scaled FROM c, s
"""


def specimen_min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement rescaled to [0, 1]; a constant slot becomes 0.5."""
    df = measured(spark, root)
    lo, hi = _per_slot_stats(df, F.min), _per_slot_stats(df, F.max)
    scaled = [
        (F.col(c) - F.lit(a)) / F.lit(b - a) if b != a else F.lit(0.5) for c, a, b in zip(MEASURES, lo, hi)
    ]
    return df.select("specimen_id", F.array(*scaled).alias("scaled"))


SPECIMEN_MIN_MAX_SCALE_SQL = f"""
WITH c AS ({_CLEAN_SQL}), s AS (SELECT {", ".join(f"min({m}) AS lo_{m}, max({m}) AS hi_{m}" for m in MEASURES)} FROM c)
SELECT specimen_id, [{", ".join(f"CASE WHEN hi_{m} = lo_{m} THEN 0.5 ELSE ({m} - lo_{m}) / (hi_{m} - lo_{m}) END" for m in MEASURES)}] AS scaled
FROM c, s
"""


def specimen_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement vector divided by its L1 norm; all-zero stays zero."""
    df = measured(spark, root)
    norm = sum((F.abs(F.col(c)) for c in MEASURES), F.lit(0.0))
    vals = [F.when(norm != 0, F.col(c) / norm).otherwise(F.lit(0.0)) for c in MEASURES]
    return df.select("specimen_id", F.array(*vals).alias("normalized"))


SPECIMEN_NORMALIZE_SQL = f"""
WITH c AS ({_CLEAN_SQL}), n AS (SELECT *, {" + ".join(f"abs({m})" for m in MEASURES)} AS l1 FROM c)
SELECT specimen_id, [{", ".join(f"CASE WHEN l1 = 0 THEN 0.0 ELSE {m} / l1 END" for m in MEASURES)}] AS normalized FROM n
"""


SEPAL_SPLITS = [float("-inf"), 5.0, 6.0, 7.0, float("inf")]


def bucketize(c: Column, splits: list[float]) -> Column:
    """Bucket index for ``[s_i, s_i+1)`` (the last bucket closed); null or NaN
    gives null. A built-in expression, equivalent to ``Bucketizer``."""
    out = F.lit(None).cast("int")
    for i in range(len(splits) - 1):
        out = F.when(c >= F.lit(splits[i]), F.lit(i)).otherwise(out)
    return F.when(c.isNotNull() & ~F.isnan(c) & (c <= F.lit(splits[-1])), out)


def sepal_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Sepal length bucketed at -inf, 5, 6, 7, +inf for every row."""
    df = raw_specimens(spark, root)
    return df.select("specimen_id", "sepal_length", bucketize(F.col("sepal_length"), SEPAL_SPLITS).alias("bucket"))


SEPAL_LENGTH_BUCKETS_SQL = """
SELECT specimen_id, sepal_length,
       CAST(CASE WHEN sepal_length IS NULL OR isnan(sepal_length) THEN NULL
            WHEN sepal_length < 5 THEN 0 WHEN sepal_length < 6 THEN 1
            WHEN sepal_length < 7 THEN 2 ELSE 3 END AS INTEGER) AS bucket
FROM specimens
"""


def specimen_impute(spark: SparkSession, root: str) -> DataFrame:
    """Null and NaN measurements replaced by the column mean of the others."""
    df = raw_specimens(spark, root)
    means = _per_slot_stats(df, lambda c: F.avg(ST.finite(c)))
    return df.select(
        "specimen_id",
        *[F.coalesce(ST.finite(c), F.lit(m).cast("double")).alias(c) for c, m in zip(MEASURES, means)],
    )


SPECIMEN_IMPUTE_SQL = f"""
WITH m AS (SELECT {", ".join(f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS m_{c}" for c in MEASURES)} FROM specimens)
SELECT specimen_id, {", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}" for c in MEASURES)}
FROM specimens, m
"""


def monomials(d: int, max_degree: int) -> list[tuple[int, ...]]:
    """Exponent tuples of all monomials in d variables with degree 1..max_degree."""
    out: list[tuple[int, ...]] = []

    def rec(prefix: tuple[int, ...], left: int) -> None:
        if len(prefix) == d:
            if sum(prefix) >= 1:
                out.append(prefix)
            return
        for e in range(left + 1):
            rec(prefix + (e,), left - e)

    rec((), max_degree)
    return out


def specimen_polynomial(spark: SparkSession, root: str, degree: int = 3) -> DataFrame:
    """Every monomial of degree 1..3 of the four measurements, one row each."""
    df = measured(spark, root)
    terms = []
    for exps in monomials(len(MEASURES), degree):
        value = F.lit(1.0)
        for c, e in zip(MEASURES, exps):
            for _ in range(e):
                value = value * F.col(c)
        terms.append(F.struct(F.array(*[F.lit(e) for e in exps]).alias("exponents"), value.alias("value")))
    return df.select("specimen_id", F.explode(F.array(*terms)).alias("m")).select("specimen_id", "m.exponents", "m.value")


def specimen_polynomial_sql() -> str:
    parts = []
    for exps in monomials(len(MEASURES), 3):
        prod = " * ".join([c for c, e in zip(MEASURES, exps) for _ in range(e)])
        parts.append(f"SELECT specimen_id, [{', '.join(map(str, exps))}]::INTEGER[] AS exponents, {prod} AS value FROM c")
    return f"WITH c AS ({_CLEAN_SQL}) " + " UNION ALL ".join(parts)


SPECIMEN_POLYNOMIAL_SQL = specimen_polynomial_sql()


def species_index(spark: SparkSession, root: str) -> DataFrame:
    """Species labels indexed by frequency over all rows (ties alphabetical)."""
    counts = raw_specimens(spark, root).where(F.col("species").isNotNull()).groupBy(
        species_label().alias("label")
    ).agg(F.count(F.lit(1)).alias("n"))
    # One row per label: a handful of rows, ordered in one partition.
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.select("label", (F.row_number().over(w) - 1).cast("double").alias("index"), "n")


SPECIES_INDEX_SQL = """
WITH c AS (SELECT lower(trim(species, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS label, count(*) AS n
           FROM specimens WHERE species IS NOT NULL GROUP BY 1)
SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS "index", n FROM c
"""


def specimen_pca(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Top ``k`` principal components: explained variance share and loadings.

    ``pyspark.ml`` PCA builds the covariance matrix with a distributed
    aggregation; only the 4 x 4 matrix is decomposed on the driver.
    """
    df = measured(spark, root)
    vec = VectorAssembler(inputCols=MEASURES, outputCol="v").transform(df)
    model = PCA(k=k, inputCol="v", outputCol="pc").fit(vec)
    pc = model.pc.toArray()
    explained = model.explainedVariance.toArray()
    rows = [(i + 1, float(explained[i]), [float(x) for x in pc[:, i]]) for i in range(k)]
    return spark.createDataFrame(rows, "component int, explained double, loading array<double>")


# ------------------------------------------------------------------ sampling


def species_stratified_sample(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Bernoulli sample per species at 0.1 / 0.6 / 0.3; see
    :func:`tablekit.operators.sampling.sample_shares` for the share report."""
    df = raw_specimens(spark, root).where(F.col("species").isNotNull()).select(
        "specimen_id", species_label().alias("species")
    )
    return SA.stratified_sample(df, "species", SPECIES_RATES, seed)


def species_stratified_sample_exact(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Exactly ceil(rate x stratum size) rows per species."""
    df = raw_specimens(spark, root).where(F.col("species").isNotNull()).select(
        "specimen_id", species_label().alias("species")
    )
    return SA.stratified_sample_exact(df, "species", SPECIES_RATES, seed)


# ------------------------------------------------------------------ scored rules


def _petal_scored(spark: SparkSession, root: str) -> DataFrame:
    return labelled(spark, root).select(
        "specimen_id",
        (F.col("petal_length") / 7.0).alias("score"),
        (F.col("species") == "palustris").cast("int").alias("label"),
    )


def petal_binary_auc(spark: SparkSession, root: str) -> DataFrame:
    """Areas under ROC and precision-recall of petal_length / 7 for palustris."""
    return E.binary_areas(_petal_scored(spark, root))


def petal_binary_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per-threshold counts, precision, recall, FPR, F1 and F0.5."""
    return E.binary_curves(_petal_scored(spark, root))


_PETAL_SCORED_SQL = f"SELECT specimen_id, petal_length / 7.0 AS score, CAST(species = 'palustris' AS INTEGER) AS label FROM ({_LABELLED_SQL})"

_CURVE_SQL = f"""
WITH s AS ({_PETAL_SCORED_SQL}),
t AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY 1),
c AS (SELECT threshold, pos, neg,
             sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM t)
"""

PETAL_BINARY_CURVES_SQL = _CURVE_SQL + """,
m AS (SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall,
             CASE WHEN n = 0 THEN NULL ELSE fp / n END AS fpr FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
          CASE WHEN 0.25 * precision + recall = 0 THEN 0.0 ELSE 1.25 * precision * recall / (0.25 * precision + recall) END AS f05
FROM m
"""

PETAL_BINARY_AUC_SQL = _CURVE_SQL + """,
pts AS (SELECT threshold, tp / p AS tpr, fp / n AS fpr, tp / (tp + fp) AS prec, tp / p AS rec FROM c),
o AS (SELECT *, lag(fpr, 1, 0) OVER w AS fpr0, lag(tpr, 1, 0) OVER w AS tpr0, lag(rec, 1, 0) OVER w AS rec0,
             coalesce(lag(prec) OVER w, prec) AS prec0 FROM pts WINDOW w AS (ORDER BY threshold DESC))
SELECT sum((fpr - fpr0) * (tpr + tpr0) / 2) AS roc_auc, sum((rec - rec0) * (prec + prec0) / 2) AS pr_auc FROM o
"""


def petal_best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Label each scored specimen with the best-F1 threshold of petal_length / 7."""
    scored = _petal_scored(spark, root)
    t = E.best_threshold(scored)
    return scored.select(
        "specimen_id", F.lit(t).cast("double").alias("threshold"), (F.col("score") >= F.lit(t)).cast("int").alias("predicted")
    )


PETAL_BEST_THRESHOLD_SQL = f"""
WITH curves AS ({PETAL_BINARY_CURVES_SQL}),
best AS (SELECT threshold FROM curves ORDER BY f1 DESC, threshold DESC LIMIT 1)
SELECT s.specimen_id, best.threshold, CAST(s.score >= best.threshold AS INTEGER) AS predicted
FROM ({_PETAL_SCORED_SQL}) s, best
"""


def petal_rule(c: Column) -> Column:
    """A fixed species rule on petal length."""
    return F.when(c < 2.5, "arvensis").when(c < 4.9, "lutescens").otherwise("palustris")


def petal_rule_multiclass_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and per-class and weighted metrics of the petal rule."""
    scored = labelled(spark, root).select(F.col("species").alias("label"), petal_rule(F.col("petal_length")).alias("prediction"))
    return E.multiclass_report(scored)


def petal_width_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Regression metrics of petal width predicted as 0.4 x petal_length - 0.35."""
    scored = measured(spark, root).select(
        F.col("petal_width").alias("label"), (0.4 * F.col("petal_length") - 0.35).alias("prediction")
    )
    return E.regression_report(scored)


PETAL_WIDTH_REGRESSION_METRICS_SQL = f"""
WITH s AS (SELECT petal_width AS y, 0.4 * petal_length - 0.35 AS p FROM ({_CLEAN_SQL})),
m AS (SELECT avg(y) AS my FROM s)
SELECT avg((p - y) ^ 2) AS mse, sqrt(avg((p - y) ^ 2)) AS rmse, avg(abs(p - y)) AS mae,
       1 - sum((p - y) ^ 2) / sum((y - my) ^ 2) AS r2, avg((p - my) ^ 2) AS explained_variance
FROM s, m
"""


# ------------------------------------------------------------------ files


def specimen_schema_merge(spark: SparkSession, root: str) -> DataFrame:
    """Two partition folders with different columns read back as one table
    with a merged schema and the partition column."""
    path = fresh_path(spark, "specimen-parts")
    df = raw_specimens(spark, root)
    df.select("specimen_id", "sepal_length").write.parquet(f"{path}/part=1")
    df.select("specimen_id", "petal_length").write.parquet(f"{path}/part=2")
    back = spark.read.option("mergeSchema", True).parquet(path)
    return back.select("specimen_id", "sepal_length", "petal_length", F.col("part").cast("int").alias("part"))


SPECIMEN_SCHEMA_MERGE_SQL = """
SELECT specimen_id, sepal_length, CAST(NULL AS DOUBLE) AS petal_length, 1 AS part FROM specimens
UNION ALL SELECT specimen_id, NULL, petal_length, 2 FROM specimens
"""


def specimens_libsvm_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Labelled specimens written as LIBSVM (label = species index, features
    at indices 1-4) and read back with four features."""
    idx = species_index(spark, root).select(F.col("label").alias("species"), F.col("index").alias("label"))
    df = labelled(spark, root).join(idx, "species")
    vec = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(df).select("label", "features")
    path = fresh_path(spark, "specimens-libsvm")
    vec.write.format("libsvm").save(path)
    back = spark.read.format("libsvm").option("numFeatures", 4).load(path)
    return back.select("label", vector_to_array("features").alias("features"))


SPECIMENS_LIBSVM_ROUNDTRIP_SQL = f"""
WITH c AS ({_LABELLED_SQL}), i AS ({SPECIES_INDEX_SQL})
SELECT i."index" AS label, [sepal_length, sepal_width, petal_length, petal_width] AS features
FROM c JOIN i ON i.label = c.species
"""


# ------------------------------------------------------------------ tidy table


def tidy_specimens(specimens: DataFrame) -> DataFrame:
    """One row per specimen, measured in centimetres, with one spelling per species.
    ``reason`` says why a specimen can't be used; it is null for the others."""
    known = {c: F.when(~F.isnan(c), F.col(c)) for c in MEASURES}
    one = specimens.dropDuplicates(["specimen_id"]).withColumns({**known, "species": species_label()})
    in_cm = UnitConverter(inputCols=MEASURES, limit=20.0, factor=10.0).transform(one)
    reason = F.when(F.coalesce("species", F.lit("")) == "", "no species").when(F.coalesce(*MEASURES).isNull(), "no measurement")
    return in_cm.select("specimen_id", *MEASURES, "species", "converted", reason.alias("reason"))


def specimen_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the tidy table of specimens, unusable ones apart with the reason, and read it back."""
    path = fresh_path(spark, "specimens-tidy")
    tidy = tidy_specimens(raw_specimens(spark, root)).withColumn("usable", F.col("reason").isNull())
    tidy.write.partitionBy("usable").parquet(path)
    return spark.read.schema(tidy.schema).parquet(path).where("usable").drop("usable", "reason")


SPECIMEN_CLEAN_TABLE_SQL = """
WITH s AS (SELECT DISTINCT ON (specimen_id) specimen_id, CASE WHEN NOT isnan(sepal_length) THEN sepal_length END AS a, CASE WHEN NOT isnan(sepal_width) THEN sepal_width END AS b,
                  CASE WHEN NOT isnan(petal_length) THEN petal_length END AS c, CASE WHEN NOT isnan(petal_width) THEN petal_width END AS d,
                  lower(trim(species, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS species FROM specimens),
f AS (SELECT *, list_max([a, b, c, d]) > 20 AS converted FROM s WHERE species <> '' AND coalesce(a, b, c, d) IS NOT NULL)
SELECT specimen_id, CASE WHEN converted THEN a / 10 ELSE a END AS sepal_length, CASE WHEN converted THEN b / 10 ELSE b END AS sepal_width,
       CASE WHEN converted THEN c / 10 ELSE c END AS petal_length, CASE WHEN converted THEN d / 10 ELSE d END AS petal_width, species, converted FROM f
"""
