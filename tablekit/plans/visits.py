"""Jobs that look at visits and their pages: ways through the site, query
parameters, returning interests, daily rhythm, and models of visit duration."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import DCT, PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.graph import shortest_paths
from tablekit.plans.web import distinct_views, visit_summaries
from tablekit.session import read_table

HOME = "http://www.lumen.example/"


def _from(column: str, day: str) -> Column:
    """Whether a time is at or after midnight UTC of ``day``."""
    return F.unix_micros(column) >= F.unix_micros(F.to_timestamp(F.lit(f"{day} 00:00:00+00:00")))


# ------------------------------------------------------------------ ways through the site


def page_steps(views: DataFrame) -> DataFrame:
    """Edges ``src, dst, weight`` between different pages seen one after the other
    in a visit; the weight is the mean time between them in seconds."""
    order = Window.partitionBy("session_id").orderBy("ts", "view_id")
    steps = views.select(F.col("url").alias("src"), F.lead("url").over(order).alias("dst"), (F.unix_micros(F.lead("ts").over(order)) - F.unix_micros("ts")).alias("us"))
    return steps.where("src != dst").groupBy("src", "dst").agg((F.avg("us") / 1_000_000).alias("weight"))


def page_reach_time(spark: SparkSession, root: str) -> DataFrame:
    """Least time a visitor needs from the home page to each page, by the steps seen in visits."""
    views = distinct_views(spark, root, ["view_id", "session_id", "ts", "url"])
    reached = shortest_paths(page_steps(views), HOME).withColumnRenamed("id", "url")
    pages = views.select("url").where("url is not null").union(spark.range(1).select(F.lit(HOME))).distinct()
    seconds = F.when(F.col("url") == HOME, 0.0).otherwise(F.coalesce("distance", F.lit(math.inf)))
    return pages.join(reached, "url", "left").select("url", seconds.alias("seconds"))


# ------------------------------------------------------------------ query parameters

#: A table function for SQL: the parameters of a URL, as they are written.
URL_PARAMETERS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION url_parameters(url STRING) RETURNS TABLE (name STRING, value STRING)
RETURN SELECT substring_index(part, '=', 1), CASE WHEN instr(part, '=') > 0 THEN substring(part, instr(part, '=') + 1) ELSE '' END
FROM explode(split(CASE WHEN instr(substring_index(url, '#', 1), '?') > 0
                        THEN substring(substring_index(url, '#', 1), instr(substring_index(url, '#', 1), '?') + 1) END, '&')) AS p(part)
WHERE substring_index(part, '=', 1) != ''
"""


def url_parameter_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many views have each query parameter, how often it occurs, and with how many values."""
    spark.sql(URL_PARAMETERS_FUNCTION)
    return spark.sql(
        """SELECT name, count(DISTINCT view_id) AS views, count(*) AS occurrences, count(DISTINCT value) AS values
           FROM {views} v, LATERAL url_parameters(v.url) GROUP BY name""",
        views=distinct_views(spark, root, ["view_id", "url"]).where(F.col("url").contains("?")))


URL_PARAMETER_USAGE_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) view_id, split_part(url, '#', 1) AS u FROM page_views),
p AS (SELECT view_id, unnest(string_split(substr(u, instr(u, '?') + 1), '&')) AS p FROM v WHERE instr(u, '?') > 0),
f AS (SELECT view_id, split_part(p, '=', 1) AS name, CASE WHEN instr(p, '=') > 0 THEN substr(p, instr(p, '=') + 1) ELSE '' END AS value FROM p)
SELECT name, count(DISTINCT view_id) AS views, count(*) AS occurrences, count(DISTINCT value) AS values FROM f WHERE name <> '' GROUP BY name
"""


# ------------------------------------------------------------------ returning interests


def set_metrics(pairs: DataFrame, row: str, label: str) -> DataFrame:
    """How well predicted sets of labels match the true ones.

    ``pairs`` has one row for each ``row`` and ``label`` that is ``predicted``,
    ``true`` (booleans) or both; every row has labels of both kinds. Returns
    ``metric, label, value``: means over the rows, values from summed sizes,
    and values for each true label by itself. No set is ever gathered in one place.
    """
    p, t = F.count_if("predicted"), F.count_if("true")
    both = F.count_if(F.col("predicted") & F.col("true"))

    def share(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b).otherwise(0.0)

    rows = pairs.groupBy(row).agg(p.alias("p"), t.alias("t"), both.alias("b"))
    labels = pairs.groupBy(label).agg(p.alias("p"), t.alias("t"), both.alias("b")).where("t > 0")
    p, t, b = F.col("p"), F.col("t"), F.col("b")
    ratios = {"precision": share(b, p), "recall": share(b, t), "f1": share(2 * b, p + t)}
    means = {**ratios, "accuracy": share(b, p + t - b), "subset_accuracy": ((b == p) & (b == t)).cast("double"), "wrong": p + t - 2 * b}
    sums = {f"micro_{n}": share(*[F.sum(x) for x in parts]) for n, parts in {"precision": (b, p), "recall": (b, t), "f1": (2 * b, p + t)}.items()}
    whole = rows.agg(*(F.avg(v).alias(n) for n, v in means.items()), *(v.alias(n) for n, v in sums.items())).where("precision is not null")
    whole = whole.crossJoin(F.broadcast(labels.agg(F.count("*").alias("labels")))).withColumn("hamming_loss", F.col("wrong") / F.col("labels")).drop("wrong", "labels")

    def long(df: DataFrame, name: Column, metrics: list[str]) -> DataFrame:
        return df.select(name.alias(label), F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics)))).select("metric", label, "value")

    return long(whole, F.lit(None).cast("string"), whole.columns).union(long(labels.select(label, *(v.alias(n) for n, v in ratios.items())), F.col(label), list(ratios)))


def repeat_interest_metrics(spark: SparkSession, root: str, split: str = "2025-03-15") -> DataFrame:
    """How well the pages a user viewed before ``split`` foretell those viewed since."""
    views = read_table(spark, root, "page_views", ["user_id", "ts", "url"]).where("user_id is not null and ts is not null and url is not null")
    since = _from("ts", split)
    pages = views.groupBy("user_id", "url").agg(F.bool_or(~since).alias("predicted"), F.bool_or(since).alias("true"))
    users = pages.groupBy("user_id").agg(F.bool_or("predicted").alias("p"), F.bool_or("true").alias("t")).where("p and t").select("user_id")
    return set_metrics(pages.join(users, "user_id"), "user_id", "url")


REPEAT_INTEREST_METRICS_SQL = """
WITH v AS (SELECT user_id AS u, url, bool_or(ts < TIMESTAMP '2025-03-15') AS p, bool_or(ts >= TIMESTAMP '2025-03-15') AS t
           FROM page_views WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
k AS (SELECT * FROM v WHERE u IN (SELECT u FROM v GROUP BY u HAVING bool_or(p) AND bool_or(t))),
r AS (SELECT u, count(*) FILTER (p) AS p, count(*) FILTER (t) AS t, count(*) FILTER (p AND t) AS b FROM k GROUP BY u),
l AS (SELECT url, count(*) FILTER (p) AS p, count(*) FILTER (t) AS t, count(*) FILTER (p AND t) AS b FROM k GROUP BY url HAVING bool_or(t)),
m AS (SELECT avg(b / p) AS precision, avg(b / t) AS recall, avg(2 * b / (p + t)) AS f1, avg(b / (p + t - b)) AS accuracy,
             avg(CASE WHEN b = p AND b = t THEN 1.0 ELSE 0.0 END) AS subset_accuracy,
             avg(p + t - 2 * b) / (SELECT count(*) FROM l) AS hamming_loss,
             sum(b) / sum(p) AS micro_precision, sum(b) / sum(t) AS micro_recall, 2 * sum(b) / sum(p + t) AS micro_f1 FROM r)
SELECT metric, CAST(NULL AS VARCHAR) AS url, value FROM (UNPIVOT m ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL SELECT 'precision', url, CASE WHEN p = 0 THEN 0 ELSE b / p END FROM l
UNION ALL SELECT 'recall', url, b / t FROM l
UNION ALL SELECT 'f1', url, 2 * b / (p + t) FROM l
"""


# ------------------------------------------------------------------ daily rhythm


def zip_daily_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Each postal code's views by hour of the day (UTC), as shares of its busiest
    hour, and the cosine spectrum of that profile."""
    views = distinct_views(spark, root, ["view_id", "zip", "ts"]).where("zip is not null and ts is not null")
    hour = F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24))
    counts = views.groupBy("zip").agg(F.count("*").alias("views"), F.array(*(F.count_if(hour == h) for h in range(24))).alias("counts"))
    profiles = counts.select("zip", "views", F.transform("counts", lambda c: c / F.array_max("counts")).alias("profile"))
    spectra = DCT(inputCol="features", outputCol="dct").transform(profiles.withColumn("features", array_to_vector("profile")))
    return spectra.select("zip", "views", "profile", F.transform(vector_to_array("dct"), lambda x: F.round(x, 6)).alias("spectrum"))


ZIP_DAILY_RHYTHM_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) zip, hour(ts) AS h FROM page_views WHERE zip IS NOT NULL),
c AS (SELECT zip, h, count(*) AS n FROM v GROUP BY 1, 2),
g AS (SELECT z.zip, r.range AS h, coalesce(n, 0) AS n FROM (SELECT DISTINCT zip FROM c) z CROSS JOIN range(24) r LEFT JOIN c ON c.zip = z.zip AND c.h = r.range),
p AS (SELECT zip, CAST(sum(n) AS BIGINT) AS views, list(n ORDER BY h) AS n FROM g GROUP BY zip),
q AS (SELECT zip, views, list_transform(n, lambda x: x / list_max(n)) AS profile FROM p)
SELECT zip, views, profile, list_transform(range(24), lambda k: round(
  CASE WHEN k = 0 THEN sqrt(1 / 24) ELSE sqrt(1 / 12) END * list_sum(list_transform(range(24), lambda h: profile[h + 1] * cos(pi() * k * (2 * h + 1) / 48))), 6)) AS spectrum
FROM q
"""


# ------------------------------------------------------------------ visit duration


def _duration_rows(visits: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(visits.withColumn("label", F.col("duration_ms") / 1000))


def tune_duration_model(visits: DataFrame, seed: int = 42) -> tuple[DataFrame, LinearRegressionModel]:
    """Judge twelve settings of a linear model by one split of the visits, the same
    for all. Returns their errors, and the model with the best setting refitted on all visits."""
    rows = _duration_rows(visits, ["views", "pages", "errors"]).select("features", "label").persist()
    base = LinearRegression()
    grid = (
        ParamGridBuilder().addGrid(base.regParam, [0.1, 0.01]).addGrid(base.fitIntercept, [True, False])
        .addGrid(base.elasticNetParam, [0.0, 0.5, 1.0]).build()
    )
    split = TrainValidationSplit(
        estimator=base, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"), trainRatio=0.8, parallelism=4, seed=seed)
    errors = split.fit(rows).validationMetrics
    best = min(range(len(grid)), key=lambda i: errors[i])
    # The settings are laid over those of the base model, which keeps its own.
    model = base.fit(rows, grid[best])
    rows.unpersist()
    table = [(s[base.regParam], s[base.fitIntercept], s[base.elasticNetParam], float(e), i == best) for i, (s, e) in enumerate(zip(grid, errors))]
    return visits.sparkSession.createDataFrame(table, "reg double, intercept boolean, elastic_net double, rmse double, best boolean"), model


def visit_duration_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Errors of twelve settings of a linear model of visit duration."""
    return tune_duration_model(visit_summaries(spark, root).where("views >= 2"))[0]


def component_regressions(train: DataFrame, components: int = 2) -> dict[int, PipelineModel]:
    """Least-squares fits on all standardised features, and on their first principal ``components``."""
    scale = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    width = len(train.select("features").first().features)
    fit = {"regParam": 0.0, "solver": "normal"}
    return {
        width: Pipeline(stages=[scale, LinearRegression(featuresCol="scaled", **fit)]).fit(train),
        components: Pipeline(stages=[scale, PCA(k=components, inputCol="scaled", outputCol="turned"), LinearRegression(featuresCol="turned", **fit)]).fit(train),
    }


def visit_component_regression(spark: SparkSession, root: str, test_from: str = "2025-03-22") -> DataFrame:
    """Error of predicting visit duration from four features, and from two principal components of them."""
    sent = distinct_views(spark, root, ["view_id", "session_id", "bytes"]).groupBy("session_id").agg(F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    rows = _duration_rows(visit_summaries(spark, root).join(sent, "session_id"), ["views", "pages", "errors", "bytes"])
    rows = rows.select("features", "label", _from("first_ts", test_from).alias("later")).persist()
    test = rows.where("later")
    wrong = (F.col("prediction") - F.col("label")) ** 2
    found = [
        model.transform(test).agg(F.avg(wrong).alias("mse")).select(F.lit(n).alias("features"), "mse")
        for n, model in component_regressions(rows.where("not later")).items()
    ]
    return found[0].union(found[1])
