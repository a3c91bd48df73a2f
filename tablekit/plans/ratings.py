"""Jobs over film ratings: raw ``user::movie::rating[::epoch_seconds]`` lines.

Parsing, profiling and per-movie statistics are exact aggregations. Models
are alternating-least-squares factorisations from ``pyspark.ml``, which
partitions users and movies into blocks and never broadcasts the ratings.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.learners import RatingBaseline
from tablekit.operators.relational import top_k_per_group
from tablekit.operators.sparse import multiply, transpose
from tablekit.session import cut_lineage, read_table
from tablekit.sources.logs import _DECIMAL, _INT, scan_ratings, valid_ratings

SPLIT_SEED = 42
#: Pairs of movies that one task ranks.
PAIRS_PER_TASK = 500_000


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_lines")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings ``(user_id, movie_id, rating double, rated_at)``."""
    return valid_ratings(_lines(spark, root))


_SQL_INT = _INT.replace("'", "''")
_SQL_DEC = _DECIMAL.replace("'", "''")
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

VALID_RATINGS_SQL = f"""
WITH p AS (SELECT list_transform(string_split(line, '::'), lambda x: trim(x, {_WS})) AS f FROM rating_lines),
t AS (
  SELECT f,
    CASE WHEN regexp_matches(f[1], '{_SQL_INT}') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
    CASE WHEN regexp_matches(f[2], '{_SQL_INT}') THEN TRY_CAST(f[2] AS INTEGER) END AS movie_id,
    CASE WHEN regexp_matches(f[3], '{_SQL_DEC}') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
    CASE WHEN len(f) = 4 AND regexp_matches(f[4], '{_SQL_INT}') THEN TRY_CAST(f[4] AS BIGINT) END AS secs
  FROM p WHERE len(f) IN (3, 4)
)
SELECT user_id, movie_id, CAST(rating AS FLOAT) AS rating, to_timestamp(secs) AS rated_at
FROM t
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
  AND (len(f) = 3 OR secs IS NOT NULL)
"""


def rating_lines_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings of valid lines, repeats kept; rejects via :func:`scan_ratings`."""
    return scan_ratings(_lines(spark, root)).rows


RATING_LINES_SCAN_SQL = VALID_RATINGS_SQL


def rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings, distinct users and distinct movies."""
    return ratings(spark, root).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    )


RATING_PROFILE_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies FROM v
"""


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean, lowest and highest rating.

    Popular movies are hot keys; every aggregate is combined map-side, and the
    distinct-rater count is planned by Spark as a (movie, user) pre-aggregation,
    so no movie's ratings meet in one task.
    """
    return ratings(spark, root).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
    )


MOVIE_RATING_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters,
       avg(CAST(rating AS DOUBLE)) AS mean, min(CAST(rating AS DOUBLE)) AS low, max(CAST(rating AS DOUBLE)) AS high
FROM v GROUP BY movie_id
"""


def rating_drift(spark: SparkSession, root: str, least_shift: float = 0.5) -> DataFrame:
    """Mean rating of each movie per week (Monday, UTC), with the ``shift`` since
    its previous week with ratings, and whether that is ``least_shift`` or more."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    weeks = (
        ratings(spark, root).where("rated_at is not null")
        .groupBy("movie_id", F.trunc(day, "week").alias("week"))
        .agg(F.count("*").alias("ratings"), F.avg(F.col("rating").cast("double")).alias("mean"))
    )
    before = F.lag("mean").over(Window.partitionBy("movie_id").orderBy("week"))
    return weeks.withColumn("shift", F.round(F.col("mean") - before, 6)).withColumn(
        "changed", F.coalesce(F.abs("shift") >= least_shift, F.lit(False)))


RATING_DRIFT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
w AS (SELECT movie_id, CAST(date_trunc('week', rated_at) AS DATE) AS week, count(*) AS ratings, avg(CAST(rating AS DOUBLE)) AS mean
      FROM v WHERE rated_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, round(mean - lag(mean) OVER (PARTITION BY movie_id ORDER BY week), 6) AS shift FROM w)
SELECT *, coalesce(abs(shift) >= 0.5, false) AS changed FROM s
"""


def user_top_rated(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` highest-rated movies (best rating per movie), ties by movie id."""
    best = ratings(spark, root).groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))
    top = top_k_per_group(best, ["user_id"], [F.col("rating").desc(), F.col("movie_id").asc()], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating")


USER_TOP_RATED_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
b AS (SELECT user_id, movie_id, max(CAST(rating AS DOUBLE)) AS rating FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rank FROM b)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, rating FROM r WHERE rank <= 10
"""


def split_ratings(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = SPLIT_SEED) -> list[DataFrame]:
    """Seeded random split; each row lands in exactly one part."""
    return df.randomSplit(list(weights), seed=seed)


def rating_split(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of a seeded 80/20 train/test split of the valid ratings."""
    train, test = split_ratings(ratings(spark, root))
    return train.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("train").alias("part"), "rows").unionByName(
        test.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("test").alias("part"), "rows")
    )


def ratings_bucketed_table(spark: SparkSession, root: str, table: str = "ratings_by_user") -> DataFrame:
    """Save valid ratings as a catalog table of 42 buckets on user, sorted by
    movie (replacing any table of that name), and read it back.

    Later joins or aggregations on ``user_id`` against this table need no
    shuffle of its side.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    scan_ratings(_lines(spark, root)).rows.write.bucketBy(42, "user_id").sortBy("movie_id").saveAsTable(table)
    return spark.table(table)


RATINGS_BUCKETED_TABLE_SQL = VALID_RATINGS_SQL


# ------------------------------------------------------------------ models


def _als(rank: int = 10, iterations: int = 5, reg: float = 0.01, implicit: bool = False, rating_col: str = "rating") -> ALS:
    return ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=implicit,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol=rating_col,
        coldStartStrategy="drop",
        seed=SPLIT_SEED,
    )


def _rmse(pred: Column, label: Column) -> Column:
    return F.sqrt(F.avg((pred - label) * (pred - label)))


def als_explicit_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Explicit ALS (rank 10, 5 iterations, reg 0.01) on 80% of ratings;
    RMSE on the other 20%.

    Test pairs whose user or movie is absent from training get no prediction
    (NaN); they are counted as ``dropped`` instead of poisoning the RMSE. One
    aggregation over the scored test rows gives all three values.
    """
    train, test = split_ratings(ratings(spark, root))
    model = _als().setColdStartStrategy("nan").fit(train)
    scored = model.transform(test)
    known = ~F.isnan("prediction")
    err = F.when(known, (F.col("prediction") - F.col("rating")) ** 2)
    return scored.agg(
        F.sqrt(F.avg(err)).alias("rmse"),
        F.count_if(known).alias("test_pairs"),
        F.count_if(~known).alias("dropped"),
    )


def als_implicit_eval(spark: SparkSession, root: str) -> DataFrame:
    """Implicit ALS on preferences rating - 2.5; held-out labels are 1 when
    the preference is positive, predictions are clamped to [0, 1]."""
    prefs = ratings(spark, root).withColumn("pref", F.col("rating") - 2.5)
    train, test = split_ratings(prefs)
    model = _als(implicit=True, rating_col="pref").fit(train)
    scored = model.transform(test)
    label = (F.col("pref") > 0).cast("double")
    clamped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return scored.agg(_rmse(clamped, label).alias("rmse"), F.count(F.lit(1)).alias("test_pairs"))


def _fit_all(spark: SparkSession, root: str, iterations: int = 5, shift: float = 0.0) -> ALSModel:
    data = ratings(spark, root).withColumn("rating", F.col("rating") - shift)
    return _als(iterations=iterations).fit(data)


def _explode_recs(recs: DataFrame, key: str, inner: str, out: str) -> DataFrame:
    return recs.select(key, F.posexplode("recommendations").alias("pos", "rec")).select(
        key,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{inner}").alias(out),
        F.col("rec.rating").cast("float").alias("score"),
    )


def als_user_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` movies per user from explicit ALS on all ratings; seen movies stay."""
    model = _fit_all(spark, root)
    return _explode_recs(model.recommendForAllUsers(k), "user_id", "movie_id", "movie_id")


def als_movie_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` users per movie from explicit ALS on all ratings."""
    model = _fit_all(spark, root)
    return _explode_recs(model.recommendForAllItems(k), "movie_id", "user_id", "user_id")


def ranking_metrics(recs: DataFrame, relevant: DataFrame, key: str, ks: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """Precision at k, NDCG at k and mean average precision of ranked lists.

    ``recs`` has ``(key, items array)`` in rank order; ``relevant`` has
    ``(key, relevant array)``. Metrics average over keys with recommendations;
    a key with no relevant items scores 0. Everything is computed per row with
    higher-order array functions, then averaged in one aggregation.
    """
    joined = recs.join(relevant, key, "left").withColumn(
        "relevant", F.coalesce("relevant", F.array().cast("array<int>"))
    )
    hits = F.transform("items", lambda m: F.array_contains(F.col("relevant"), m).cast("double"))
    joined = joined.withColumn("hits", hits).withColumn("nrel", F.size("relevant"))

    def precision_at(k: int) -> Column:
        return F.aggregate(F.slice("hits", 1, k), F.lit(0.0), lambda acc, h: acc + h) / F.lit(float(k))

    def ndcg_at(k: int) -> Column:
        dcg = F.aggregate(
            F.transform(F.slice("hits", 1, k), lambda h, i: h / F.log2(i + 2.0)), F.lit(0.0), lambda a, x: a + x
        )
        ideal_n = F.least(F.col("nrel"), F.lit(k))
        idcg = F.aggregate(
            F.transform(F.sequence(F.lit(0), F.greatest(ideal_n - 1, F.lit(0))), lambda i: 1.0 / F.log2(i + 2.0)),
            F.lit(0.0),
            lambda a, x: a + x,
        )
        return F.when(F.col("nrel") > 0, dcg / idcg).otherwise(F.lit(0.0))

    running = F.transform(
        "hits", lambda h, i: h * F.aggregate(F.slice("hits", 1, i + 1), F.lit(0.0), lambda a, x: a + x) / (i + 1.0)
    )
    ap = F.when(
        F.col("nrel") > 0, F.aggregate(running, F.lit(0.0), lambda a, x: a + x) / F.col("nrel")
    ).otherwise(F.lit(0.0))
    metrics = {f"precision_at_{k}": precision_at(k) for k in ks}
    metrics.update({f"ndcg_at_{k}": ndcg_at(k) for k in ks if k > 1})
    metrics["map"] = ap
    agg = joined.agg(*[F.avg(v).alias(n) for n, v in metrics.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in metrics)
    return agg.selectExpr(f"stack({len(metrics)}, {stack}) AS (metric, value)")


def recommendation_ranking_metrics(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Judge top-10 ALS recommendations (fit on rating - 2.5, 10 iterations)
    against each user's movies rated above 2.5."""
    model = _fit_all(spark, root, iterations=10, shift=2.5)
    recs = model.recommendForAllUsers(k).select(
        "user_id", F.transform("recommendations", lambda r: r["movie_id"]).alias("items")
    )
    relevant = ratings(spark, root).where(F.col("rating") > 2.5).groupBy("user_id").agg(
        F.collect_set("movie_id").alias("relevant")
    )
    return ranking_metrics(recs, relevant, "user_id", ks=(1, 3, 5))


# ------------------------------------------------------------------ similar movies


def similar_movies(spark: SparkSession, root: str, k: int = 10, least_common: int = 3) -> DataFrame:
    """For each movie, the ``k`` most similar by cosine over all users' ratings.

    Movies are the columns of a sparse matrix over users, and all their inner
    products come from one block product. Pairs that fewer than
    ``least_common`` users rated are left out.
    """
    best = ratings(spark, root).groupBy("user_id", "movie_id").agg(F.max("rating").alias("value"))
    entries = cut_lineage(best.select(F.col("user_id").cast("long").alias("i"), F.col("movie_id").cast("long").alias("j"), "value"))
    needed = F.expr("i = j") | (F.expr("i < j") & (F.col("terms") >= least_common))
    products = cut_lineage(multiply(transpose(entries), entries, upper=True).where(needed))
    norms = products.where("i = j").select(F.col("i").alias("movie"), F.col("value").alias("norm")).hint("shuffle_hash")
    tasks = 1 + products.count() // PAIRS_PER_TASK  # each sorts its pairs, both ways round
    pairs = (
        products.where("i < j")
        .join(norms.toDF("i", "ni"), "i").repartition(tasks, "j").join(norms.toDF("j", "nj"), "j")
        .withColumn("similarity", F.round(F.col("value") / F.sqrt(F.col("ni") * F.col("nj")), 9))
    )
    ways = F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))
    both = pairs.select(F.inline(ways).alias("movie_id", "similar_id"), "similarity", F.col("terms").alias("common"))
    top = top_k_per_group(both, ["movie_id"], [F.col("similarity").desc(), F.col("similar_id")], k)
    return top.select(F.col("movie_id").cast("int"), F.col("rank").cast("int"), F.col("similar_id").cast("int"), "similarity", "common")


SIMILAR_MOVIES_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
b AS (SELECT user_id, movie_id, max(CAST(rating AS DOUBLE)) AS r FROM v GROUP BY 1, 2),
n AS (SELECT movie_id, sum(r * r) AS n FROM b GROUP BY 1),
p AS (SELECT x.movie_id AS a, y.movie_id AS b, sum(x.r * y.r) AS dot, count(*) AS common
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2 HAVING count(*) >= 3),
s AS (SELECT a, p.b, round(dot / sqrt(na.n * nb.n), 9) AS similarity, common
      FROM p JOIN n na ON na.movie_id = a JOIN n nb ON nb.movie_id = p.b),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM s)
SELECT a AS movie_id, CAST(rank AS INTEGER) AS rank, b AS similar_id, similarity, common FROM r WHERE rank <= 10
"""


# ------------------------------------------------------------------ baseline


def rating_baseline_model(spark: SparkSession, root: str, test_from: str = "2025-03-22 00:00:00") -> DataFrame:
    """How well the mean rating plus each movie's and user's offset foretells the
    ratings from ``test_from`` (UTC) on, beside predicting the mean throughout."""
    later = F.coalesce(F.unix_micros("rated_at") >= F.unix_micros(F.to_timestamp(F.lit(f"{test_from}+00:00"))), F.lit(False))
    rows = ratings(spark, root).withColumn("later", later)
    train, test = rows.where("not later"), rows.where("later")
    model = RatingBaseline(userCol="user_id", itemCol="movie_id", ratingCol="rating").fit(train)
    scored = model.transform(test).agg(
        F.count("*").alias("test_ratings"), _rmse(F.col("prediction"), F.col("rating")).alias("rmse"), _rmse(F.lit(model.mean), F.col("rating")).alias("mean_rmse"))
    return scored.select(F.lit(model.size).cast("long").alias("train_ratings"), "test_ratings", F.lit(model.mean).cast("double").alias("mean"), "rmse", "mean_rmse")


RATING_BASELINE_MODEL_SQL = f"""
WITH v AS (SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS r, coalesce(epoch_us(rated_at) >= epoch_us(TIMESTAMP '2025-03-22'), false) AS later FROM ({VALID_RATINGS_SQL})),
t AS (SELECT * FROM v WHERE NOT later), m AS (SELECT avg(r) AS mean, count(*) AS n FROM t),
i AS (SELECT movie_id, avg(r - mean) AS o FROM t, m GROUP BY 1),
u AS (SELECT user_id, avg(r - mean - i.o) AS o FROM t JOIN i USING (movie_id), m GROUP BY 1),
s AS (SELECT r, mean, mean + coalesce(i.o, 0) + coalesce(u.o, 0) AS p FROM v LEFT JOIN i USING (movie_id) LEFT JOIN u USING (user_id), m WHERE later)
SELECT any_value(m.n) AS train_ratings, count(s.r) AS test_ratings, any_value(m.mean) AS mean,
       sqrt(avg((s.p - s.r) ** 2)) AS rmse, sqrt(avg((s.mean - s.r) ** 2)) AS mean_rmse
FROM m LEFT JOIN s ON true
"""
