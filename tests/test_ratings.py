import math

import pytest

from tablekit.plans import ratings as R

from .conftest import assert_same, duck

CASES = [
    (R.rating_lines_scan, R.RATING_LINES_SCAN_SQL),
    (R.rating_profile, R.RATING_PROFILE_SQL),
    (R.movie_rating_stats, R.MOVIE_RATING_STATS_SQL),
    (R.user_top_rated, R.USER_TOP_RATED_SQL),
    (R.ratings_bucketed_table, R.RATINGS_BUCKETED_TABLE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root, sql))


def test_scan_rejects_small(spark):
    from tablekit.sources.logs import scan_ratings
    # Made-up rating lines: valid four- and three-field lines and bad ones.
    lines = spark.createDataFrame(
        [("1::2::3.5::1741000000",), (" 1 :: 3 :: 4 ",), ("1,2,3",), ("1::2::NaN",), ("1::2::7.5",),
         ("1::2::0",), ("",), ("1::2::four",), ("99999999999::2::3",)],
        "line string",
    )
    scan = scan_ratings(lines)
    assert scan.counts().first().asDict() == {"valid": 2, "invalid": 7}


def test_rating_split(spark, sf001):
    parts = {r.part: r.rows for r in R.rating_split(spark, sf001).collect()}
    total = R.rating_profile(spark, sf001).first().ratings
    assert parts["train"] + parts["test"] == total
    assert abs(parts["test"] / total - 0.2) <= 0.05
    again = {r.part: r.rows for r in R.rating_split(spark, sf001).collect()}
    assert again == parts


def test_als_explicit(spark, sf001):
    r = R.als_explicit_rmse(spark, sf001).first()
    total = R.rating_profile(spark, sf001).first().ratings
    train = {x.part: x.rows for x in R.rating_split(spark, sf001).collect()}["train"]
    assert math.isfinite(r.rmse) and r.rmse <= 4.5
    assert train + r.test_pairs + r.dropped == total


def test_als_implicit(spark, sf001):
    r = R.als_implicit_eval(spark, sf001).first()
    assert 0 <= r.rmse <= 1 and r.test_pairs > 0


def test_recommendations_shape(spark, sf001):
    recs = R.als_user_recommendations(spark, sf001).toPandas()
    for _, g in recs.groupby("user_id"):
        assert list(g.sort_values("rank")["rank"]) == list(range(1, len(g) + 1))
        assert g["movie_id"].is_unique
        assert (g.sort_values("rank")["score"].diff().dropna() <= 1e-6).all()
    movies = R.als_movie_recommendations(spark, sf001).toPandas()
    assert movies.groupby("movie_id")["user_id"].apply(lambda s: s.is_unique).all()


def test_ranking_metrics_known_answer(spark):
    from pyspark.sql import functions as F
    recs = spark.createDataFrame([(1, [10, 20, 30]), (2, [40, 50, 60])], "user_id int, items array<int>")
    rel = spark.createDataFrame([(1, [20, 30, 99]), (2, [])], "user_id int, relevant array<int>")
    got = {r.metric: r.value for r in R.ranking_metrics(recs, rel, "user_id", ks=(1, 3)).collect()}
    assert got["precision_at_1"] == pytest.approx(0.0)
    assert got["precision_at_3"] == pytest.approx((2 / 3) / 2)
    ap_user1 = (1 / 2 + 2 / 3) / 3
    assert got["map"] == pytest.approx(ap_user1 / 2)
    dcg = 1 / math.log2(3) + 1 / math.log2(4)
    idcg = 1 + 1 / math.log2(3) + 1 / math.log2(4)
    assert got["ndcg_at_3"] == pytest.approx(dcg / idcg / 2)


def test_ranking_metrics_query(spark, sf001):
    got = R.recommendation_ranking_metrics(spark, sf001).toPandas()
    assert sorted(got.metric) == sorted(["precision_at_1", "precision_at_3", "precision_at_5", "ndcg_at_3", "ndcg_at_5", "map"])
    assert got.value.between(0, 1).all()
