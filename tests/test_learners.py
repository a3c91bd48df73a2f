"""Learners and pipeline stages of the library's own, and jobs that tune models."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tablekit.operators.learners import RatingBaseline, RatingBaselineModel, UnitConverter
from tablekit.plans import baskets, ratings, specimens, visits
from tablekit.plans.web import visit_summaries
from tablekit.session import fresh_path
from tests.conftest import assert_same, duck


def test_unit_converter_keeps_its_limit(spark):
    rows = spark.createDataFrame([(1, 51.0, None), (2, 5.1, 20.0), (3, None, None), (4, 20.5, 2.0)], "id int, a double, b double")
    path = fresh_path(spark, "converter")
    Pipeline(stages=[UnitConverter(inputCols=["a", "b"], limit=30.0)]).fit(rows).save(path)
    again = PipelineModel.load(path)
    assert again.stages[0].getOrDefault("limit") == 30.0
    assert [tuple(r) for r in again.transform(rows).orderBy("id").collect()] == [
        (1, 5.1, None, True), (2, 5.1, 20.0, False), (3, None, None, False), (4, 20.5, 2.0, False)]
    with pytest.raises(TypeError):
        UnitConverter(inputCols=["id"]).transform(rows)


def test_tidy_specimens_name_their_reasons(spark):
    nan = math.nan
    rows = [(1, 51.0, 35.0, 14.0, 2.0, " Arvensis "), (1, 51.0, 35.0, 14.0, 2.0, " Arvensis "), (2, 5.0, nan, None, 0.2, "LUTESCENS"),
            (3, 5.0, 3.0, 1.0, 0.2, "  "), (4, None, nan, None, None, "arvensis"), (5, 5.0, 3.0, 1.0, 0.2, None)]
    schema = "specimen_id long, sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
    got = {r.specimen_id: r for r in specimens.tidy_specimens(spark.createDataFrame(rows, schema)).collect()}
    assert {i: r.reason for i, r in got.items()} == {1: None, 2: None, 3: "no species", 4: "no measurement", 5: "no species"}
    assert tuple(got[1])[1:7] == (5.1, 3.5, 1.4, 0.2, "arvensis", True) and tuple(got[2])[1:7] == (5.0, None, None, 0.2, "lutescens", False)


def test_baseline_learns_offsets(spark):
    train = spark.createDataFrame([(1, 1, 5.0), (1, 2, 4.0), (2, 1, 3.0), (2, 2, 2.0), (2, 2, 2.0)], "u int, m int, r double")
    model = RatingBaseline(userCol="u", itemCol="m", ratingCol="r", predictionCol="guess").fit(train)
    path = fresh_path(spark, "baseline")
    model.save(path)
    test = spark.createDataFrame([(1, 1), (2, 9), (9, 2), (9, 9)], "u int, m int")
    mean, items = 3.2, {1: 0.8, 2: 8 / 3 - 3.2}
    users = {1: np.mean([5 - mean - items[1], 4 - mean - items[2]]), 2: np.mean([3 - mean - items[1]] + [2 - mean - items[2]] * 2)}
    for m in (model, RatingBaselineModel.load(path)):
        got = {(r.u, r.m): r.guess for r in m.transform(test).collect()}
        assert got == {k: pytest.approx(mean + items.get(k[1], 0) + users.get(k[0], 0)) for k in got} and len(got) == 4


def test_duration_models(spark, sf001):
    rows = visit_summaries(spark, sf001).where("views >= 2")
    table, model = visits.tune_duration_model(rows)
    found = table.toPandas()
    assert len(found) == 12 and found["best"].sum() == 1 and found.loc[found["best"], "rmse"].item() == found["rmse"].min()
    assert found["rmse"].min() < rows.toPandas()["duration_ms"].std() / 1000
    best = found[found["best"]].iloc[0]
    assert (model.getRegParam(), model.getFitIntercept(), model.getElasticNetParam()) == (best["reg"], best["intercept"], best["elastic_net"])


def test_component_regression_matches_numpy(spark, sf001):
    rows = duck(sf001, """
        SELECT count(*) AS views, count(DISTINCT url) AS pages, count(*) FILTER (status <> 200) AS errors, sum(coalesce(bytes, 0)) AS bytes,
               floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000) / 1000 AS y, min(ts) >= TIMESTAMP '2025-03-22' AS later
        FROM (SELECT DISTINCT ON (view_id) * FROM page_views) GROUP BY session_id""")
    x, y, later = rows.iloc[:, :4].to_numpy(float), rows["y"].to_numpy(float), rows["later"].to_numpy(bool)
    x = (x - x[~later].mean(axis=0)) / x[~later].std(axis=0, ddof=1)
    axes = np.linalg.eigh(np.cov(x[~later].T))[1][:, -2:]
    got = {r.features: r.mse for r in visits.visit_component_regression(spark, sf001).collect()}
    for n, f in ((4, x), (2, x @ axes)):
        f = np.column_stack([f, np.ones(len(f))])
        w = np.linalg.lstsq(f[~later], y[~later], rcond=None)[0]
        assert got[n] == pytest.approx(np.mean((f[later] @ w - y[later]) ** 2))


def test_basket_lookalikes(spark, sf001):
    items = {b: set(i) for b, i in duck(sf001, "SELECT basket_id, items FROM baskets WHERE len(items) > 0").itertuples(index=False)}
    first = min(items)
    distance = {b: 1 - len(items[first] & s) / len(items[first] | s) for b, s in items.items() if b != first}
    got = baskets.basket_lookalikes(spark, sf001).collect()
    assert [r.distance for r in got] == pytest.approx(sorted(distance.values())[:2])
    assert all(r.distance == pytest.approx(distance[r.basket_id]) for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    for job, sql in (
        (ratings.rating_baseline_model, ratings.RATING_BASELINE_MODEL_SQL), (specimens.specimen_clean_table, specimens.SPECIMEN_CLEAN_TABLE_SQL),
        (visits.url_parameter_usage, visits.URL_PARAMETER_USAGE_SQL), (visits.zip_daily_rhythm, visits.ZIP_DAILY_RHYTHM_SQL),
        (visits.repeat_interest_metrics, visits.REPEAT_INTEREST_METRICS_SQL),
    ):
        assert_same(job(spark, root), duck(root, sql))


def test_url_parameters_as_written(spark):
    spark.sql(visits.URL_PARAMETERS_FUNCTION)
    urls = ["http://x/?a=1&b&=2&a=1=2&&C= d#?e=f", "http://x/#?a=1", "http://x/?", "http://x/", None, "?q=a?b=c"]
    got = spark.sql("SELECT p.name, p.value FROM {u} u, LATERAL url_parameters(u.url) p", u=spark.createDataFrame([(u,) for u in urls], "url string"))
    assert sorted(map(tuple, got.collect())) == [("C", " d"), ("a", "1"), ("a", "1=2"), ("b", ""), ("q", "a?b=c")]
