"""Sparse matrices, weighted paths and label propagation on small known inputs."""

import heapq
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablekit.operators import sparse as M
from tablekit.plans import ratings, social, visits
from tests.conftest import assert_same, duck


def entries(spark, m):
    return spark.createDataFrame([(i, j, float(m[i, j])) for i, j in zip(*map(lambda x: x.tolist(), np.nonzero(m)))], "i long, j long, value double")


@pytest.mark.parametrize("run", [2, 256], ids=["shared blocks", "whole blocks"])
def test_products_and_layouts(spark, monkeypatch, run):
    monkeypatch.setattr(M, "SIDE", 8)
    monkeypatch.setattr(M, "RUN", run)
    rng = np.random.default_rng(2)
    a, b = (np.where(rng.random(s) < 0.3, rng.integers(-4, 5, s), 0) for s in ((20, 33), (33, 17)))
    got = np.zeros((20, 17))
    for r in M.multiply(entries(spark, a), entries(spark, b), height=5).collect():
        got[r.i, r.j] = r.value
        assert r.terms == np.count_nonzero(a[r.i] * b[:, r.j])
    assert (got == a @ b).all()
    rows = M.rows_of_entries(entries(spark, a), 33)
    assert {r.i: r["values"] for r in rows.collect()} == {i: a[i].tolist() for i in range(20) if a[i].any()}
    back = M.entries_of_rows(rows, "i", "values")
    for same in (back, M.transpose(M.transpose(back)), M.entries_of_blocks(M.blocks_of_entries(back, 7, 6), 7, 6)):
        assert sorted(map(tuple, same.collect())) == sorted(map(tuple, entries(spark, a).collect()))


@pytest.mark.parametrize("run", [1, 256])
def test_products_are_not_summed_in_memory(spark, monkeypatch, run):
    """Blocks of the result are added up where their factors meet. Sums of several
    tasks are shuffled first, so no task gathers places that don't repeat there."""
    monkeypatch.setattr(M, "RUN", run)
    m = spark.range(6000).select("id", (F.col("id") * 7 % 3000).alias("j"), F.lit(2.0).alias("value")).toDF("i", "j", "value")
    got = M.multiply(M.transpose(m), m)
    assert got.agg(F.count("*"), F.sum("value"), F.sum("terms")).first() == (3000, 24000.0, 6000)
    plan = got._jdf.queryExecution().executedPlan().toString()
    between = plan.split("MapInArrow")[0]
    assert between.count("Exchange") == between.count("HashAggregate") / 2 == (run == 1)
    assert "HashAggregate" not in between[between.rfind("Exchange"):]


def test_wrong_entries_are_refused(spark):
    for rows in ([(0, 5, 1.0)], [(0, 1, 1.0), (0, 1, 2.0)]):
        with pytest.raises(Exception):
            M.rows_of_entries(spark.createDataFrame(rows, "i long, j long, value double"), 3).collect()


def dijkstra(edges, source):
    best, heap = {}, [(0.0, source)]
    while heap:
        d, v = heapq.heappop(heap)
        if v not in best:
            best[v] = d
            for a, b, w in edges:
                if a == v:
                    heapq.heappush(heap, (d + w, b))
    return best


def test_page_reach_time(spark, sf001):
    rows = duck(sf001, """
        WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views),
        s AS (SELECT url AS a, lead(url) OVER w AS b, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS us FROM v WINDOW w AS (PARTITION BY session_id ORDER BY ts, view_id))
        SELECT a, b, avg(us) / 1e6 AS w FROM s WHERE a <> b GROUP BY 1, 2""")
    near = {}
    for a, b, w in rows.itertuples(index=False):
        near.setdefault(a, []).append((b, w))
    best, heap = {}, [(0.0, visits.HOME)]
    while heap:
        d, v = heapq.heappop(heap)
        if v not in best:
            best[v] = d
            for b, w in near.get(v, []):
                heapq.heappush(heap, (d + w, b))
    got = {r.url: r.seconds for r in visits.page_reach_time(spark, sf001).collect()}
    urls = set(duck(sf001, "SELECT DISTINCT url FROM page_views")["url"]) | {visits.HOME}
    assert set(got) == urls
    assert all(got[u] == pytest.approx(best.get(u, math.inf)) for u in urls)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(ratings.similar_movies(spark, root), duck(root, ratings.SIMILAR_MOVIES_SQL))
    assert_same(social.follower_label_propagation(spark, root), duck(root, social.FOLLOWER_LABEL_PROPAGATION_SQL))


def test_similar_movies_bound_the_pairs_of_a_task(spark, odd, monkeypatch):
    """The tasks that rank pairs grow in number with the pairs, not in size."""
    monkeypatch.setattr(ratings, "PAIRS_PER_TASK", 50)
    got = ratings.similar_movies(spark, odd)
    plan = got._jdf.queryExecution().executedPlan().toString()
    tasks = int(re.search(r"hashpartitioning\(j#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)[1])
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same(got, duck(odd, ratings.SIMILAR_MOVIES_SQL))
