import math

import pytest
from tablekit.plans import social as S

from .conftest import assert_same, duck

CASES = [
    (S.graph_summary, S.GRAPH_SUMMARY_SQL),
    (S.degree_histogram, S.DEGREE_HISTOGRAM_SQL),
    (S.follower_components, S.FOLLOWER_COMPONENTS_SQL),
    (S.follower_triangles, S.FOLLOWER_TRIANGLES_SQL),
    (S.older_follower_age, S.OLDER_FOLLOWER_AGE_SQL),
    (S.hops_from_account, S.HOPS_FROM_ACCOUNT_SQL),
    (S.adults_over_21, S.ADULTS_OVER_21_SQL),
    (S.accounts_per_age, S.ACCOUNTS_PER_AGE_SQL),
    (S.mean_age_by_join_year, S.MEAN_AGE_BY_JOIN_YEAR_SQL),
    (S.profiles_json_roundtrip, S.PROFILES_ROUNDTRIP_SQL),
    (S.profiles_jdbc_roundtrip, S.PROFILES_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root, sql))


def test_closure_on_odd(spark, odd):
    assert_same(S.follow_closure(spark, odd), duck(odd, S.FOLLOW_CLOSURE_SQL))


def _pagerank_by_hand(edges, iterations=None, tol=None, rescale=False):
    verts = sorted({v for e in edges for v in e})
    out = {}
    for s_, _ in edges:
        out[s_] = out.get(s_, 0) + 1
    r = {v: 1.0 for v in verts}
    n = 0
    while True:
        s = {v: 0.0 for v in verts}
        for a, b in edges:
            s[b] += r[a] / out[a]
        new = {v: 0.15 + 0.85 * s[v] for v in verts}
        n += 1
        moved = max(abs(new[v] - r[v]) for v in verts)
        r = new
        if iterations is not None and n == iterations:
            break
        if tol is not None and moved <= tol:
            break
    if rescale:
        t = sum(r.values())
        r = {v: x * len(verts) / t for v, x in r.items()}
    return r


def _edges(spark, root):
    return [(r.follower_id, r.followee_id) for r in spark.read.parquet(f"{root}/follows.parquet").collect()]


def test_static_pagerank(spark, odd):
    ref = _pagerank_by_hand(_edges(spark, odd), iterations=10, rescale=True)
    got = {r.id: r.rank for r in S.static_pagerank(spark, odd).collect()}
    assert set(got) == set(ref)
    assert all(math.isclose(got[v], ref[v], rel_tol=1e-9) for v in ref)


def test_follower_pagerank(spark, odd):
    ref = _pagerank_by_hand(_edges(spark, odd), tol=1e-10)
    got = {r.id: r.rank for r in S.follower_pagerank(spark, odd).collect()}
    handles = {r.id for r in spark.read.parquet(f"{odd}/profiles.parquet").select("id").collect()}
    assert set(got) == set(ref) & handles
    assert all(abs(got[v] - ref[v]) <= 1e-4 for v in got)


def test_top_influencers(spark, sf001):
    got = S.top_influencers(spark, sf001).toPandas()
    assert list(got.pos) == [1, 2, 3, 4, 5]
    assert got["rank"].is_monotonic_decreasing
    assert got["name"].str.strip().ne("").all()


def test_follower_clusters(spark, sf001):
    got = S.follower_clusters(spark, sf001).toPandas()
    assert set(got.cluster) <= {0, 1} and got.id.is_unique
