import datetime as dt

import numpy as np
import pytest

from tablekit.plans import orders, ratings, specimen_models, web
from tablekit.plans.specimens import labelled

from .conftest import assert_same, duck

CASES = [
    (orders.region_revenue_report, orders.REGION_REVENUE_REPORT_SQL),
    (orders.order_documents_json, orders.ORDER_DOCUMENTS_JSON_SQL),
    (ratings.rating_drift, ratings.RATING_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


def test_client_sessions_against_a_loop(spark, odd):
    requests = web.access_lines_parse(spark, odd).select("ip", "ts", "request", "status", "bytes")
    start = dt.datetime(2025, 1, 1)
    # Exactly 30 minutes apart, then a millisecond more.
    extra = [("x", start + dt.timedelta(minutes=m, milliseconds=ms), "GET /", 200, None) for m, ms in ((0, 0), (30, 0), (60, 1))]
    requests = requests.union(spark.createDataFrame(extra, requests.schema))
    expected, last = [], {}
    for r in sorted(requests.collect(), key=lambda r: (r.ip, r.ts)):
        if r.ip not in last or r.ts - last[r.ip]["to"] > dt.timedelta(minutes=30):
            last[r.ip] = {"ip": r.ip, "from": r.ts, "n": 0, "pages": set(), "errors": 0, "bytes": 0}
            expected.append(last[r.ip])
        s = last[r.ip]
        s["to"], s["n"] = r.ts, s["n"] + 1
        s["pages"].add(r.request)
        s["errors"] += r.status != 200
        s["bytes"] += r.bytes or 0
    got = {tuple(r) for r in web.client_sessions(requests).collect()}
    assert got == {
        (s["ip"], s["from"], s["to"], (s["to"] - s["from"]) // dt.timedelta(milliseconds=1), s["n"], len(s["pages"]), s["errors"], s["bytes"])
        for s in expected}
    assert sum(s["ip"] == "x" for s in expected) == 2


def test_spend_tiers_are_equally_large_and_ordered(spark, odd):
    tiers, limits = orders.spend_tiers(spark.read.parquet(f"{odd}/orders.parquet"))
    rows = tiers.toPandas().sort_values("spend")
    assert len(limits) == 2 and rows.tier.is_monotonic_increasing
    assert (abs(rows.tier.value_counts() - len(rows) / 3) <= max(1, len(rows) / 100)).all()


def test_species_effects_match_least_squares(spark, odd):
    df = labelled(spark, odd).toPandas()
    names = sorted(df.species.unique())[1:]
    x = np.column_stack([np.ones(len(df)), df.sepal_length, df.petal_length, *((df.species == n).astype(float) for n in names)])
    beta, *_ = np.linalg.lstsq(x, df.petal_width, rcond=None)
    errors = df.petal_width - x @ beta
    spread = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (errors @ errors) / (len(df) - x.shape[1]))
    got = {r.term: (r.coefficient, r.std_error) for r in specimen_models.species_effect_model(spark, odd).collect()}
    terms = ["intercept", "sepal_length", "petal_length", *(f"species={n}" for n in names)]
    assert got.keys() == set(terms)
    for term, b, s in zip(terms, beta, spread):
        assert got[term] == pytest.approx((b, s), rel=1e-6)


@pytest.mark.parametrize("empty", [["lineitem"], ["customer"], ["lineitem", "customer"], ["orders"]], ids="-".join)
def test_order_documents_without_parts(spark, odd, tmp_path, empty):
    """Fields that no document has are missing from an inferred schema."""
    for name in ("orders", "customer", "lineitem"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        (table.limit(0) if name in empty else table.limit(200)).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    tables = {n: spark.read.parquet(str(tmp_path / f"{n}.parquet")).toPandas() for n in ("orders", "customer", "lineitem")}
    got = {r.order_id: r for r in orders.order_documents_json(spark, str(tmp_path)).collect()}
    assert set(got) == set(tables["orders"]["o_orderkey"])
    if "lineitem" in empty:
        assert all((r.lines, r.quantity, r.revenue) == (0, 0, 0) for r in got.values())
    if "customer" in empty:
        assert all(r.customer is None for r in got.values())


def test_order_documents_are_compressed(spark, tmp_path):
    for name, row, schema in (
        ("orders", (1, 7), "o_orderkey long, o_custkey long"), ("customer", (7, "Ann"), "c_custkey long, c_name string"),
        ("lineitem", (1, 2.0, 10.0, 0.5), "l_orderkey long, l_quantity double, l_extendedprice double, l_discount double"),
    ):
        spark.createDataFrame([row], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = orders.order_documents_json(spark, str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [(1, "Ann", 1, 2.0, 5.0)]
    assert all(f.endswith(".json.gz") for f in got.inputFiles())


def test_order_documents_are_inferred_once(spark, tmp_path):
    documents = str(tmp_path / "documents")
    spark.createDataFrame([(1, [(2.0, 10.0, 0.5), (None, 4.0, None)])], "o_orderkey long, items array<struct<l_quantity: double, l_extendedprice: double, l_discount: double>>").write.json(documents)
    context = spark.sparkContext
    context.setJobGroup("order totals", "order totals")
    try:
        totals = orders.order_totals(spark, documents)
        jobs = context.statusTracker().getJobIdsForGroup("order totals")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert [tuple(r) for r in totals.collect()] == [(1, None, 2, 2.0, 5.0)]
