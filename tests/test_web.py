import pytest

from tablekit.functions.distributions import chi2_sf
from tablekit.plans import web as W

from .conftest import assert_same, duck

CASES = [
    (W.access_log_report, W.ACCESS_LOG_REPORT_SQL),
    (W.views_per_user, W.VIEWS_PER_USER_SQL),
    (W.visit_summary, W.VISIT_SUMMARY_SQL),
    (W.late_view_counts, W.LATE_VIEW_COUNTS_SQL),
    (W.weekday_fit, W.WEEKDAY_FIT_SQL),
    (W.page_views_parquet_roundtrip, W.PAGE_VIEWS_PARQUET_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root, sql))


STATUS_ZIP_FULL_TABLE_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE zip IS NOT NULL),
s AS (SELECT status, count(*) AS r FROM v GROUP BY 1),
z AS (SELECT zip, count(*) AS c FROM v GROUP BY 1),
o AS (SELECT status, zip, count(*) AS o FROM v GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM v)
SELECT sum((coalesce(o.o, 0) - s.r * z.c / n.n) ^ 2 / (s.r * z.c / n.n)) AS statistic,
       (count(DISTINCT s.status) - 1) * (count(DISTINCT z.zip) - 1) AS dof
FROM s CROSS JOIN z CROSS JOIN n LEFT JOIN o ON o.status = s.status AND o.zip = z.zip
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_status_zip_independence(spark, request, which):
    root = request.getfixturevalue(which)
    got = W.status_zip_independence(spark, root).first()
    exp = duck(root, STATUS_ZIP_FULL_TABLE_SQL).iloc[0]
    assert got.statistic == pytest.approx(exp.statistic, rel=1e-9)
    assert got.dof == exp.dof
    assert got.p_value == pytest.approx(chi2_sf(exp.statistic, exp.dof), rel=1e-9)


def test_access_parse_matches_report(spark, sf001):
    from tablekit.session import read_table
    from tablekit.sources.logs import scan_access
    scan = scan_access(read_table(spark, sf001, "access_lines"))
    counts = scan.counts().first()
    assert counts.valid + counts.invalid == read_table(spark, sf001, "access_lines").count()
    rows = scan.rows
    assert rows.where("ts IS NULL OR ip IS NULL OR status IS NULL").count() == 0
    assert rows.where("user = '-' OR referer = '-'").count() == 0


def test_view_sample_size(spark, sf001):
    from tablekit.session import read_table
    n = read_table(spark, sf001, "page_views").count()
    k = W.view_sample(spark, sf001).count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    assert W.view_sample(spark, sf001).exceptAll(read_table(spark, sf001, "page_views")).count() == 0


def test_visit_survival(spark, sf001):
    got = W.visit_survival(spark, sf001).toPandas()
    import numpy as np
    assert len(got) == W.visit_summary(spark, sf001).count()
    for c in ["prediction", "q30", "q60"]:
        assert np.isfinite(got[c]).all() and (got[c] > 0).all()
    assert (got.q30 <= got.q60).all()


def _contains(seq, pat):
    i = 0
    for x in seq:
        if i < len(pat) and x == pat[i]:
            i += 1
    return i == len(pat)


@pytest.mark.parametrize("support", [0.5, 0.05])
def test_url_sequence_patterns(spark, sf001, support):
    import math
    from pyspark.sql import functions as F
    got = W.url_sequence_patterns(spark, sf001, min_support=support, max_length=2).collect()
    v = spark.read.parquet(f"{sf001}/page_views.parquet").dropDuplicates(["view_id"]).toPandas()
    seqs = [list(g.sort_values(["ts", "view_id"]).url) for _, g in v.groupby("session_id")]
    need = math.ceil(support * len(seqs) - 1e-9)
    for r in got:
        pat = [x[0] for x in r.pattern]
        assert sum(_contains(s, pat) for s in seqs) == r.freq >= need
    singles = {}
    for s in seqs:
        for u in set(s):
            singles[u] = singles.get(u, 0) + 1
    exp = {u for u, c in singles.items() if c >= need}
    assert {r.pattern[0][0] for r in got if len(r.pattern) == 1} == exp
