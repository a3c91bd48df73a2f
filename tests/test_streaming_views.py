from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.streaming import page_views as PV

from .conftest import assert_same, duck

CASES = [
    (PV.page_view_batch_counts, PV.PAGE_VIEW_BATCH_COUNTS_SQL),
    (PV.page_view_sliding_counts, PV.PAGE_VIEW_SLIDING_COUNTS_SQL),
    (PV.zip_error_rate, PV.ZIP_ERROR_RATE_SQL),
    (PV.active_users_windowed, PV.ACTIVE_USERS_WINDOWED_SQL),
    (PV.known_user_views, PV.KNOWN_USER_VIEWS_SQL),
    (PV.url_running_counts, PV.URL_RUNNING_COUNTS_SQL),
    (PV.page_view_ingest, PV.PAGE_VIEW_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root, sql))


def test_sliding_sums_shuffle_panes_not_windows(spark):
    """Windows are summed where their panes are, also across the end of an hour and before 1970."""
    rows = [(s, z, 1, 0) for s in (-3, 3598, 3599, 3600, 7201) for z in (1, None)]
    panes = spark.createDataFrame(rows, "s long, zip int, n long, errors long").select(F.timestamp_seconds("s").alias("pane_start"), "zip", "n", "errors")
    got = PV._slide(panes, "15 seconds", "2 seconds", ["zip"])
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    want = Counter((w, z) for s, z, _, _ in rows for w in range(-20, 7300, 2) if w <= s < w + 15)
    found = got.select(F.unix_seconds("window_start").alias("w"), F.unix_seconds("window_end").alias("e"), "zip", "n").collect()
    assert {(r.w, r.zip): r.n for r in found} == want and len(found) == len(want)
    assert all(r.e == r.w + 15 for r in found)
