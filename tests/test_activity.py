import pytest

from tablekit.plans import activity as A
from tablekit.sources.logs import scan_activity

from .conftest import assert_same, duck

CASES = [
    (A.activity_new_pairs, A.ACTIVITY_NEW_PAIRS_SQL),
    (A.activity_profile, A.ACTIVITY_PROFILE_SQL),
    (A.activity_lines_scan, A.ACTIVITY_LINES_SCAN_SQL),
    (A.activity_daily_users, A.ACTIVITY_DAILY_USERS_SQL),
    (A.activity_catalog_table, A.ACTIVITY_CATALOG_TABLE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root, sql))


def test_scan_counts_and_reasons(spark):
    # Made-up log lines: one valid, one bad date, one short, one empty user.
    lines = spark.createDataFrame(
        [("2025-03-01\tu1\ti1",), ("2025-02-30\tu1\ti1",), ("2025-03-01\tu1",), ("2025-03-01\t \ti1",)],
        "line string",
    )
    scan = scan_activity(lines)
    assert scan.counts().first().asDict() == {"valid": 1, "invalid": 3}
    reasons = sorted(r.reason for r in scan.rejects.collect())
    assert reasons == ["bad date", "empty user", "field count"]
