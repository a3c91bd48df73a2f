"""Jobs over the daily activity log: raw tab-separated ``day, user, item`` lines.

The log is dirty (wrong arity, other date spellings, padding, carriage
returns, repeats), so every job states which lines it counts. Parsing is done
once per job with built-in expressions; all counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relational import new_keys_between
from tablekit.session import read_table
from tablekit.sources.logs import activity_fields, scan_activity


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_lines")


def activity_new_pairs(spark: SparkSession, root: str, before: str = "2025-03-01", after: str = "2025-03-02") -> DataFrame:
    """Distinct (user, item) pairs logged on ``after`` and never on ``before``.

    A line belongs to a day only when its trimmed first field is exactly that
    day written yyyy-MM-dd. Lines with fewer than three fields are skipped.
    """
    f = F.col("fields")
    parsed = activity_fields(_lines(spark, root)).where(F.size(f) >= 3).select(
        f[0].alias("day"), f[1].alias("user"), f[2].alias("item")
    )
    return new_keys_between(parsed, "day", ["user", "item"], before, after)


ACTIVITY_NEW_PAIRS_SQL = """
WITH p AS (
  SELECT string_split(line, chr(9)) AS f FROM activity_lines
), t AS (
  SELECT trim(f[1], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS day,
         trim(f[2], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS "user",
         trim(f[3], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS item
  FROM p WHERE len(f) >= 3
)
SELECT "user", item FROM t WHERE day = '2025-03-02'
EXCEPT
SELECT "user", item FROM t WHERE day = '2025-03-01'
"""


def activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct users and distinct day spellings of the whole log.

    Users and days are the non-empty trimmed second and first fields of lines
    with at least two fields; days are taken as written.
    """
    f = F.col("fields")
    two = F.size(f) >= 2
    return activity_fields(_lines(spark, root)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(two & (f[1] != ""), f[1])).alias("users"),
        F.count_distinct(F.when(two & (f[0] != ""), f[0])).alias("days"),
    )


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

ACTIVITY_PROFILE_SQL = f"""
WITH p AS (SELECT list_transform(string_split(line, chr(9)), lambda x: trim(x, {_WS})) AS f FROM activity_lines)
SELECT count(*) AS lines,
       count(DISTINCT CASE WHEN len(f) >= 2 AND f[2] <> '' THEN f[2] END) AS users,
       count(DISTINCT CASE WHEN len(f) >= 2 AND f[1] <> '' THEN f[1] END) AS days
FROM p
"""


def activity_lines_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid activity lines as typed ``(day, user, item)`` rows, repeats kept.

    Invalid lines are available with their reason from
    :func:`tablekit.sources.logs.scan_activity` (``rejects`` and ``counts``).
    """
    return scan_activity(_lines(spark, root)).rows


_VALID_ACTIVITY = f"""
WITH p AS (SELECT list_transform(string_split(line, chr(9)), lambda x: trim(x, {_WS})) AS f FROM activity_lines)
SELECT CAST(f[1] AS DATE) AS day, f[2] AS "user", f[3] AS item FROM p
WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(f[1] AS DATE) IS NOT NULL AND f[2] <> '' AND f[3] <> ''
"""

ACTIVITY_LINES_SCAN_SQL = _VALID_ACTIVITY


def activity_daily_users(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day of valid lines: lines, distinct users, distinct items."""
    rows = scan_activity(_lines(spark, root)).rows
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("item").alias("items"),
    )


ACTIVITY_DAILY_USERS_SQL = f"""
WITH v AS ({_VALID_ACTIVITY})
SELECT day, count(*) AS lines, count(DISTINCT "user") AS users, count(DISTINCT item) AS items
FROM v GROUP BY day
"""


def activity_catalog_table(spark: SparkSession, root: str, table: str = "activity_log_raw") -> DataFrame:
    """Load the raw log into a catalog text table and count users per stored day.

    The table keeps the lines as text; the view ``{table}_fields`` splits them on
    tab into ``(day, user, item)`` with no trimming: short lines get nulls, extra
    fields are dropped, an empty line gives day ''. The table is created when
    absent and its content replaced by this load, so re-running the job does
    not double the rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (line STRING) USING text OPTIONS (lineSep '\n')")
    _lines(spark, root).select("line").write.insertInto(table, overwrite=True)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {table}_fields AS
        SELECT f[0] AS day, get(f, 1) AS user, get(f, 2) AS item FROM (SELECT split(line, '\t', -1) AS f FROM {table})""")
    return spark.table(f"{table}_fields").groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("user").alias("users")
    )


ACTIVITY_CATALOG_TABLE_SQL = """
WITH p AS (SELECT string_split(line, chr(9)) AS f FROM activity_lines)
SELECT f[1] AS day, count(*) AS lines, count(DISTINCT f[2]) AS users FROM p GROUP BY 1
"""
