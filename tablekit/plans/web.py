"""Jobs over the site's server log (``access_lines``) and page-view feed
(``page_views``).

Page views arrive at least once: a view may be delivered twice as identical
rows. Jobs that count views group by ``view_id`` first; jobs that count
deliveries (arrival-time traffic) count rows. Hot keys (the crawler account,
one busy address) are handled by partial aggregation before each shuffle;
every aggregate used here is combinable, so no key is ever gathered into one
task.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.distributions import chi2_p_value
from tablekit.functions.time import utc_date
from tablekit.operators.stats import chi_square_independence
from tablekit.session import fresh_path, read_table
from tablekit.sources.logs import ACCESS_LINE, access_field, access_match, scan_access

PAGE_VIEW_COLUMNS = ["view_id", "ts", "arrived_at", "session_id", "user_id", "url", "status", "zip", "bytes"]


def _views(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "page_views", cols)


def distinct_views(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """One row per view: repeated deliveries share a view_id and are identical."""
    return _views(spark, root, cols).dropDuplicates(["view_id"])


# ------------------------------------------------------------------ access log


def access_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines and bytes per (address, user, request) of the server log.

    Unparsed lines, and lines whose user is the quoted "-", fall under the key
    whose three parts are null; unparsed lines add no bytes, '-' bytes add 0.
    """
    line = F.col("line")
    ok = access_match(line)
    user = access_field(line, 3)
    keyed = ok & (user != '"-"')
    raw_bytes = access_field(line, 7)
    return (
        read_table(spark, root, "access_lines")
        .select(
            F.when(keyed, access_field(line, 1)).alias("ip"),
            F.when(keyed, user).alias("user"),
            F.when(keyed, access_field(line, 5)).alias("request"),
            F.when(ok & (raw_bytes != "-"), (raw_bytes).try_cast("long")).alias("b"),
        )
        .groupBy("ip", "user", "request")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes"))
    )


_ACCESS_SQL_RE = ACCESS_LINE.replace("'", "''")

ACCESS_LOG_REPORT_SQL = f"""
WITH p AS (
  SELECT regexp_matches(line, '{_ACCESS_SQL_RE}') AS ok,
         regexp_extract(line, '{_ACCESS_SQL_RE}', 1) AS ip,
         regexp_extract(line, '{_ACCESS_SQL_RE}', 3) AS u,
         regexp_extract(line, '{_ACCESS_SQL_RE}', 5) AS req,
         regexp_extract(line, '{_ACCESS_SQL_RE}', 7) AS b
  FROM access_lines
)
SELECT CASE WHEN ok AND u <> '"-"' THEN ip END AS ip,
       CASE WHEN ok AND u <> '"-"' THEN u END AS "user",
       CASE WHEN ok AND u <> '"-"' THEN req END AS request,
       count(*) AS n,
       CAST(coalesce(sum(CASE WHEN ok AND b <> '-' THEN CAST(b AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM p GROUP BY 1, 2, 3
"""


def access_lines_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every parsable server-log line; see :func:`scan_access`
    for the set-aside lines and their count."""
    return scan_access(read_table(spark, root, "access_lines")).rows


def client_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each ``ip``: a new one starts after more than ``gap_minutes`` of silence.

    Requests are first summed per time slot as long as the gap. A slot never
    holds a break, so only slots need ordering, and their number is bounded by
    the time covered, however busy an address is.
    """
    slot = F.floor(F.unix_micros("ts") / (gap_minutes * 60_000_000))
    pages = requests.groupBy("ip", slot.alias("slot"), "request").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("requests"),
        F.count_if(F.col("status") != 200).alias("errors"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    by_time = Window.partitionBy("ip").orderBy("slot")
    silence = F.unix_micros("from_ts") - F.unix_micros(F.lag("to_ts").over(by_time))
    slots = (
        pages.groupBy("ip", "slot").agg(F.min("first_ts").alias("from_ts"), F.max("last_ts").alias("to_ts"))
        .withColumn("starts", F.coalesce(silence > gap_minutes * 60_000_000, F.lit(True)).cast("int"))
        .select("ip", "slot", F.sum("starts").over(by_time).alias("session"))
    )
    return (
        pages.join(slots, ["ip", "slot"]).groupBy("ip", "session", "request")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
             *(F.sum(c).alias(c) for c in ("requests", "errors", "bytes")))
        .groupBy("ip", "session")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.count("*").alias("pages"),
             *(F.sum(c).alias(c) for c in ("requests", "errors", "bytes")))
        .select("ip", "first_ts", "last_ts", F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1000).alias("duration_ms"),
                "requests", "pages", "errors", "bytes")
    )


def access_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each client address in the server log, split at 30 minutes of silence."""
    return client_sessions(access_lines_parse(spark, root))


# ------------------------------------------------------------------ page views


def views_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user (anonymous as one null row): distinct views, sessions, bytes
    and error views.

    Views are first reduced per (user, session, view) so repeated deliveries
    collapse, then per (user, session), then per user. Each step is a hash
    aggregate with a map-side partial, so the crawler account's tenth of all
    rows reaches its reducer as one partial row per input partition.
    """
    per_view = _views(spark, root, ["user_id", "session_id", "view_id", "bytes", "status"]).groupBy(
        "user_id", "session_id", "view_id"
    ).agg(F.max("bytes").alias("bytes"), F.max((F.col("status") != 200).cast("int")).alias("err"))
    per_session = per_view.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.sum("err").alias("errors"),
    )
    return per_session.groupBy("user_id").agg(
        F.sum("views").cast("long").alias("views"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum("errors").cast("long").alias("errors"),
    )


VIEWS_PER_USER_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views)
SELECT user_id, count(*) AS views, count(DISTINCT session_id) AS sessions,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status <> 200) AS errors
FROM v GROUP BY user_id
"""


def visit_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: user, first and last view time, duration, views,
    distinct pages and error views (repeated deliveries counted once)."""
    per_view = _views(spark, root, ["session_id", "view_id", "user_id", "ts", "url", "status"]).groupBy(
        "session_id", "view_id"
    ).agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("ts"),
        F.min("url").alias("url"),
        F.max((F.col("status") != 200).cast("int")).alias("err"),
    )
    s = per_view.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("url").alias("pages"),
        F.sum("err").cast("long").alias("errors"),
    )
    duration = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1000).cast("long")
    return s.select(
        "session_id", "user_id", "first_ts", "last_ts", duration.alias("duration_ms"), "views", "pages", "errors"
    )


def visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-visit summary; see :func:`visit_summaries`."""
    return visit_summaries(spark, root)


VISIT_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views)
SELECT session_id, min(user_id) AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000) AS BIGINT) AS duration_ms,
       count(*) AS views, count(DISTINCT url) AS pages,
       count(*) FILTER (WHERE status <> 200) AS errors
FROM v GROUP BY session_id
"""


def late_view_counts_with_drops(spark: SparkSession, root: str, allowed_lateness: str = "1 hour") -> tuple[DataFrame, DataFrame]:
    """Hourly views per URL by event time, keeping views that arrive at most
    ``allowed_lateness`` after their window closes; also the dropped count.

    Returns ``(counts, dropped)``; ``dropped`` is a one-row frame.
    """
    views = _views(spark, root, ["view_id", "ts", "arrived_at", "url"]).groupBy("view_id").agg(
        F.min("arrived_at").alias("arrived_at"), F.min("ts").alias("ts"), F.min("url").alias("url")
    )
    w = F.window("ts", "1 hour")
    tagged = views.select(
        w.start.alias("window_start"),
        "url",
        (F.col("arrived_at") <= w.end + F.expr(f"INTERVAL {allowed_lateness}")).alias("on_time"),
    )
    counts = tagged.where("on_time").groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("n"))
    dropped = tagged.agg(F.count_if(~F.col("on_time")).alias("dropped"))
    return counts, dropped


def late_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views per URL under a one-hour lateness allowance."""
    return late_view_counts_with_drops(spark, root)[0]


LATE_VIEW_COUNTS_SQL = """
WITH v AS (SELECT view_id, min(ts) AS ts, min(arrived_at) AS arrived_at, min(url) AS url
           FROM page_views GROUP BY view_id)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, url, count(*) AS n
FROM v WHERE arrived_at <= time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 2 HOUR
GROUP BY 1, 2
"""


def weekday_fit(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square goodness of fit of views per UTC weekday against uniform.

    With N views and e = N / 7 per weekday, sum (o - e)^2 / e equals
    7 * sum o^2 / N - N, so empty weekdays need no row.
    """
    views = distinct_views(spark, root, ["view_id", "ts"])
    observed = views.groupBy(F.dayofweek(utc_date("ts")).alias("dow")).agg(F.count(F.lit(1)).cast("double").alias("o"))
    stat = observed.agg(
        (7.0 * F.sum(F.col("o") * F.col("o")) / F.sum("o") - F.sum("o")).alias("statistic")
    )
    return stat.select(
        "statistic", F.lit(6).cast("long").alias("dof"), chi2_p_value(F.col("statistic"), F.lit(6)).alias("p_value")
    )


WEEKDAY_FIT_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views),
d AS (SELECT range AS dow FROM range(0, 7)),
o AS (SELECT dayofweek(ts) AS dow, count(*) AS c FROM v GROUP BY 1),
cells AS (SELECT d.dow, coalesce(o.c, 0) AS c FROM d LEFT JOIN o USING (dow)),
s AS (SELECT sum((c - t / 7.0) * (c - t / 7.0) / (t / 7.0)) AS statistic
      FROM cells, (SELECT sum(c) AS t FROM cells))
SELECT statistic, CAST(6 AS BIGINT) AS dof,
       exp(-statistic / 2) * (1 + statistic / 2 + (statistic / 2) * (statistic / 2) / 2) AS p_value
FROM s
"""


def status_zip_independence(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square independence of response status and visitor postal code
    over distinct views with a known postal code."""
    views = distinct_views(spark, root, ["view_id", "status", "zip"]).where(F.col("zip").isNotNull())
    return chi_square_independence(views, "status", "zip")


def view_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample of page-view rows (each kept with ``fraction``)."""
    return _views(spark, root, PAGE_VIEW_COLUMNS).sample(withReplacement=False, fraction=fraction, seed=seed)


def page_views_parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write page views as Parquet in overwrite mode (twice) and read them back."""
    path = fresh_path(spark, "page-views-parquet")
    views = _views(spark, root, PAGE_VIEW_COLUMNS)
    for _ in range(2):
        views.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PAGE_VIEWS_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM page_views"


def visit_survival(spark: SparkSession, root: str, open_window_minutes: int = 30) -> DataFrame:
    """Weibull accelerated-failure-time model of visit length from its pages
    and errors; the median (``prediction``) and quantiles 0.3 and 0.6 per visit.

    time = duration / 1 s + 1; a visit whose last view lies within
    ``open_window_minutes`` of the latest view in the data may still be open,
    so it is censored.
    """
    visits = visit_summaries(spark, root)
    latest = visits.agg(F.max("last_ts").alias("m")).first().m
    data = visits.select(
        "session_id",
        (F.col("duration_ms") / 1000.0 + 1.0).alias("time"),
        F.when(
            F.col("last_ts") >= F.lit(latest) - F.expr(f"INTERVAL {int(open_window_minutes)} MINUTES"), 0.0
        ).otherwise(1.0).alias("censor"),
        "pages",
        "errors",
    )
    vec = VectorAssembler(inputCols=["pages", "errors"], outputCol="features").transform(data)
    aft = AFTSurvivalRegression(
        labelCol="time", censorCol="censor", quantileProbabilities=[0.3, 0.5, 0.6], quantilesCol="q"
    )
    model = aft.fit(vec)
    q = vector_to_array("q")
    return model.transform(vec).select("session_id", q[1].alias("prediction"), q[0].alias("q30"), q[2].alias("q60"))


def url_sequence_patterns(spark: SparkSession, root: str, min_support: float = 0.5, max_length: int = 5) -> DataFrame:
    """Frequent page sequences within visits (PrefixSpan).

    Each visit's views, once per view_id, ordered by time then view id, form
    one sequence of one-page itemsets. The per-visit list is bounded by the
    visit's length; PrefixSpan then mines the sequences in parallel.
    """
    views = _views(spark, root, ["session_id", "view_id", "ts", "url"]).dropDuplicates(["view_id"])
    seqs = views.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "view_id", "url"))).alias("v")
    ).select(F.transform("v", lambda x: F.array(x["url"])).alias("sequence"))
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_length, sequenceCol="sequence")
    return ps.findFrequentSequentialPatterns(seqs).select(
        F.col("sequence").alias("pattern"), F.col("freq").cast("long").alias("freq")
    )
