"""Streaming jobs over the page-view feed, replayed in arrival order.

Windows are over ``arrived_at`` (the collector's clock) unless said
otherwise. Windowed aggregates run in update mode behind a watermark that
bounds their state; each micro-batch writes its own folder and the final
table keeps each key's latest row. The ingest job writes a day-partitioned
table through Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.time import utc_date
from tablekit.plans.web import PAGE_VIEW_COLUMNS
from tablekit.session import fresh_path, read_table, shuffle_width
from tablekit.streaming import sinks as S
from tablekit.streaming.source import Staged, stage_table

ROWS_PER_TRIGGER = 50_000

#: What sliding windows are put together from; divides their sizes and slides.
PANE = "1 second"
#: Microseconds of window starts that are summed together at least.
STRETCH = 3_600_000_000


def stage_views(spark: SparkSession, root: str, columns: Sequence[str] = PAGE_VIEW_COLUMNS) -> Staged:
    """Stage the ``columns`` of page views that a job uses for replay in arrival order."""
    views = read_table(spark, root, "page_views", [*columns])
    return stage_table(views, ["arrived_at"], fresh_path(spark, "views-staged"))


def _run(df: DataFrame, name: str, mode: str = "update", trigger: str = "0 seconds", checkpoint: str | None = None) -> str:
    spark = df.sparkSession
    sink = fresh_path(spark, name)
    query = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(S.batch_folder_writer(sink))
        .option("checkpointLocation", checkpoint or fresh_path(spark, f"{name}-checkpoint"))
        .trigger(processingTime=trigger)
        .start()
    )
    S.run_to_end(query)
    return sink


def _pane_counts(stream: DataFrame, pane: str, keys: list[str], watermark: str, name: str) -> DataFrame:
    """Final counts ``pane_start, *keys, n, errors`` of panes that don't overlap.
    Sliding windows are sums of panes, so the stream counts each row once
    however many windows hold it."""
    counts = _windowed_counts(stream, pane, pane, keys, watermark).select(F.col("w.start").alias("pane_start"), *keys, "n", "errors")
    return S.last_write_wins(stream.sparkSession, _run(counts, name), ["pane_start", *keys], ["n", "errors"])


def _slide(panes: DataFrame, size: str, slide: str, keys: list[str]) -> DataFrame:
    """Sum panes into the windows that hold them. ``size`` and ``slide`` are
    multiples of the pane, so a pane lies in a window if its start does.

    Panes are shuffled by the stretch of time in which their windows start, and only
    then repeated for each window."""
    length, step = (pd.Timedelta(x).value // 1000 for x in (size, slide))
    stretch = max(STRETCH, length)
    at = F.unix_micros("pane_start")
    last = at - F.pmod(at, F.lit(step))
    first = last - F.floor((last - at + length - 1) / step) * step
    near = F.explode(F.sequence(F.floor(first / stretch), F.floor(last / stretch)))
    dealt = panes.select("*", first.alias("first"), last.alias("last"), near.alias("stretch")).repartition("stretch", *keys)
    starts = F.filter(F.sequence("first", "last", F.lit(step)), lambda s: F.floor(s / stretch) == F.col("stretch"))
    return (
        dealt.select("stretch", *keys, "n", "errors", F.explode(starts).alias("start"))
        .groupBy("stretch", *keys, "start")
        .agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
        .select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + length).alias("window_end"), *keys, "n", "errors")
    )


def _windowed_counts(stream: DataFrame, size: str, slide: str, keys: list[str], watermark: str) -> DataFrame:
    w = F.window("arrived_at", size, slide)
    return (
        stream.withWatermark("arrived_at", watermark)
        .groupBy(w.alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != 200).alias("errors"))
    )


def page_view_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL within each one-second arrival batch (deliveries counted as arrived)."""
    stream = stage_views(spark, root, ["arrived_at", "url", "status"]).stream(least_per_trigger=ROWS_PER_TRIGGER)
    counts = _windowed_counts(stream, "1 second", "1 second", ["url"], "10 seconds").select(
        F.col("w.start").alias("batch_start"), "url", "n"
    )
    sink = _run(counts, "page_view_batch_counts")
    return S.last_write_wins(spark, sink, ["batch_start", "url"], ["n"])


def page_view_sliding_counts(spark: SparkSession, root: str, size: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """Views per URL over 10-second arrival windows sliding every 2 seconds."""
    stream = stage_views(spark, root, ["arrived_at", "url", "status"]).stream(least_per_trigger=ROWS_PER_TRIGGER)
    panes = _pane_counts(stream, PANE, ["url"], size, "page_view_sliding_counts")
    return _slide(panes, size, slide, ["url"]).drop("errors")


def zip_error_rate(spark: SparkSession, root: str, size: str = "30 seconds", slide: str = "2 seconds", threshold: float = 0.05) -> DataFrame:
    """Share of non-200 views per postal code (null code its own group) over
    30-second windows sliding every 2 seconds; alert when it reaches 5%."""
    stream = stage_views(spark, root, ["arrived_at", "zip", "status"]).stream(least_per_trigger=ROWS_PER_TRIGGER)
    panes = _pane_counts(stream, PANE, ["zip"], size, "zip_error_rate")
    final = _slide(panes, size, slide, ["zip"]).withColumnRenamed("n", "views")
    ratio = F.col("errors").cast("double") / F.col("views")
    return final.select(
        "window_start", "window_end", "zip", "views", "errors", ratio.alias("error_ratio"), (ratio >= F.lit(threshold)).alias("alert")
    )


def active_users_windowed(spark: SparkSession, root: str, size: str = "15 seconds", slide: str = "2 seconds") -> DataFrame:
    """Exact distinct signed-in users per 15-second arrival window sliding
    every 2 seconds; a window of only anonymous views has 0.

    The stream keeps one state row per pane and user; the distinct count
    per window is an aggregation of those rows.
    """
    stream = stage_views(spark, root, ["arrived_at", "user_id", "status"]).stream(least_per_trigger=ROWS_PER_TRIGGER)
    panes = _pane_counts(stream, PANE, ["user_id"], size, "active_users_windowed")
    return _slide(panes, size, slide, ["user_id"]).groupBy("window_start", "window_end").agg(F.count_distinct("user_id").alias("users"))


def known_user_views(spark: SparkSession, root: str) -> DataFrame:
    """Each arriving view by a known account with its display name, keyed
    by its one-second arrival batch. A stateless stream-static join: the
    account table is joined to every micro-batch."""
    stream = stage_views(spark, root, ["arrived_at", "view_id", "user_id"]).stream(least_per_trigger=ROWS_PER_TRIGGER)
    accounts = read_table(spark, root, "profiles", ["id", "name"]).withColumnRenamed("id", "user_id")
    joined = stream.join(accounts, "user_id").select(
        F.window("arrived_at", "1 second").start.alias("batch_start"), "view_id", "user_id", "name"
    )
    sink = _run(joined, "known_user_views", mode="append")
    return S.read_batches(spark, sink).drop("batch_id")


def url_running_counts(spark: SparkSession, root: str, trigger: str = "1 second") -> DataFrame:
    """Running views per URL, emitted in update mode at a fixed trigger
    interval with state in the checkpoint; stated by the final totals."""
    stream = stage_views(spark, root, ["arrived_at", "url"]).stream(least_per_trigger=max(1, ROWS_PER_TRIGGER // 5))
    totals = stream.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    sink = _run(totals, "url_running_counts", trigger=trigger)
    return S.last_write_wins(spark, sink, ["url"], ["n"])


def ingest_views(staged: Staged, table_path: str, checkpoint: str, limit: int | None = None) -> None:
    """Append the staged views (up to ``limit`` rows) to a day-partitioned
    Parquet table, dropping repeated view_ids; resumable from ``checkpoint``.

    Repeated deliveries are identical rows, so de-duplication only needs
    state for ids seen within the watermark delay.
    """
    stream = staged.stream(least_per_trigger=ROWS_PER_TRIGGER, limit=limit)
    rows = (
        stream.withWatermark("arrived_at", "1 hour")
        .dropDuplicatesWithinWatermark(["view_id"])
        .select(*PAGE_VIEW_COLUMNS, utc_date("ts").alias("day"))
    )
    # Every micro-batch commits the state of each partition, so their number follows the table.
    with shuffle_width(stream.sparkSession, staged.total):
        query = (
            rows.writeStream.queryName("page_view_ingest")
            .format("parquet")
            .partitionBy("day")
            .option("path", table_path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(processingTime="0 seconds")
            .start()
        )
    S.run_to_end(query)


def page_view_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest page views exactly once per view into a day-partitioned table,
    stopping midway and restarting from the checkpoint; returns the table."""
    staged = stage_views(spark, root)
    table, ckpt = fresh_path(spark, "views-by-day"), fresh_path(spark, "views-ingest-checkpoint")
    ingest_views(staged, table, ckpt, limit=staged.total // 2)
    ingest_views(staged, table, ckpt)
    out = spark.read.parquet(table)
    return out.select(*PAGE_VIEW_COLUMNS, F.col("day").cast("date").alias("day"))


PAGE_VIEW_BATCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, arrived_at) AS batch_start, url, count(*) AS n FROM page_views GROUP BY 1, 2
"""

PAGE_VIEW_SLIDING_COUNTS_SQL = """
WITH x AS (SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) - to_seconds(2 * k) AS window_start, url
           FROM page_views, range(0, 5) t(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, url, count(*) AS n FROM x GROUP BY 1, 2, 3
"""

ZIP_ERROR_RATE_SQL = """
WITH x AS (SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) - to_seconds(2 * k) AS window_start, zip, status
           FROM page_views, range(0, 15) t(k)),
c AS (SELECT window_start, zip, count(*) AS views, count(*) FILTER (WHERE status <> 200) AS errors FROM x GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, zip, views, errors,
       errors / views AS error_ratio, errors / views >= 0.05 AS alert
FROM c
"""

ACTIVE_USERS_WINDOWED_SQL = """
WITH x AS (SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) - to_seconds(2 * k) AS window_start, user_id, arrived_at
           FROM page_views, range(0, 8) t(k))
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, count(DISTINCT user_id) AS users
FROM x WHERE arrived_at < window_start + INTERVAL 15 SECOND GROUP BY 1
"""

KNOWN_USER_VIEWS_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, v.arrived_at) AS batch_start, v.view_id, v.user_id, p.name
FROM page_views v JOIN profiles p ON p.id = v.user_id
"""

URL_RUNNING_COUNTS_SQL = "SELECT url, count(*) AS n FROM page_views GROUP BY url"

PAGE_VIEW_INGEST_SQL = """
SELECT DISTINCT ON (view_id) view_id, ts, arrived_at, session_id, user_id, url, status, zip, bytes,
       CAST(ts AS DATE) AS day
FROM page_views
"""
