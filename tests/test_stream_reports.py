"""Streams that keep counts in batch folders: restarts, set-aside lines, late words."""

import datetime

import pytest
from pyspark.sql import functions as F

from tablekit.session import fresh_path
from tablekit.streaming import reports as R
from tablekit.streaming import sinks as S
from tests.conftest import assert_same, duck

LINE = '10.0.0.{} - - [01/Mar/2025:{}:00:00 +0000] "GET / HTTP/1.1" {} {} "-" "agent"'


def test_followed_folder_counts_each_file_once(spark):
    folder, store, checkpoint = (fresh_path(spark, n) for n in ("log", "totals", "log-checkpoint"))

    def arrive(*lines):  # made-up log lines
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").text(folder)

    arrive(LINE.format(1, 10, 200, 5), LINE.format(1, 10, 200, 5), "no log line")
    S.run_to_end(R.follow_access_files(spark, folder, store, checkpoint))
    assert [tuple(r)[1:] for r in R.daily_traffic(spark, store).collect()] == [(2, 1, 0, 10)]
    S.run_to_end(R.follow_access_files(spark, folder, store, checkpoint))  # nothing new
    query = R.follow_access_files(spark, folder, store, checkpoint, files_per_batch=1)
    arrive(LINE.format(1, 11, 404, "-"))  # while it runs
    arrive(LINE.format(2, 12, 200, 7), "")
    S.run_to_end(query)
    assert [tuple(r) for r in R.daily_traffic(spark, store).collect()] == [(datetime.date(2025, 3, 1), 4, 2, 1, 17)]
    assert sorted(r.line for r in spark.read.parquet(f"{store}/set-aside").collect()) == ["", "no log line"]


def test_report_sees_one_hour_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a", 1.0), (1, "a", 2.0), (1, "b", None), (2, "b", 5.0)], "hour int, kind string, v double")
    got = R.report_per_hour(rows, "SELECT count(*) AS n, max(v) AS top FROM batch").collect()
    assert sorted(map(tuple, got)) == [(1, 3, 2.0), (2, 1, 5.0)]
    shares = R.report_per_hour(rows, "WITH t AS (SELECT kind, count(*) AS n FROM batch GROUP BY kind) SELECT kind, n FROM t WHERE n > 1").collect()
    assert list(map(tuple, shares)) == [(1, "a", 2)]


def test_hour_that_arrives_in_parts_is_reported_whole(spark):
    folder, store, checkpoint = (fresh_path(spark, n) for n in ("events", "reports", "events-checkpoint"))
    for turn in ([(0, "a"), (3600, "a")], [(3599, "a"), (None, "a")]):
        rows = spark.createDataFrame(turn, "s long, event_type string").select(F.timestamp_seconds("s").alias("ts"), "event_type")
        rows.coalesce(1).write.mode("append").parquet(folder)
        events = spark.readStream.schema(rows.schema).parquet(folder)
        S.run_to_end(R.report_event_hours(events, "SELECT event_type, count(*) AS n FROM batch GROUP BY event_type", store, checkpoint))
    last = spark.read.parquet(f"{store}/reports").groupBy("hour").agg(F.max_by("n", "batch_id").alias("n")).collect()
    assert sorted(map(tuple, last)) == [(0, 2), (1, 1)]


def test_words_settle_once(spark):
    from tablekit.streaming.source import stage_table

    def at(seconds):
        return datetime.datetime(2025, 3, 1, 12, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=seconds)

    rows = [(at(i), at(i + 1), "go") for i in range(12)]
    rows += [(at(30), at(180), "go"), (at(31), at(181), "go"), (at(400), at(310), "early"), (at(300), at(900), "x y"), (at(2000), at(2001), "end")]
    staged = stage_table(spark.createDataFrame(rows, "sent_at timestamp, received_at timestamp, value string"), ["received_at"], fresh_path(spark, "words"))
    store = fresh_path(spark, "word-counts")
    S.run_to_end(R.watch_words(staged.stream(rows_per_trigger=4), store, fresh_path(spark, "word-checkpoint")))
    got = {(r.word, r.n, r.late, r.alert) for r in R.words_per_minute(spark, store).collect()}
    assert got == {("go", 13, 1, True), ("early", 1, 0, False), ("x", 0, 1, False), ("y", 0, 1, False), ("end", 1, 0, False)}
    assert R.late_words(spark, store) == 3
    assert [(r.word, r.n) for r in spark.read.parquet(f"{store}/alerts").collect()] == [("go", 13)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    for job, sql in ((R.access_daily_traffic, R.ACCESS_DAILY_TRAFFIC_SQL), (R.event_batch_report, R.EVENT_BATCH_REPORT_SQL), (R.feed_window_alerts, R.FEED_WINDOW_ALERTS_SQL)):
        assert_same(job(spark, root), duck(root, sql))
