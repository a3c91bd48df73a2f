"""Streaming jobs that keep tables of counts up to date without engine state.

Every micro-batch adds up its own rows and writes the sums to a folder of its
own, so a batch that runs again after a failure replaces what it wrote before.
Whoever reads the table sums over the folders. Late rows need no special care,
and nothing has to stay in memory between batches.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.functions.text import words_space_tab
from tablekit.functions.time import utc_date
from tablekit.session import fresh_path, read_table
from tablekit.sources.logs import ACCESS_LINE, scan_access
from tablekit.streaming import sinks as S
from tablekit.streaming.source import stage_table


def _prepared(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table of batch folders below ``path``, which may still be empty."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/batch_id=-1")
    return spark.read.schema(schema + ", batch_id long").parquet(path)


# ------------------------------------------------------------------ files added to a folder

_TRAFFIC = "day date, ip string, requests long, errors long, bytes long"


def follow_access_files(spark: SparkSession, folder: str, store: str, checkpoint: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Follow a folder to which server log files are added.

    Each file is taken up once, also across restarts with the same
    ``checkpoint``. Requests are summed by day and address in ``{store}/traffic``;
    lines that don't parse go to ``{store}/set-aside`` with the reason.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        scan = scan_access(batch.persist(), "value")
        sums = scan.rows.groupBy(utc_date("ts").alias("day"), "ip").agg(
            F.count("*").alias("requests"), F.count_if(F.col("status") != 200).alias("errors"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
        sums.write.mode("overwrite").parquet(f"{store}/traffic/batch_id={batch_id}")
        scan.rejects.write.mode("overwrite").parquet(f"{store}/set-aside/batch_id={batch_id}")
        batch.unpersist()

    lines = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(folder)
    return lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).start()


def daily_traffic(spark: SparkSession, store: str) -> DataFrame:
    """Requests, different addresses, errors and bytes of each day so far."""
    sums = spark.read.schema(_TRAFFIC).parquet(f"{store}/traffic").groupBy("day", "ip").agg(*(F.sum(c).alias(c) for c in ("requests", "errors", "bytes")))
    return sums.groupBy("day").agg(F.sum("requests").alias("requests"), F.count("*").alias("addresses"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes"))


def access_daily_traffic(spark: SparkSession, root: str, parts: int = 2) -> DataFrame:
    """Daily traffic totals after the server log has arrived as text files in a
    followed folder, with a restart before each further part of them."""
    folder, store, checkpoint = (fresh_path(spark, f"access-{n}") for n in ("files", "totals", "checkpoint"))
    _prepared(spark, f"{store}/traffic", _TRAFFIC)
    lines = read_table(spark, root, "access_lines").select(F.coalesce("line", F.lit("")).alias("line"))
    for part in range(parts):
        lines.where(F.pmod(F.xxhash64("line"), F.lit(parts)) == part).write.mode("append").text(folder)
        S.run_to_end(follow_access_files(spark, folder, store, checkpoint))
    return daily_traffic(spark, store)


_ACCESS_SQL_RE = ACCESS_LINE.replace("'", "''")

ACCESS_DAILY_TRAFFIC_SQL = f"""
WITH p AS (
  SELECT try_strptime(regexp_extract(line, '{_ACCESS_SQL_RE}', 4), '%d/%b/%Y:%H:%M:%S %z') AS ts,
         regexp_extract(line, '{_ACCESS_SQL_RE}', 1) AS ip, regexp_extract(line, '{_ACCESS_SQL_RE}', 6) AS status,
         TRY_CAST(regexp_extract(line, '{_ACCESS_SQL_RE}', 7) AS BIGINT) AS bytes
  FROM access_lines WHERE regexp_matches(line, '{_ACCESS_SQL_RE}'))
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests, count(DISTINCT ip) AS addresses,
       count(*) FILTER (status <> '200') AS errors, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
FROM p WHERE ts IS NOT NULL GROUP BY 1
"""


# ------------------------------------------------------------------ SQL on each batch

EVENT_REPORT = "SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users, sum(value) AS value FROM batch GROUP BY event_type"


def report_per_hour(rows: DataFrame, report: str) -> DataFrame:
    """Run the SQL text ``report`` on the rows of each ``hour`` by themselves. It
    sees them as the table ``batch``. All hours run as one distributed query."""
    return rows.sparkSession.sql(
        f"""SELECT h.hour, r.* FROM (SELECT DISTINCT hour FROM {{rows}}) h,
            LATERAL (WITH batch AS (SELECT * FROM {{rows}} e WHERE e.hour = h.hour) SELECT * FROM ({report})) r""", rows=rows)


def report_event_hours(events: DataFrame, report: str, store: str, checkpoint: str) -> StreamingQuery:
    """Run ``report`` on every hour of a stream of events with a time ``ts``.

    When further rows of an hour arrive, its report is run again over all of them
    and replaces the one before; other hours aren't read.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / 3600).cast("int")
        # Written by hour, so that reading one hour again leaves the others alone.
        batch.where("ts is not null").withColumn("hour", hour).write.mode("overwrite").partitionBy("hour").parquet(f"{store}/rows/batch_id={batch_id}")
        rows = batch.sparkSession.read.schema(batch.withColumn("hour", hour).schema.add("batch_id", "long")).parquet(f"{store}/rows")
        new = rows.where(F.col("batch_id") == batch_id).select("hour").distinct()
        touched = rows.where(F.col("batch_id") <= batch_id).join(new, "hour", "left_semi").drop("batch_id")
        report_per_hour(touched, report).write.mode("overwrite").parquet(f"{store}/reports/batch_id={batch_id}")

    return events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).start()


def event_batch_report(spark: SparkSession, root: str, report: str = EVENT_REPORT) -> DataFrame:
    """An analyst's SQL report on each hour of the event stream."""
    path, store = f"{root.rstrip('/')}/events.parquet", fresh_path(spark, "event-reports")
    # Written as a pattern, the path may also name a single file.
    events = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{root.rstrip('/')}/{{events}}.parquet")
    S.run_to_end(report_event_hours(events, report, store, fresh_path(spark, "event-reports-checkpoint")))
    found = spark.read.parquet(f"{store}/reports")
    latest = found.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
    return found.join(latest, ["hour", "batch_id"]).drop("batch_id").withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600))


EVENT_BATCH_REPORT_SQL = """
SELECT date_trunc('hour', ts) AS hour, event_type, count(*) AS events, count(DISTINCT user_id) AS users, sum(value) AS value
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------------ words per minute, with late ones

MINUTE = 60_000_000
_WORDS = "minute long, word string, n long, late long"
_CLOCK = "clock long"


def watch_words(lines: DataFrame, store: str, checkpoint: str, grace: int = 2 * MINUTE, often: int = 10) -> StreamingQuery:
    """Count the words of ``lines`` (``sent_at, received_at, value``) per minute of
    sending, apart from those received more than ``grace`` microseconds after the minute's end.

    A minute is settled once a line received later than that has arrived: its
    words that came ``often`` or more go to ``{store}/alerts`` then, once.
    Lines have to come in the order they were received in.
    """
    spark = lines.sparkSession
    counts, clocks = _prepared(spark, f"{store}/words", _WORDS), _prepared(spark, f"{store}/clocks", _CLOCK)

    def add(batch: DataFrame, batch_id: int) -> None:
        minute = F.floor(F.unix_micros("sent_at") / MINUTE)
        late = F.unix_micros("received_at") > (minute + 1) * MINUTE + grace
        words = batch.select(minute.alias("minute"), late.alias("late"), F.explode(words_space_tab("value")).alias("word"))
        sums = words.groupBy("minute", "word").agg(F.count_if(~F.col("late")).alias("n"), F.count_if("late").alias("late"))
        sums.write.mode("overwrite").parquet(f"{store}/words/batch_id={batch_id}")
        batch.agg(F.max(F.unix_micros("received_at")).alias("clock")).write.mode("overwrite").parquet(f"{store}/clocks/batch_id={batch_id}")
        seen = functools.partial(spark.read.schema(clocks.schema).parquet, f"{store}/clocks")
        before, now = seen().agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.max(F.when(F.col("batch_id") <= batch_id, F.col("clock")))).first()
        ends = (F.col("minute") + 1) * MINUTE + grace
        settled = spark.read.schema(counts.schema).parquet(f"{store}/words").where((F.col("batch_id") <= batch_id) & (ends < F.lit(now)))
        if before is not None:
            settled = settled.where(ends >= before)
        alerts = settled.groupBy("minute", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= often)
        alerts.write.mode("overwrite").parquet(f"{store}/alerts/batch_id={batch_id}")

    return lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).start()


def words_per_minute(spark: SparkSession, store: str, often: int = 10) -> DataFrame:
    """Each minute's words so far: ``n`` in time, ``late`` ones, and whether they came ``often``."""
    counts = spark.read.schema(_WORDS).parquet(f"{store}/words").groupBy("minute", "word").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    return counts.select(F.timestamp_seconds(F.col("minute") * 60).alias("window_start"), "word", "n", "late", (F.col("n") >= often).alias("alert"))


def late_words(spark: SparkSession, store: str) -> int:
    """How many words came too late so far."""
    return spark.read.schema(_WORDS).parquet(f"{store}/words").agg(F.coalesce(F.sum("late"), F.lit(0)).alias("n")).first().n


def feed_window_alerts(spark: SparkSession, root: str, least_per_trigger: int = 50_000) -> DataFrame:
    """Words per minute over the relayed lines, with alerts for frequent ones and late ones apart."""
    lines = read_table(spark, root, "relay_lines", ["sent_at", "received_at", "value"])
    store = fresh_path(spark, "relay-words")
    stream = stage_table(lines, ["received_at"], fresh_path(spark, "relay-staged")).stream(least_per_trigger=least_per_trigger)
    S.run_to_end(watch_words(stream, store, fresh_path(spark, "relay-checkpoint")))
    return words_per_minute(spark, store)


FEED_WINDOW_ALERTS_SQL = """
WITH w AS (SELECT date_trunc('minute', sent_at) AS window_start, received_at, unnest(string_split_regex(value, '[ \t]')) AS word FROM relay_lines),
c AS (SELECT window_start, word, count(*) FILTER (received_at <= window_start + INTERVAL 3 MINUTE) AS n,
             count(*) FILTER (received_at > window_start + INTERVAL 3 MINUTE) AS late
      FROM w WHERE word <> '' GROUP BY 1, 2)
SELECT *, n >= 10 AS alert FROM c
"""
