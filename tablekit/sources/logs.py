"""Readers for raw log tables: tab-separated activity lines, '::'-separated
rating lines and combined-format web server lines.

Each reader parses with built-in expressions and returns a :class:`Scan`: the
typed rows plus the lines set aside with the reason they failed. Both sides
come from one lazily shared parse, so a job that only needs the rows never
pays for the rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.text import split_fields


@dataclass
class Scan:
    """Typed rows and set-aside lines of one parse."""

    tagged: DataFrame
    row_columns: list[str]

    @property
    def rows(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).select(*self.row_columns)

    @property
    def rejects(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNotNull()).select("line", "reason")

    def counts(self) -> DataFrame:
        """One row: valid and invalid line counts, from a single aggregation."""
        return self.tagged.agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        )


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- activity log

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def activity_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split activity lines on tab with every field trimmed; adds ``fields``."""
    return lines.withColumn("fields", split_fields(F.col(line_col), "\t"))


def scan_activity(lines: DataFrame, line_col: str = "line") -> Scan:
    """Typed ``(day date, user, item)`` rows of well-formed activity lines.

    A line is valid with exactly three tab-separated fields after trimming, a
    real calendar date written yyyy-MM-dd first, and non-empty user and item.
    """
    f = F.col("fields")
    day_txt = f[0]
    day = F.when(day_txt.rlike(ISO_DAY), F.try_to_date(day_txt, "yyyy-MM-dd"))
    tagged = activity_fields(lines, line_col).select(
        F.col(line_col).alias("line"),
        day.alias("day"),
        F.when(F.size(f) >= 2, f[1]).alias("user"),
        F.when(F.size(f) >= 3, f[2]).alias("item"),
        _first_failure(
            [
                (F.size(f) == 3, "field count"),
                (day.isNotNull(), "bad date"),
                (f[1] != "", "empty user"),
                (f[2] != "", "empty item"),
            ]
        ).alias("reason"),
    )
    return Scan(tagged, ["day", "user", "item"])


# ---------------------------------------------------------------- ratings

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def scan_ratings(lines: DataFrame, line_col: str = "line") -> Scan:
    """Typed ``(user_id int, movie_id int, rating float, rated_at timestamp)``.

    Fields are split on '::' and trimmed. Three or four fields; integer ids in
    the 32-bit range; a finite decimal rating from 0.5 to 5; an optional
    integer of epoch seconds. Three-field lines have a null ``rated_at``.
    """
    f = F.col("fields")
    n = F.size(f)
    user = F.when(f[0].rlike(_INT), (f[0]).try_cast("int"))
    movie = F.when(f[1].rlike(_INT), (f[1]).try_cast("int"))
    rating = F.when(f[2].rlike(_DECIMAL), (f[2]).try_cast("double"))
    secs = F.when((n == 4) & f[3].rlike(_INT), (f[3]).try_cast("long"))
    tagged = lines.select(F.col(line_col).alias("line")).withColumn(
        "fields", split_fields(F.col("line"), "::")
    ).select(
        "line",
        user.alias("user_id"),
        movie.alias("movie_id"),
        rating.cast("float").alias("rating"),
        F.timestamp_seconds(secs).alias("rated_at"),
        _first_failure(
            [
                ((n == 3) | (n == 4), "field count"),
                (user.isNotNull(), "bad user"),
                (movie.isNotNull(), "bad movie"),
                (rating.isNotNull() & (rating >= 0.5) & (rating <= 5.0), "bad rating"),
                ((n == 3) | secs.isNotNull(), "bad time"),
            ]
        ).alias("reason"),
    )
    return Scan(tagged, ["user_id", "movie_id", "rating", "rated_at"])


def valid_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid rating rows with the rating as a double, for analytics and models."""
    return scan_ratings(lines, line_col).rows.withColumn("rating", F.col("rating").cast("double"))


# ---------------------------------------------------------------- access log

# Combined log format, anchored at the line start; anything after the agent is
# ignored: address, ident, user, [time], "request", status, bytes, "referer", "agent".
ACCESS_LINE = (
    r'^([0-9.]+) (\S+) (\S+) \[([^\]]* [+-][0-9]{4})\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"'
)
_ACCESS_TIME = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"


def access_match(line: Column) -> Column:
    """True when the line parses as a combined-format log line."""
    return F.coalesce(line.rlike(ACCESS_LINE), F.lit(False))


def access_field(line: Column, idx: int) -> Column:
    return F.regexp_extract(line, ACCESS_LINE, idx)


def scan_access(lines: DataFrame, line_col: str = "line") -> Scan:
    """Typed fields of combined-format server log lines.

    ``ts`` is the bracketed local time turned into an instant with its own
    offset. ``user``, ``bytes`` and ``referer`` are null when the field is a
    bare '-'. Lines that do not match, or whose time is not a real instant,
    are set aside.
    """
    line = F.col("line")
    ok = access_match(line)
    raw_time = access_field(line, 4)
    ts = F.when(
        ok & raw_time.rlike(_ACCESS_TIME),
        F.try_to_timestamp(raw_time, F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
    )
    user = access_field(line, 3)
    request = access_field(line, 5)
    raw_bytes = access_field(line, 7)
    referer = access_field(line, 8)
    tagged = lines.select(F.col(line_col).alias("line")).select(
        "line",
        access_field(line, 1).alias("ip"),
        F.when(user != "-", user).alias("user"),
        ts.alias("ts"),
        request.alias("request"),
        F.when(F.instr(request, " ") > 0, F.substring_index(request, " ", 1))
        .otherwise(request)
        .alias("method"),
        access_field(line, 6).cast("int").alias("status"),
        F.when(raw_bytes != "-", (raw_bytes).try_cast("long")).alias("bytes"),
        F.when(referer != "-", referer).alias("referer"),
        access_field(line, 9).alias("agent"),
        _first_failure([(ok, "no match"), (ts.isNotNull(), "bad time")]).alias("reason"),
    )
    return Scan(
        tagged, ["ip", "user", "ts", "request", "method", "status", "bytes", "referer", "agent"]
    )
