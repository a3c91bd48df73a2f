"""A replayable streaming source over a table, read by offset.

A table is *staged* once: rows are ordered by their arrival columns (ties by
file and row position) and written as Parquet files that each hold one sorted
range. The staging is a distributed sort: ranges are numbered in parallel, and
readers shift the numbers by the sizes of the ranges before (one row per range
reaches the driver), which gives contiguous offsets 0..n-1 without another copy.

The :class:`TableReplaySource` streams the staged rows in offset order. Its
offsets are plain row numbers, so a restarted query resumes exactly where its
checkpoint says, with nothing lost or repeated. Each micro-batch is split
into offset ranges read in parallel by executor tasks with PyArrow, which
prunes the files and row groups outside the range.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "table_replay"
ROW_GROUP_BYTES = 8 << 20
#: A replay from the start takes about this many micro-batches at most. Each has
#: a fixed cost, so larger tables get larger micro-batches, not more of them.
MICRO_BATCHES = 20
#: Column of a staged table that orders its rows.
PLACE = "_place"


def stage(df: DataFrame, order_cols: Sequence[str], path: str, rows_per_file: int = 1_000_000) -> list[tuple[int, int]]:
    """Write ``df`` ordered by ``order_cols`` (then file and row position) to
    ``path``, with a ``place`` that counts up within each sorted range and holds the
    range's number above bit 33. Returns the first place and the row count of each range."""
    spark = df.sparkSession
    meta = df.select("*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r")) if _has_metadata(df) else df.select(
        "*", F.lit("").alias("_f"), F.monotonically_increasing_id().alias("_r")
    )
    keys = [*order_cols, "_f", "_r"]
    # The one shuffle and the one copy: range bounds come from sampling, so
    # rows are numbered and counted where they were written.
    ranged = meta.repartitionByRange(*keys).sortWithinPartitions(*keys).select(F.monotonically_increasing_id().alias(PLACE), *df.columns)
    # Small row groups, so that a task reads little besides its own offsets.
    ranged.write.option("maxRecordsPerFile", rows_per_file).option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    written = spark.read.schema(ranged.schema).parquet(path)
    sizes = written.groupBy(F.shiftright(PLACE, 33).alias("range")).count().orderBy("range").collect()
    return [(r["range"] << 33, r["count"]) for r in sizes]


def _has_metadata(df: DataFrame) -> bool:
    try:
        df.select(F.col("_metadata.row_index")).schema
        return True
    except Exception:
        return False


def _normalise_times(table):
    """Timestamps as UTC microseconds, whatever unit the files store."""
    import pyarrow as pa

    fields = [
        pa.field(f.name, pa.timestamp("us", tz="UTC")) if pa.types.is_timestamp(f.type) else f for f in table.schema
    ]
    return table.cast(pa.schema(fields))


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class _ReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.total = int(options["total"])
        self.limit = int(options.get("limit", self.total))
        self.per_trigger = int(options["rows_per_trigger"]) if options.get("rows_per_trigger") else None
        self.per_task = int(options.get("rows_per_task", 100_000))
        self.columns = json.loads(options["columns"])
        self.ranges = json.loads(options["ranges"])
        self.marker_column = options.get("marker_column")
        self.marker_time = options.get("marker_time")
        self.position: int | None = None

    def _markers(self) -> int:
        # Two end markers, each served in its own micro-batch: the first
        # advances the watermark, the second runs a batch that evicts state
        # with it.
        return 2 if self.marker_column and self.limit >= self.total else 0

    def initialOffset(self) -> dict:
        self.position = 0
        return {"offset": 0}

    def latestOffset(self) -> dict:
        data_end = min(self.total, self.limit)
        if self.position is None:
            end = data_end
        elif self.position < data_end:
            end = data_end if self.per_trigger is None else min(data_end, self.position + self.per_trigger)
        elif self.total <= self.position < self.total + self._markers():
            end = self.position + 1
        else:
            end = self.position
        return {"offset": end}

    def partitions(self, start: dict, end: dict):
        s, e = int(start["offset"]), int(end["offset"])
        self.position = e
        return [_Range(a, min(a + self.per_task, e)) for a in range(s, e, self.per_task)] or [_Range(s, s)]

    def read(self, partition: _Range):
        import pyarrow as pa
        import pyarrow.dataset as ds

        if partition.end <= partition.start:
            return iter(())
        dataset = ds.dataset(self.path, format="parquet")
        columns = [c for c in self.columns if c != "offset"]
        parts, before = [dataset.schema.empty_table().select([PLACE, *columns])], 0
        offsets = [pa.array([], pa.int64())]
        for first, size in self.ranges:
            start, end = max(partition.start, before), min(partition.end, before + size)
            if start < end:
                place = ds.field(PLACE)
                cond = (place >= first + start - before) & (place < first + end - before)
                parts.append(dataset.to_table(columns=[PLACE, *columns], filter=cond).sort_by(PLACE))
                offsets.append(pa.array(range(start, end), pa.int64()))
            before += size
        rows = pa.concat_tables(parts).append_column("offset", pa.chunked_array(offsets))
        table = _normalise_times(rows.select(self.columns)).combine_chunks()
        batches = list(table.to_batches())
        for k in range(self._markers()):
            if partition.start <= self.total + k < partition.end:
                batches.append(self._marker(table.schema, self.total + k))
        return iter(batches)

    def _marker(self, schema, offset: int):
        """One row past the data: only its offset and time are set, so it
        advances event time (closing open windows) without adding content."""
        import datetime

        import pyarrow as pa

        when = datetime.datetime.fromisoformat(self.marker_time)
        arrays = []
        for field in schema:
            if field.name == "offset":
                arrays.append(pa.array([offset], type=field.type))
            elif field.name == self.marker_column:
                arrays.append(pa.array([when], type=field.type))
            else:
                arrays.append(pa.nulls(1, type=field.type))
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def commit(self, end: dict) -> None:
        return None


class TableReplaySource(DataSource):
    """``spark.readStream.format("table_replay")`` over a staged table.

    Options: ``path`` (staged folder), ``total`` (rows), ``schema`` (DDL of
    the staged columns), ``columns`` (JSON list in schema order), ``ranges`` (JSON
    list of each sorted range's first place and row count), optional
    ``rows_per_trigger`` (rows admitted per micro-batch on a fresh start),
    ``limit`` (serve offsets below it only) and ``rows_per_task``.
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return self.options["schema"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ReplayReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source with the session. Its classes are shipped by
    value, so the Python processes that plan and read the stream need not
    import this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TableReplaySource)


class Staged:
    """A staged table and how to stream it."""

    def __init__(self, spark: SparkSession, path: str, ranges: list[tuple[int, int]], schema: str, columns: list[str]):
        self.spark, self.path, self.ranges, self.schema, self.columns = spark, path, ranges, schema, columns
        self.total = sum(size for _, size in ranges)

    def stream(
        self,
        rows_per_trigger: int | None = None,
        limit: int | None = None,
        least_per_trigger: int | None = None,
        where: str | None = None,
        end_marker: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Stream the staged rows, in micro-batches of ``rows_per_trigger`` or of
        ``least_per_trigger`` and more, if there would be over ``MICRO_BATCHES``
        of them. ``end_marker=(time_column, iso_time)``
        appends one content-free row at that time after the last row, so
        event-time state (sessions, append-mode windows) closes at the end
        of the input."""
        register(self.spark)
        reader = (
            self.spark.readStream.format(SOURCE_NAME)
            .option("path", self.path)
            .option("total", str(self.total))
            .option("schema", self.schema)
            .option("columns", json.dumps(self.columns))
            .option("ranges", json.dumps(self.ranges))
        )
        if least_per_trigger:
            rows_per_trigger = max(least_per_trigger, -(-self.total // MICRO_BATCHES))
        if rows_per_trigger:
            reader = reader.option("rows_per_trigger", str(rows_per_trigger))
        if limit is not None:
            reader = reader.option("limit", str(limit))
        if end_marker is not None:
            reader = reader.option("marker_column", end_marker[0]).option("marker_time", end_marker[1])
        df = reader.load()
        return df.where(where) if where else df


def stage_table(df: DataFrame, order_cols: Sequence[str], path: str) -> Staged:
    """Stage ``df`` at ``path`` for replay in ``order_cols`` order."""
    ranges = stage(df, order_cols, path)
    fields = [("offset", "bigint"), *[(f.name, f.dataType.simpleString()) for f in df.schema]]
    return Staged(df.sparkSession, path, ranges, ", ".join(f"`{name}` {kind}" for name, kind in fields), [name for name, _ in fields])
