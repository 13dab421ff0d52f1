"""Deliver the stream as small raw objects, for consumers that expect a time and size limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import floor_time
from tillhouse.lake import Lake
from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.raw_zone import land_raw
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import cached, materialize
from tillhouse.streaming.ingest import INGEST_INTERVAL_SECONDS, ingest_stream

MAX_OBJECT_BYTES = 1024 * 1024

DELIVERY_SCHEMA = (
    "buffer_start timestamp_ntz, first_arrival timestamp_ntz, last_arrival timestamp_ntz, "
    "record_count int, size_bytes int, flush_reason string"
)

# A high-volume minute is salted into buckets ("lanes") of about this many objects, which are
# packed in parallel.
_OBJECTS_PER_LANE = 16


def fill_buffers(lines: DataFrame, max_bytes: int = MAX_OBJECT_BYTES) -> DataFrame:
    """Pack lines into objects, each limited to a one-minute arrival window and ``max_bytes``.

    The flush reason is ``size`` when the next line would not fit, and ``time`` when the window
    ends. An object exceeds the limit only if it holds a single oversized line. Returns one row
    per object, with its lines in ``body``.
    """
    line = F.struct("arrival_ts", "body", (F.octet_length("body") + 1).alias("bytes"))
    arrival_minute = floor_time(F.col("arrival_ts"), 1)
    # Salt by row position so that duplicate records also spread across buckets. Materialize the
    # salt because it is nondeterministic and could change on a task retry.
    salt = F.xxhash64(F.monotonically_increasing_id())
    salted_lines = materialize(
        lines.select(
            arrival_minute.alias("buffer_start"), line.alias("line"), salt.alias("lot")
        )
    )
    bucket_counts = salted_lines.groupBy("buffer_start").agg(
        F.ceil(F.sum("line.bytes") / (max_bytes * _OBJECTS_PER_LANE)).alias("lanes")
    )
    buffers = (
        null_safe_join(salted_lines, materialize(bucket_counts), ["buffer_start"])
        .groupBy("buffer_start", F.pmod("lot", "lanes"))
        .agg(F.sort_array(F.collect_list("line")).alias("lane"))
        .select("buffer_start", F.inline(_split_into_buffers(F.col("lane"), max_bytes)))
        .withColumn("body", F.array_join("lines.body", "\n"))
    )
    return buffers.select(
        "buffer_start",
        F.array_min("lines.arrival_ts").alias("first_arrival"),
        F.array_max("lines.arrival_ts").alias("last_arrival"),
        F.size("lines").alias("record_count"),
        (F.octet_length("body") + 1).alias("size_bytes"),
        F.when(F.col("overflowed") | (F.octet_length("body") + 1 >= max_bytes), "size")
        .otherwise("time")
        .alias("flush_reason"),
        "body",
    )


def delivery_log(spark: SparkSession, lake: Lake) -> ParquetTable:
    """Return the log table, with one row per object written by :func:`deliver_buffers`."""
    return ParquetTable(spark, lake.summary("delivered_objects"))


def deliver_buffers(
    records: DataFrame,
    lake: Lake,
    interval_seconds: float | None = INGEST_INTERVAL_SECONDS,
    max_bytes: int = MAX_OBJECT_BYTES,
) -> StreamingQuery:
    """Start the ingest stream, writing each object from :func:`fill_buffers` to its own file."""

    def write_buffers(lines: DataFrame, raw_path: str, change_id: str | None) -> None:
        with cached(fill_buffers(lines, max_bytes)) as buffers:
            raw_objects = buffers.withColumnRenamed("buffer_start", "arrival_ts")
            land_raw(raw_objects, raw_path, change_id, rows_per_file=1)
            delivery_log(lines.sparkSession, lake).append(
                buffers.drop("body"), change_id
            )

    return ingest_stream(records, lake, interval_seconds, land=write_buffers)


def _split_into_buffers(bucket: Column, max_bytes: int) -> Column:
    """Greedily split a bucket's lines into consecutive buffers, filling each to ``max_bytes``."""

    def make_state(starts: Column, count: Column, size: Column) -> Column:
        return F.struct(starts.alias("starts"), count.alias("seen"), size.alias("used"))

    def add_line(acc: Column, line: Column) -> Column:
        count = acc["seen"] + 1
        size = acc["used"] + line["bytes"]
        flushed = make_state(F.array_append(acc["starts"], count), count, line["bytes"])
        return F.when(size > max_bytes, flushed).otherwise(
            make_state(acc["starts"], count, size)
        )

    def build_buffers(acc: Column) -> Column:
        def slice_buffer(start: Column, i: Column) -> Column:
            next_start = F.get(acc["starts"], i + 1)
            lines = F.slice(
                bucket, start, F.coalesce(next_start, acc["seen"] + 1) - start
            )
            return F.struct(
                lines.alias("lines"), next_start.isNotNull().alias("overflowed")
            )

        return F.transform(acc["starts"], slice_buffer)

    initial_state = make_state(F.array().cast("array<int>"), F.lit(0), F.lit(max_bytes))
    return F.aggregate(bucket, initial_state, add_line, build_buffers)
