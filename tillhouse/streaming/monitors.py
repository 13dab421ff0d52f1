"""Monitor producers for failure bursts, outages and keys missing from the catalog.

The first two monitors store counts per producer and 15-minute interval in a table. A watermark
would drop late records, and a state store without one would grow unbounded. A table partitioned by
day accepts arbitrarily late records, and each batch reads only the partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog.names import RAW_DB, RAW_TABLE
from tillhouse.functions.times import floor_time, minutes
from tillhouse.lake import Lake
from tillhouse.operators.events import record_fields
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.records import FAILED, classify_records
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import cached
from tillhouse.streaming.runner import start_stream

# A one-hour window raises an alert when it reaches both this failure count and this failure rate.
MIN_FAILURES = 3
MIN_FAILURE_PERCENT = 20

SESSION_GAP_MINUTES = 15

_ACTIVITY_SCHEMA = (
    "producer string, slot timestamp_ntz, day date, "
    "first_arrival timestamp_ntz, last_arrival timestamp_ntz, record_count bigint"
)


def failure_alerts(spark: SparkSession, lake: Lake) -> ParquetTable:
    return ParquetTable(spark, lake.summary("failure_alerts"), partition_by="day")


def watch_failures(
    records: DataFrame, lake: Lake, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start maintaining :func:`failure_alerts` over one-hour windows sliding every 15 minutes.

    An alert is removed when later records bring the window's failure rate below the threshold.
    """
    counts = ParquetTable(
        records.sparkSession, f"{lake.state}/failure_counts", partition_by="day"
    )
    alerts = failure_alerts(records.sparkSession, lake)

    def write_batch(batch: DataFrame, change_id: str) -> None:
        with cached(_sliding_hour_counts(batch)) as batch_counts:
            counts.accumulate(
                batch_counts,
                change_id,
                record_count=F.sum("record_count"),
                failed_count=F.sum("failed_count"),
            )
            day_filter = counts.could_hold(batch_counts.select("day"))
        stale_files = alerts.files_holding(lambda df: df.filter(day_filter))
        alerts.rewrite(
            stale_files,
            _detect_failure_alerts(counts.read().filter(day_filter)),
            change_id,
        )

    classified = classify_records(records).select("producer", "arrival_ts", "result")
    checkpoint = lake.checkpoint("failure_alerts")
    return start_stream(
        classified, checkpoint, write_batch, interval_seconds, growing=[counts]
    )


def watch_activity(
    records: DataFrame, lake: Lake, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start recording when each producer was active, for :func:`producer_sessions`.

    Records in a time slot no longer than the session gap always share a session, so sessionization
    needs only each slot's first and last arrival, regardless of record volume.
    """
    activity = _activity_table(records.sparkSession, lake)

    def write_batch(batch: DataFrame, change_id: str) -> None:
        slot_start = floor_time(F.col("arrival_ts"), SESSION_GAP_MINUTES)
        slot_stats = batch.groupBy("producer", slot_start.alias("slot")).agg(
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
            F.count("*").alias("record_count"),
        )
        activity.accumulate(
            slot_stats.withColumn("day", F.col("slot").cast("date")),
            change_id,
            first_arrival=F.min("first_arrival"),
            last_arrival=F.max("last_arrival"),
            record_count=F.sum("record_count"),
        )

    arrivals = records.select("producer", "arrival_ts")
    checkpoint = lake.checkpoint("producer_activity")
    return start_stream(
        arrivals, checkpoint, write_batch, interval_seconds, growing=[activity]
    )


def producer_sessions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each producer's activity sessions, including those still open."""
    producer_window = Window.partitionBy("producer").orderBy("slot")
    gap = F.col("first_arrival") - F.lag("last_arrival").over(producer_window)
    return (
        _activity_table(spark, lake)
        .read(if_missing=_ACTIVITY_SCHEMA)
        .withColumn("after_gap", gap > minutes(SESSION_GAP_MINUTES))
        .withColumn("session", F.count_if("after_gap").over(producer_window))
        .groupBy("producer", "session")
        .agg(
            F.min("first_arrival").alias("session_start"),
            F.max("last_arrival").alias("session_end"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("session")
    )


def unregistered_keys(spark: SparkSession, lake: Lake) -> ParquetTable:
    return ParquetTable(spark, lake.summary("unregistered_keys"))


def watch_keys(
    records: DataFrame,
    catalog: DataFrame,
    lake: Lake,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start maintaining :func:`unregistered_keys`: keys not in the raw schema, per producer."""
    raw_columns = catalog.filter(
        (F.col("db_name") == RAW_DB) & (F.col("table_name") == RAW_TABLE)
    )
    payload_key = F.explode(F.map_keys(record_fields()))
    unregistered_stats = (
        records.select("producer", "arrival_ts", payload_key.alias("column_name"))
        .join(
            raw_columns.select(F.lower("column_name").alias("column_name")),
            "column_name",
            "left_anti",
        )
        .groupBy("producer", "column_name")
        .agg(
            F.count("*").alias("record_count"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )
    keys = ["producer", "column_name"]

    def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
        return null_safe_join(
            target, updates.select(*keys), keys, "left_anti"
        ).unionByName(updates)

    def write_batch(updates: DataFrame, _change_id: str) -> None:
        unregistered_keys(updates.sparkSession, lake).merge(updates, keys, upsert)

    checkpoint = lake.checkpoint("unregistered_keys")
    return start_stream(
        unregistered_stats, checkpoint, write_batch, interval_seconds, "update"
    )


def _activity_table(spark: SparkSession, lake: Lake) -> ParquetTable:
    return ParquetTable(spark, f"{lake.state}/producer_activity", partition_by="day")


def _sliding_hour_counts(classified: DataFrame) -> DataFrame:
    """Count records and failures per producer and sliding one-hour window.

    Pre-aggregates by quarter hour so that only the counts are expanded into four windows each.
    """
    quarter_hour = floor_time(F.col("arrival_ts"), 15)
    partial_counts = classified.groupBy("producer", quarter_hour.alias("quarter")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("result") == FAILED).alias("failures"),
    )
    window_start = F.col("window.start")
    return (
        partial_counts.groupBy("producer", F.window("quarter", "1 hour", "15 minutes"))
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("failures").alias("failed_count"),
        )
        .withColumns({"window_start": window_start, "day": window_start.cast("date")})
        .drop("window")
    )


def _detect_failure_alerts(counts: DataFrame) -> DataFrame:
    failed = F.col("failed_count")
    total = F.col("record_count")
    should_alert = (failed >= MIN_FAILURES) & (
        failed * 100 >= total * MIN_FAILURE_PERCENT
    )
    return counts.filter(should_alert).withColumn("failure_rate", failed / total)
