"""Streaming queries over the records in a data directory.

Each query processes all available data in a new scratch lake and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillhouse.functions.times import hour_folder
from tillhouse.operators.frames import conform_to_schema
from tillhouse.sources.datasets import load_record_stream, load_table
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import scratch_lake
from tillhouse.streaming import buffers, ingest, monitors, refunds, sales


def ingest_timed_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records as objects of at most 60 seconds and 1 MB, and return the delivery log."""
    lake = scratch_lake(spark)
    buffers.deliver_buffers(
        load_record_stream(spark, data_dir), lake, None
    ).awaitTermination()
    delivered = _read_or_empty(
        buffers.delivery_log(spark, lake), buffers.DELIVERY_SCHEMA
    )
    return delivered.select(
        hour_folder(F.col("buffer_start")).alias("hour_folder"), "*"
    )


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per region, aggregated from the stream."""
    lake = scratch_lake(spark)
    sales.track_region_totals(
        load_record_stream(spark, data_dir), lake
    ).awaitTermination()
    return _read_or_empty(
        sales.region_totals(spark, lake),
        "region string, sale_count bigint, total_sales decimal(22,2), last_arrival timestamp_ntz",
    )


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per region and event-time hour, with a count of late arrivals."""
    lake = scratch_lake(spark)
    sales.track_hourly_sales(
        load_record_stream(spark, data_dir), lake
    ).awaitTermination()
    return _read_or_empty(
        sales.hourly_sales(spark, lake),
        "hour_start timestamp_ntz, region string, sale_count bigint, total_sales decimal(22,2), "
        "late_count bigint",
    )


def stream_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each streamed sale."""
    lake = scratch_lake(spark)
    sales.track_latest_sales(
        load_record_stream(spark, data_dir), lake
    ).awaitTermination()
    return sales.latest_sales(spark, lake)


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds joined to their sales from the prior 24 hours, keeping unmatched refunds."""
    lake = scratch_lake(spark)
    refunds.track_refunds(load_record_stream(spark, data_dir), lake).awaitTermination()
    return refunds.refund_matches(spark, lake)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sliding one-hour windows where a producer's failure rate reached 20%."""
    lake = scratch_lake(spark)
    monitors.watch_failures(
        load_record_stream(spark, data_dir), lake
    ).awaitTermination()
    return _read_or_empty(
        monitors.failure_alerts(spark, lake),
        "producer string, window_start timestamp_ntz, record_count bigint, failed_count bigint, "
        "failure_rate double",
    )


def stream_producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's activity sessions. Outages appear as gaps between sessions."""
    lake = scratch_lake(spark)
    monitors.watch_activity(
        load_record_stream(spark, data_dir), lake
    ).awaitTermination()
    return monitors.producer_sessions(spark, lake)


def stream_unregistered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys sent by producers that are not registered in the catalog."""
    lake = scratch_lake(spark)
    catalog = load_table(spark, data_dir, "catalog_columns")
    monitors.watch_keys(
        load_record_stream(spark, data_dir), catalog, lake
    ).awaitTermination()
    return _read_or_empty(
        monitors.unregistered_keys(spark, lake),
        "producer string, column_name string, record_count bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz",
    )


def _read_or_empty(table: ParquetTable, schema: str) -> DataFrame:
    """Read a stream's output table, conformed to ``schema``.

    If the stream had no records, the table does not exist and the result is empty.
    """
    return conform_to_schema(table.read(if_missing=schema), schema)
