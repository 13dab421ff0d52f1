"""Sales tables maintained incrementally from the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.fields import (
    sale_amount,
    sale_region,
    sale_time,
    make_text_getter,
)
from tillhouse.functions.money import total
from tillhouse.functions.times import floor_time, minutes, month_start
from tillhouse.lake import Lake
from tillhouse.operators.events import read_fields, record_fields
from tillhouse.operators.frames import conform_to_schema
from tillhouse.plans.compaction import compact_table
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.table import ParquetTable
from tillhouse.streaming.redeliveries import deduplicating_writer, record_table
from tillhouse.streaming.runner import start_stream

LATE_AFTER_MINUTES = 60

VERSION_SCHEMA = "id string, record_id string, arrival_ts timestamp_ntz, region string, sales decimal(12,2)"
_MAX_VERSIONS_PER_SALE = 1.25

_SALE_FIELDS = {
    "id": make_text_getter("id"),
    "ref_id": make_text_getter("ref_id"),
    "region": sale_region,
    "sales": sale_amount,
    "event_time": sale_time,
}


def extract_sales(records: DataFrame, *fields: str) -> DataFrame:
    """Return the Ok records with the requested ``fields`` added as columns.

    Supported fields are ``id``, ``ref_id``, ``region``, ``sales`` and ``event_time``.
    """
    extractors = {name: _SALE_FIELDS[name] for name in fields}
    return records.select("*", read_fields(record_fields(), **extractors))


def region_totals(spark: SparkSession, lake: Lake) -> ParquetTable:
    return ParquetTable(spark, lake.summary("live_region_totals"))


def track_region_totals(
    records: DataFrame, lake: Lake, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start maintaining :func:`region_totals`. Like the nightly summary, it counts redeliveries."""
    totals = (
        extract_sales(records, "region", "sales")
        .groupBy("region")
        .agg(
            F.count("*").alias("sale_count"),
            total("sales").alias("total_sales"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )

    def write_batch(batch: DataFrame, _change_id: str) -> None:
        region_totals(batch.sparkSession, lake).replace(batch)

    return start_stream(
        totals,
        lake.checkpoint("region_totals"),
        write_batch,
        interval_seconds,
        "complete",
    )


def hourly_sales(spark: SparkSession, lake: Lake) -> ParquetTable:
    return ParquetTable(spark, lake.summary("hourly_sales"), partition_by="sale_month")


def untimed_records(spark: SparkSession, lake: Lake) -> ParquetTable:
    return ParquetTable(spark, f"{lake.errors}/untimed_records")


def track_hourly_sales(
    records: DataFrame, lake: Lake, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start maintaining :func:`hourly_sales`, aggregated by event-time hour.

    Records are deduplicated, and a late record updates its event-time hour no matter how old it
    is. Records without a valid event time are quarantined in :func:`untimed_records`.
    """
    spark = records.sparkSession
    event_time = F.col("event_time")
    hourly_table = hourly_sales(spark, lake)
    quarantine_table = untimed_records(spark, lake)
    dedup_table = record_table(spark, f"{lake.state}/hourly_sales_records")
    sales = extract_sales(records, "region", "sales", "event_time").withColumn(
        "data", F.when(event_time.isNull(), F.col("data"))
    )

    def update_hourly_sales(new_records: DataFrame, change_id: str) -> None:
        is_late = F.col("arrival_ts") > event_time + minutes(LATE_AFTER_MINUTES)
        batch_totals = (
            new_records.filter(event_time.isNotNull())
            .groupBy(floor_time(event_time, 60).alias("hour_start"), "region")
            .agg(
                F.count("*").alias("sale_count"),
                total("sales").alias("total_sales"),
                F.count_if(is_late).alias("late_count"),
            )
        )
        hourly_table.accumulate(
            batch_totals.withColumn("sale_month", month_start(F.col("hour_start"))),
            change_id,
            sale_count=F.sum("sale_count"),
            total_sales=total("total_sales"),
            late_count=F.sum("late_count"),
        )
        rejected_records = new_records.filter(event_time.isNull()).select(
            *records.columns
        )
        set_aside(rejected_records, "no_event_time", quarantine_table.path, change_id)

    return start_stream(
        sales,
        lake.checkpoint("hourly_sales"),
        deduplicating_writer(dedup_table, update_hourly_sales),
        interval_seconds,
        growing=[hourly_table, quarantine_table, dedup_table],
    )


def sale_versions_table(spark: SparkSession, lake: Lake) -> ParquetTable:
    """Return the table behind :func:`latest_sales`. Until compaction, a sale may have many rows."""
    return ParquetTable(spark, f"{lake.curated}/latest_sales")


def latest_sales(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the latest record for each sale id, by arrival time."""
    return _get_latest_versions(
        sale_versions_table(spark, lake).read(if_missing=VERSION_SCHEMA)
    )


def compact_sale_versions(table: ParquetTable) -> bool:
    """Drop superseded versions once there are enough to justify rewriting the table."""
    versions = table.read(if_missing=VERSION_SCHEMA)
    row_count, id_count = versions.agg(
        F.count("*"), F.approx_count_distinct("id")
    ).first()
    return row_count > _MAX_VERSIONS_PER_SALE * id_count and table.replace(
        _get_latest_versions(versions)
    )


def track_latest_sales(
    records: DataFrame, lake: Lake, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start maintaining :func:`latest_sales`. Out-of-order records never replace newer ones.

    Each batch only appends its own latest versions, so its cost does not grow with the table.
    """
    table = sale_versions_table(records.sparkSession, lake)
    return start_stream(
        extract_sales(records, "id", "region", "sales").filter(F.col("id").isNotNull()),
        lake.checkpoint("latest_sales"),
        lambda batch, change_id: table.append(_get_latest_versions(batch), change_id),
        interval_seconds,
        growing=[table],
        tidy=lambda versions: compact_sale_versions(versions)
        or compact_table(versions),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("arrival_ts", "record_id", "region", "sales")).alias(
        "newest"
    )
    return conform_to_schema(
        versions.groupBy("id").agg(latest).select("id", "newest.*"), VERSION_SCHEMA
    )
