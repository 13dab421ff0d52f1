"""Deduplicate an at-least-once stream so that each record is emitted exactly once.

A redelivery matches the original in every column, including arrival time, so it only needs to be
checked against stored records with the same arrival time. This avoids both a watermark, which
cannot handle arbitrarily late duplicates, and an unbounded state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import format_hour
from tillhouse.lake import Lake
from tillhouse.operators.records import classify_records
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import cached
from tillhouse.streaming.runner import BatchWriter, start_stream


def record_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table with one row per ``record_id``, partitioned by arrival hour."""
    return ParquetTable(spark, path, partition_by="arrival_hour")


def deduplicating_writer(
    table: ParquetTable, on_new_records: BatchWriter | None = None
) -> BatchWriter:
    """Return a batch writer that appends only unseen records to a :func:`record_table`.

    ``on_new_records`` is called with those records first. The append runs last, so a retried
    batch sees the same new records until all of its other writes have completed.
    """

    def write_batch(batch: DataFrame, change_id: str) -> None:
        if table.has_applied(change_id):
            return
        deduped = batch.distinct().withColumn(
            "arrival_hour", format_hour(F.col("arrival_ts"))
        )
        with cached(deduped), cached(
            _exclude_stored_records(deduped, table)
        ) as new_records:
            if on_new_records:
                on_new_records(new_records, change_id)
            table.append(new_records, change_id)

    return write_batch


def unique_records(spark: SparkSession, lake: Lake) -> ParquetTable:
    """Return the output table of :func:`drop_redeliveries`."""
    return record_table(spark, f"{lake.curated}/unique_records")


def drop_redeliveries(
    records: DataFrame, lake: Lake, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start appending deduplicated records, each with its normalization ``result``."""
    table = unique_records(records.sparkSession, lake)
    return start_stream(
        classify_records(records),
        lake.checkpoint("unique_records"),
        deduplicating_writer(table),
        interval_seconds,
        growing=[table],
    )


def _exclude_stored_records(batch: DataFrame, table: ParquetTable) -> DataFrame:
    if table.schema() is None:
        return batch
    candidates = table.read().filter(
        table.could_hold(batch.select("arrival_hour", "arrival_ts"))
    )
    # Semi-join the stored records first so that the planner can broadcast a small batch.
    duplicate_ids = candidates.join(batch, "record_id", "left_semi").select("record_id")
    return batch.join(duplicate_ids, "record_id", "left_anti")
