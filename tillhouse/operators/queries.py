"""Record normalization queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import batches, events, records
from tillhouse.sources.datasets import load_table


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's payload to text and flag blank or undecodable payloads."""
    decoded = records.decode_payloads(load_table(spark, data_dir, "stream_records"))
    return records.flag_blank_payloads(decoded).select("record_id", "state", "payload")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each record's payload keys and mark it Ok, Dropped or ProcessingFailed."""
    normalized = records.normalize_records(
        load_table(spark, data_dir, "stream_records")
    )
    return normalized.select("record_id", "result", "key_list", "data")


def flatten_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of each Ok record, so keys outside any schema can be queried."""
    return events.flatten_fields(load_table(spark, data_dir, "stream_records"))


def collapse_retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final result of each batched record and whether it exhausted its retries."""
    return batches.collapse_retries(load_table(spark, data_dir, "record_batches"))
