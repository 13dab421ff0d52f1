"""Audit queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import curated, objects, stream
from tillhouse.sources.datasets import load_table


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, dropped, failed and redelivered records per producer and hour."""
    return stream.compute_ingest_counts(load_table(spark, data_dir, "stream_records"))


def payload_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload key variants per producer and how often lowercasing overwrites a value."""
    return stream.count_key_variants(load_table(spark, data_dir, "stream_records"))


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects, lines, bytes and late deliveries per hourly partition."""
    return objects.compute_hourly_inventory(load_table(spark, data_dir, "raw_lines"))


def redelivered_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects that were redelivered under another key and would be curated twice."""
    return objects.find_redelivered_objects(load_table(spark, data_dir, "raw_lines"))


def profile_curated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null, distinct and length statistics for every curated column."""
    return curated.profile_columns(load_table(spark, data_dir, "curated_sales"))


def late_sales_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, missing-timestamp and future-dated sales in each nightly load."""
    return curated.summarize_lateness_by_load(
        load_table(spark, data_dir, "curated_sales")
    )


def merge_region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map regions that differ only in case or surrounding spaces to a canonical name and total."""
    return curated.canonicalize_regions(load_table(spark, data_dir, "curated_sales"))


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts over 20 times their product's median, such as decimal point errors."""
    return curated.find_outliers(load_table(spark, data_dir, "curated_sales"))
