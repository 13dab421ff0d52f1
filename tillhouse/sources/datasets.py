"""Load exported tables from a data directory of ``<name>.parquet`` files or subdirectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake import Lake
from tillhouse.sources.curated import append_curated
from tillhouse.sources.files import file_stream_reader
from tillhouse.sources.raw_zone import land_raw
from tillhouse.sources.records import ENVELOPE_SCHEMA
from tillhouse.sources.workspace import scratch_lake

_FILES_PER_CORE = 16
_MIN_LINES_PER_FILE = 4096


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stream_records`` table as a streaming DataFrame."""
    # File streams require a directory or a glob, and this glob also matches a single file.
    pattern = table_path(data_dir, "{stream_records}")
    return file_stream_reader(spark).schema(ENVELOPE_SCHEMA).parquet(pattern)


def restore_raw_lines(lines: DataFrame, path: str) -> None:
    """Write exported lines to a raw zone, in enough files for a peak hour to use every core."""
    target_files = _FILES_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    land_raw(
        lines,
        path,
        rows_per_file=max(_MIN_LINES_PER_FILE, lines.count() // target_files),
    )


def load_lake(
    spark: SparkSession, data_dir: str, raw: bool = False, curated: bool = False
) -> Lake:
    """Create a scratch lake, optionally seeded from ``raw_lines``, ``curated_sales`` or both."""
    lake = scratch_lake(spark)
    if raw:
        restore_raw_lines(load_table(spark, data_dir, "raw_lines"), lake.raw)
    if curated:
        append_curated(load_table(spark, data_dir, "curated_sales"), lake.sales)
    return lake
