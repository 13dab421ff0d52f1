"""Queries that run the batch jobs over the tables in a data directory.

Each query loads its inputs into a scratch lake, runs its job and returns the stored result.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillhouse.functions.fields import sale_amount, make_text_getter
from tillhouse.operators.events import line_fields, read_fields
from tillhouse.operators.frames import conform_to_schema, small_frame
from tillhouse.operators.records import FAILED, record_outcomes, route_failed_records
from tillhouse.plans import dead_letters, retention, validation
from tillhouse.plans.responses import read_responses, write_responses
from tillhouse.sources.curated import CORE_SCHEMA, CuratedTable, scan_curated
from tillhouse.sources.datasets import load_lake, load_table, table_path
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import scratch_folder, scratch_lake

DECLARED_SCHEMA = (
    "id string, region string, quantity bigint, gift boolean, event_time timestamp_ntz"
)


def transform_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response for each batch and return its records, numbered in input order."""
    path = scratch_folder(spark)
    write_responses(load_table(spark, data_dir, "record_batches"), path)
    return read_responses(spark, path)


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records by result and return each failed record with its failure reason."""
    records = load_table(spark, data_dir, "stream_records")
    routed = dead_letters.route_records(records, scratch_folder(spark)).read()
    return routed.filter(F.col("result") == FAILED).select(
        "record_id", "producer", "data", "reason"
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the failed records and return the recovered sale events."""
    lake = scratch_lake(spark)
    routed = route_failed_records(
        record_outcomes(load_table(spark, data_dir, "stream_records"))
    )
    ParquetTable(spark, lake.dead_letters).append(routed.failed)
    dead_letters.replay_dead_letters(spark, lake)
    events = dead_letters.recovered_events(spark, lake)
    fields = {
        "id": make_text_getter("id"),
        "region": make_text_getter("region"),
        "sales": sale_amount,
    }
    return events.select("record_id", "event_no", read_fields(line_fields(), **fields))


def validate_raw_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw lines against catalog types, quarantine failures and return all statuses."""
    valid_path = scratch_folder(spark)
    quarantine_path = scratch_lake(spark).quarantine
    lines, catalog = (
        load_table(spark, data_dir, t) for t in ("raw_lines", "catalog_columns")
    )
    validation.validate_lines(lines, catalog, valid_path, quarantine_path)
    valid_lines = (
        ParquetTable(spark, valid_path)
        .read()
        .withColumn("status", F.lit(validation.VALID))
    )
    all_lines = (
        ParquetTable(spark, quarantine_path)
        .read()
        .unionByName(valid_lines, allowMissingColumns=True)
    )
    return all_lines.select("object_key", "line_no", "status", "bad_columns")
