"""Audits of producer payloads and ingestion results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let
from tillhouse.functions.fields import make_text_getter
from tillhouse.functions.payloads import decode_payload
from tillhouse.functions.strict_json import extract_raw_keys, deduplicate_keys
from tillhouse.functions.times import hour_folder
from tillhouse.lake import Lake
from tillhouse.operators.events import line_fields, read_fields
from tillhouse.operators.records import DROPPED, FAILED, OK, classify_records
from tillhouse.plans.dead_letters import read_unresolved_dead_letters
from tillhouse.sources.raw_zone import read_raw_lines


def compute_ingest_counts(records: DataFrame) -> DataFrame:
    """Count records by ingestion result, plus redeliveries, per producer and arrival hour."""
    result = F.col("result")
    return (
        classify_records(records)
        .groupBy("producer", hour_folder(F.col("arrival_ts")).alias("hour_folder"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(result == OK).alias("ok_count"),
            F.count_if(result == DROPPED).alias("dropped_count"),
            F.count_if(result == FAILED).alias("failed_count"),
            (F.count("*") - F.count_distinct("record_id")).alias("redelivered_count"),
        )
    )


def read_ingested_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all ingested records, with one row per raw line or unresolved dead letter."""
    lines = read_raw_lines(spark, lake.raw)
    fields = {
        "id": make_text_getter("id"),
        "region": make_text_getter("region"),
        "key_count": F.size,
    }
    raw_records = lines.select(
        F.lit("raw").alias("zone"), "hour_folder", read_fields(line_fields(), **fields)
    )
    dead_letters = read_unresolved_dead_letters(spark, lake).select(
        F.lit("dead_letter").alias("zone"),
        hour_folder(F.col("arrival_ts")).alias("hour_folder"),
        "record_id",
        "data",
    )
    return raw_records.unionByName(dead_letters, allowMissingColumns=True)


def count_key_variants(records: DataFrame) -> DataFrame:
    """Count records and overwritten values per producer and top-level key variant.

    A value is overwritten when a later key in the same record differs only in case.
    """
    keys = extract_raw_keys(decode_payload(F.col("data")))
    return (
        records.filter(F.col("record_id").isNotNull())
        .select("producer", F.inline(let(keys, _flag_overwritten_keys)))
        .groupBy("producer", "spelling")
        .agg(
            F.lower("spelling").alias("column_name"),
            F.count("*").alias("record_count"),
            F.count_if("lost").alias("overridden_count"),
        )
    )


def _flag_overwritten_keys(keys: Column) -> Column:
    """Return each distinct key as ``spelling``, with ``lost`` set if its value is overwritten."""

    def build_flags(dropped: Column) -> Column:
        return F.transform(
            F.array_distinct(keys),
            lambda k: F.struct(
                k.alias("spelling"), F.array_contains(dropped, k).alias("lost")
            ),
        )

    return let(F.array_except(keys, deduplicate_keys(keys)), build_flags)
