"""Match streamed refunds to the sales they reference, regardless of processing order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import format_hour, minutes
from tillhouse.lake import Lake
from tillhouse.operators.frames import conform_to_schema, null_safe_join
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import cached
from tillhouse.streaming.redeliveries import deduplicating_writer, record_table
from tillhouse.streaming.runner import start_stream
from tillhouse.streaming.sales import extract_sales

MATCH_SCHEMA = (
    "refund_record_id string, sale_record_id string, ref_id string, "
    "refund_amount decimal(12,2), sale_amount decimal(12,2)"
)

_REFUND_WINDOW_HOURS = 24
_SALES_PER_LANE = 256


def match_refunds(refunds: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each refund to other records from the prior 24 hours whose ``id`` is its ``ref_id``.

    The join key includes the arrival hour to minimize non-matching candidate pairs. Sales for each
    id and hour are salted into buckets ("lanes") of bounded size to spread hot keys across tasks.
    """
    join_keys = ["ref_id", "arrival_hour"]
    exploded_refunds = refunds.dropna(subset="ref_id").select(
        F.col("record_id").alias("refund_record_id"),
        "ref_id",
        F.col("sales").alias("refund_amount"),
        F.col("arrival_ts").alias("refund_arrival"),
        _explode_arrival_hours(-_REFUND_WINDOW_HOURS, 0),
    )
    candidate_sales = sales.select(
        F.col("record_id").alias("sale_record_id"),
        F.col("id").alias("ref_id"),
        F.col("sales").alias("sale_amount"),
        "arrival_ts",
        "arrival_hour",
    ).join(refunds.select("ref_id"), "ref_id", "left_semi")
    bucket_counts = candidate_sales.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / _SALES_PER_LANE).alias("lanes")
    )
    # A small input can fan out into many pairs, so fix the partition count regardless of its size.
    num_partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            null_safe_join(df, bucket_counts, join_keys)
            .withColumn("lane", salt)
            .drop("lanes")
        )
        return salted.repartition(num_partitions, *join_keys, "lane")

    salted_sales = salt_and_repartition(
        candidate_sales, F.pmod(F.xxhash64("sale_record_id"), "lanes")
    )
    salted_refunds = salt_and_repartition(
        exploded_refunds, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    refund_delay = F.col("refund_arrival") - F.col("arrival_ts")
    pairs = salted_sales.join(salted_refunds, [*join_keys, "lane"]).filter(
        refund_delay.between(minutes(0), minutes(60 * _REFUND_WINDOW_HOURS))
        & (F.col("refund_record_id") != F.col("sale_record_id"))
    )
    return conform_to_schema(pairs, MATCH_SCHEMA)


def track_refunds(
    records: DataFrame, lake: Lake, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start matching refunds, writing each match in the batch that contains its second record.

    Each batch reads only the hourly partitions within a day of its records, filtered to its ids.
    """
    table = _refund_records_table(records.sparkSession, lake)
    matches = _refund_matches_table(records.sparkSession, lake)

    def append_matches(new_records: DataFrame, change_id: str) -> None:
        if table.schema() is None:
            matches.append(match_refunds(new_records, new_records), change_id)
            return
        with cached(_read_match_candidates(table, new_records)) as candidates:
            new_matches = match_refunds(
                new_records, new_records.unionByName(candidates)
            )
            matches.append(
                new_matches.union(match_refunds(candidates, new_records)), change_id
            )

    return start_stream(
        extract_sales(records, "id", "ref_id", "sales").drop("producer", "data"),
        lake.checkpoint("refund_matches"),
        deduplicating_writer(table, append_matches),
        interval_seconds,
        growing=[table, matches],
    )


def refund_matches(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return all matches so far, plus one row with null sale columns per unmatched refund."""
    matches = _refund_matches_table(spark, lake).read(if_missing=MATCH_SCHEMA)
    records = _refund_records_table(spark, lake)
    if records.schema() is None:
        return matches
    refunds = (
        records.read()
        .filter(F.col("ref_id").isNotNull())
        .withColumnsRenamed({"record_id": "refund_record_id", "sales": "refund_amount"})
    )
    matched_ids = matches.select("refund_record_id").distinct()
    return matches.union(
        conform_to_schema(
            refunds.join(matched_ids, "refund_record_id", "left_anti"), MATCH_SCHEMA
        )
    )


def _read_match_candidates(table: ParquetTable, new_records: DataFrame) -> DataFrame:
    """Read stored sales referenced by new refunds, and stored refunds that reference new sales."""

    def read_by_key(
        stored_key: str, batch_key: str, start_offset: int, end_offset: int
    ) -> DataFrame:
        keyed_records = new_records.dropna(subset=batch_key)
        hour_filter = table.could_hold(
            keyed_records.select(_explode_arrival_hours(start_offset, end_offset))
        )
        ids = keyed_records.select(F.col(batch_key).alias(stored_key))
        return table.read().filter(hour_filter).join(ids, stored_key, "left_semi")

    sales = read_by_key("id", "ref_id", -_REFUND_WINDOW_HOURS, 0)
    return sales.unionByName(
        read_by_key("ref_id", "id", 0, _REFUND_WINDOW_HOURS)
    ).distinct()


def _explode_arrival_hours(start_offset: int, end_offset: int) -> Column:
    """Explode a record into one ``arrival_hour`` per hour offset from its arrival, inclusive."""
    offsets = F.sequence(F.lit(start_offset), F.lit(end_offset))
    hours = F.transform(
        offsets, lambda offset: format_hour(F.col("arrival_ts") + minutes(60) * offset)
    )
    return F.explode(hours).alias("arrival_hour")


def _refund_records_table(spark: SparkSession, lake: Lake) -> ParquetTable:
    return record_table(spark, f"{lake.state}/refund_records")


def _refund_matches_table(spark: SparkSession, lake: Lake) -> ParquetTable:
    return ParquetTable(spark, lake.summary("refund_matches"))
