"""Dead-letter routing and replay jobs for records that could not be normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake import Lake
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.records import record_outcomes
from tillhouse.operators.recovery import recover_events
from tillhouse.sources.raw_zone import land_raw
from tillhouse.sources.records import ENVELOPE_SCHEMA
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import cached

DEAD_LETTER_SCHEMA = f"{ENVELOPE_SCHEMA}, reason string"
RECOVERED_SCHEMA = "record_id string, arrival_ts timestamp_ntz, event_no int, body string, replay_no int"


def route_records(records: DataFrame, path: str) -> ParquetTable:
    """Write Ok, dropped and failed records to ``result=<result>`` partitions in a single pass."""
    table = ParquetTable(records.sparkSession, path, partition_by="result")
    table.rewrite([], record_outcomes(records), rebalance=False)
    return table


def recovered_events(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all events recovered by replays."""
    return ParquetTable(spark, lake.recovered_events).read(if_missing=RECOVERED_SCHEMA)


def read_unresolved_dead_letters(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the dead letters that have no recovered events."""
    dead_letters = ParquetTable(spark, lake.dead_letters).read(
        if_missing=DEAD_LETTER_SCHEMA
    )
    resolved_ids = (
        recovered_events(spark, lake).filter(F.col("event_no") == 1).select("record_id")
    )
    return null_safe_join(dead_letters, resolved_ids, ["record_id"], "left_anti")


def replay_dead_letters(spark: SparkSession, lake: Lake) -> int:
    """Recover events from unresolved dead letters and land them in their original arrival hour.

    Events are first stored with the replay number, then written to the raw zone with a change id
    based on that number. This makes the write idempotent and lets the next run finish an
    interrupted replay. Returns the number of newly recovered events.
    """

    def land_replay(replay_no: int) -> None:
        events = recovered_events(spark, lake).filter(F.col("replay_no") == replay_no)
        land_raw(events, lake.raw, change_id=f"replay-{replay_no}")

    last_replay_no = (
        recovered_events(spark, lake).agg(F.max("replay_no")).first()[0] or 0
    )
    if last_replay_no:
        land_replay(last_replay_no)
    unresolved = read_unresolved_dead_letters(spark, lake).filter(
        F.col("record_id").isNotNull()
    )
    deduplicated = unresolved.select("record_id", "arrival_ts", "data").distinct()
    with cached(
        recover_events(deduplicated).withColumn("replay_no", F.lit(last_replay_no + 1))
    ) as events:
        count = events.count()
        if count:
            ParquetTable(spark, lake.recovered_events).append(events)
            land_replay(last_replay_no + 1)
    return count
