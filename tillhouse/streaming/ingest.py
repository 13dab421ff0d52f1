"""Ingest pushed records into the raw zone."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.lake import Lake
from tillhouse.operators.records import (
    FAILED,
    OK,
    count_results,
    record_outcomes,
    route_failed_records,
)
from tillhouse.sources.raw_zone import land_raw
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import cached
from tillhouse.streaming.runner import start_stream

logger = logging.getLogger(__name__)

INGEST_INTERVAL_SECONDS = 60

# Called with the Ok records, the raw zone path and the change id.
LandingWriter = Callable[[DataFrame, str, str | None], object]


def ingest_batch(
    records: DataFrame,
    lake: Lake,
    change_id: str | None = None,
    land: LandingWriter = land_raw,
) -> dict[str, int]:
    """Write Ok records to the raw zone, dead-letter failed ones and return counts per result."""
    with cached(record_outcomes(records)) as outcomes:
        counts = count_results(outcomes)
        routes = route_failed_records(outcomes)
        if counts[OK]:
            land(routes.ok, lake.raw, change_id)
        if counts[FAILED]:
            ParquetTable(records.sparkSession, lake.dead_letters).append(
                routes.failed, change_id
            )
    return counts


def log_counts(change_id: str, counts: dict[str, int]) -> None:
    logger.info("ingested %s: %s", change_id, counts)


def ingest_stream(
    records: DataFrame,
    lake: Lake,
    interval_seconds: float | None = INGEST_INTERVAL_SECONDS,
    report: Callable[[str, dict[str, int]], object] = log_counts,
    land: LandingWriter = land_raw,
) -> StreamingQuery:
    """Run :func:`ingest_batch` on each micro-batch of a stream, passing its counts to ``report``.

    Records are written exactly once across restarts and batch replays. If ``interval_seconds`` is
    None, the query stops after processing all available data.
    """

    def write_batch(batch: DataFrame, change_id: str) -> None:
        report(change_id, ingest_batch(batch, lake, change_id, land))

    tables = [ParquetTable(records.sparkSession, lake.dead_letters)]
    return start_stream(
        records,
        lake.checkpoint("ingest"),
        write_batch,
        interval_seconds,
        growing=tables,
    )
