"""Checkpoint intermediate tables to shared storage so jobs can recover from executor loss."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.sources.workspace import materialize, tidy_step

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row may hold a megabyte of packed numbers, so use small row groups and check their size often.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "4",
}


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` by writing them to shared storage and reading them back.

    Upstream shuffle files are not needed after the write, so Spark is configured to delete them
    immediately. A job then needs only enough local disk for its largest step, not for all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, **_PARQUET_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with :func:`settle`, computing aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return settle(observed_df), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(rows, rows_written=F.count("*"))
    return checkpointed_df, metrics["rows_written"]


def stored_step(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``compute`` to checkpoint its result (:func:`settle`) and delete intermediate tables."""
    return tidy_step(compute, settle)
