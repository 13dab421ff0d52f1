"""Shared scratch storage for intermediate results, so that jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.lake import Lake
from tillhouse.sources.staging import unique_name

# Scratch directories created so far by the innermost active :func:`tidy_step`.
_step_scratch_paths: ContextVar[list[str]] = ContextVar("made_by_step")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/tillhouse-{unique_name()}"


def scratch_lake(spark: SparkSession) -> Lake:
    """Return an empty lake rooted at a new scratch path."""
    return Lake.under(scratch_folder(spark))


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates lineage and gives later steps column pruning and accurate join size estimates.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.options(**parquet_options).parquet(path)
    _step_scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def tidy_step(
    compute: Callable[..., DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> Callable[..., DataFrame]:
    """Wrap ``compute`` to store its result, then delete the intermediate tables it materialized.

    Only directories created by the same call are deleted. On failure they are kept for debugging.
    """

    @wraps(compute)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        scratch_paths: list[str] = []
        token = _step_scratch_paths.set(scratch_paths)
        try:
            df = compute(*args, **kwargs)
        finally:
            _step_scratch_paths.reset(token)
        result_df, spark = store(df), df.sparkSession
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return result_df

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse in the context. Blocks spill to disk and are recomputed if lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
