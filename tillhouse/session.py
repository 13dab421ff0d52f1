"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Adaptive query execution sizes the output files and splits skewed join keys.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, listing folders and opening files is cheap, while creating a small file costs more
# than writing its data. These settings spread even small reads and writes evenly across cores.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = builder.config(map=merged_settings).getOrCreate()
    context = spark.sparkContext
    if context.master.startswith("local"):
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(context.defaultParallelism)
        }
        for key, value in {**LOCAL_SETTINGS, **shuffle_settings}.items():
            if not context.getConf().contains(key):
                spark.conf.set(key, value)
    return spark
