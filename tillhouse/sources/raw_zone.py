"""The raw zone: uncompressed JSON lines partitioned by arrival time as ``YYYY/MM/DD/HH``."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.payloads import BYTE_ORDER_MARK
from tillhouse.functions.times import hour_folder
from tillhouse.operators.frames import empty_frame
from tillhouse.sources.files import (
    NULL_PARTITION,
    FileSystem,
    file_stream_reader,
    list_files,
    relative_path,
)
from tillhouse.sources.staging import StagedFolder

LINE_SCHEMA = "body string, source_file string, hour_folder string"


def escape_leading_bom(body: Column) -> Column:
    """Prepend a newline to lines that start with a byte-order mark (BOM).

    Readers strip a BOM at the start of a file, so the line would otherwise not round-trip.
    """
    escaped = F.when(body.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), body))
    return escaped.otherwise(body).alias("line")


def land_raw(
    lines: DataFrame,
    path: str,
    change_id: str | None = None,
    rows_per_file: int | None = None,
) -> bool:
    """Append each row's ``body`` as a line in the hourly partition for its ``arrival_ts``.

    Passing a ``change_id`` makes the write idempotent. ``rows_per_file`` limits file size; when it
    is 1, each ``body`` is written to its own file.
    """
    zone = StagedFolder(lines.sparkSession, path)
    hour = hour_folder(F.col("arrival_ts"))
    hourly_df = lines.select(hour.alias("hour"), escape_leading_bom(F.col("body")))
    if rows_per_file != 1:
        hourly_df = hourly_df.hint("rebalance", "hour")

    def write(staging_dir: str) -> None:
        writer = hourly_df.write.option("maxRecordsPerFile", rows_per_file or 0)
        writer.partitionBy("hour").text(staging_dir, compression="none")
        moves = {
            f"{staging_dir}/{name}": f"{staging_dir}/{unquote(name.removeprefix('hour='))}"
            for name, is_folder in zone.files.entries(staging_dir)
            if is_folder
        }
        if any(target.endswith(NULL_PARTITION) for target in moves.values()):
            raise ValueError("every raw line needs an arrival_ts")
        for day_dir in {target.rpartition("/")[0] for target in moves.values()}:
            zone.files.make_folder(day_dir)
        for source, target in moves.items():
            zone.files.move(source, target)

    return zone.apply(write, change_id)


def read_raw_lines(
    spark: SparkSession, path: str, day: date | None = None
) -> DataFrame:
    """Read raw lines, optionally for a single arrival day. A missing directory reads as empty."""
    zone = StagedFolder(spark, path)
    zone.recover()
    folder = f"{zone.path}/{day:%Y/%m/%d}" if day else zone.path
    if not zone.files.exists(folder):
        return empty_frame(spark, LINE_SCHEMA)
    return _with_source_location(spark.read.text(folder, recursiveFileLookup=True))


def list_raw_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories that contain files, relative to ``path``."""
    if not FileSystem(spark, path).exists(path):
        return []
    folder = F.regexp_replace(relative_path(spark, path), r"/[^/]*\z", "")
    return sorted(
        name for (name,) in list_files(spark, path).select(folder).distinct().collect()
    )


def stream_raw_lines(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from all hourly partitions under ``path``, processing each file once."""
    FileSystem(spark, path).make_folder(path)
    reader = file_stream_reader(spark, max_bytes_per_batch)
    return _with_source_location(reader.text(path, recursiveFileLookup=True))


def _with_source_location(df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    return df.select(
        F.col("value").alias("body"),
        file_path.alias("source_file"),
        F.substring_index(F.substring_index(file_path, "/", -5), "/", 4).alias(
            "hour_folder"
        ),
    )
