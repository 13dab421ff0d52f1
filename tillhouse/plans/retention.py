"""Data retention jobs, run by the lake's owner.

These jobs remove data from the live zones but never delete files. Superseded files are reported by
:func:`list_superseded_folders`, so the owner can purge them with the storage system's own tools.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog.names import CURATED_DB, SALES_TABLE
from tillhouse.functions.expressions import named
from tillhouse.functions.times import to_utc
from tillhouse.lake import Lake
from tillhouse.sources.curated import CuratedTable
from tillhouse.sources.files import FileSystem, is_hidden, list_files, relative_path
from tillhouse.sources.staging import StagedFolder
from tillhouse.sources.table import ParquetTable

ARCHIVE_AFTER = timedelta(days=30)
OBJECT_LINES_SCHEMA = "object_key string, landed_ts timestamp_ntz, arrival_date date, line_no int, body string"

_READERS_PER_CORE = 4


class RawArchive(ParquetTable):
    """Archived raw lines, partitioned by arrival date and stamped with the archive run time."""

    compression = "zstd"
    sorted_by = "object_key"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, partition_by="arrival_date")


def erase_sensitive_columns(
    curated: CuratedTable, catalog: DataFrame, cutoff: date
) -> bool:
    """Null out the columns that ``catalog`` marks as sensitive in rows loaded before ``cutoff``.

    Only files that still contain such values are rewritten. Returns whether any were rewritten.
    """
    is_sales_table = (F.lower("db_name") == CURATED_DB) & (
        F.lower("table_name") == SALES_TABLE
    )
    sensitive_columns = catalog.filter(is_sales_table & F.col("is_sensitive")).select(
        F.lower("column_name")
    )
    sensitive_names = {name for (name,) in sensitive_columns.collect()}
    names = [
        field.name
        for field in curated.schema() or []
        if field.name.lower() in sensitive_names
    ]
    if not names:
        return False
    is_expired = (F.col("load_date") < cutoff).eqNullSafe(True)
    has_sensitive_data = F.array_contains(
        F.array(*(named(name).isNotNull() for name in names)), True
    )
    files = curated.files_holding(lambda df: df.filter(is_expired & has_sensitive_data))
    erased = {name: F.when(~is_expired, named(name)) for name in names}
    return bool(files) and curated.rewrite(
        files, curated.read_files(files).withColumns(erased)
    )


def list_superseded_folders(
    spark: SparkSession, lake: Lake, min_age: timedelta = timedelta()
) -> list[str]:
    """List all folders in the lake whose files were superseded at least ``min_age`` ago.

    Erased values remain in these folders until they are purged. Purging is safe: no job reads
    them, and the record of applied batches is stored outside them.
    """
    table_paths = [lake.raw] + [
        f"{zone}/{name}"
        for zone in (lake.curated, lake.summaries, lake.errors, lake.state)
        for name, is_folder in FileSystem(spark, zone).entries(zone)
        if is_folder and not is_hidden(name)
    ]
    cutoff = datetime.now(UTC) - min_age
    return [
        folder
        for path in table_paths
        for folder in StagedFolder(spark, path).superseded(cutoff)
    ]


def archive_objects(
    spark: SparkSession,
    raw_path: str,
    archive_path: str,
    now: datetime,
    min_age: timedelta = ARCHIVE_AFTER,
) -> int:
    """Move raw files that landed at least ``min_age`` before ``now`` (UTC) to the archive.

    A file is removed from the raw zone only after its lines are archived, and retrying an
    interrupted run does not duplicate them. Returns the number of files moved.
    """
    raw_zone = StagedFolder(spark, raw_path)
    archive = RawArchive(spark, archive_path)
    raw_zone.recover()
    if not raw_zone.files.exists(raw_path):
        return 0
    cutoff = F.lit(now.replace(tzinfo=UTC) - min_age)
    expired = _read_raw_objects(spark, raw_path).filter(
        F.col("modificationTime") <= cutoff
    )
    object_keys = [key for (key,) in expired.select("object_key").collect()]
    if not object_keys:
        return 0
    if archive.schema():
        expired = _exclude_archived_objects(expired, archive)
    archived_ts = F.lit(now.isoformat()).cast("timestamp_ntz")
    archive.append(_explode_lines(expired).withColumn("archived_ts", archived_ts))
    raw_zone.apply(raw_zone.files.make_folder, supersedes=object_keys)
    return len(object_keys)


def read_raw_and_archived_lines(
    spark: SparkSession, raw_path: str, archive_path: str
) -> DataFrame:
    """Read all lines from the archive and the raw zone. Raw lines have a null ``archived_ts``."""
    lines = RawArchive(spark, archive_path).read(
        f"{OBJECT_LINES_SCHEMA}, archived_ts timestamp_ntz"
    )
    if not FileSystem(spark, raw_path).exists(raw_path):
        return lines
    return lines.unionByName(
        _explode_lines(_read_raw_objects(spark, raw_path)), allowMissingColumns=True
    )


def _exclude_archived_objects(objects: DataFrame, archive: RawArchive) -> DataFrame:
    """Exclude files already archived by an interrupted run.

    Checks for overlap first, so file contents only pass through a join when necessary.
    """
    matching_partitions = archive.read().filter(
        archive.could_hold(objects.select("arrival_date"))
    )
    archived = matching_partitions.select("object_key", "landed_ts").distinct()
    if objects.join(archived, archived.columns, "left_semi").count():
        return objects.join(archived, archived.columns, "left_anti")
    return objects


def _read_raw_objects(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the raw files, coalescing so Spark does not start a task for every few small files."""
    key = F.substr(relative_path(spark, raw_path), F.lit(2))
    num_partitions = _READERS_PER_CORE * spark.sparkContext.defaultParallelism
    files = list_files(spark, raw_path).coalesce(num_partitions)
    return files.withColumns(
        {
            "object_key": key,
            "landed_ts": to_utc(F.col("modificationTime")),
            "arrival_date": F.translate(F.substring(key, 1, 10), "/", "-").try_cast(
                "date"
            ),
        }
    )


def _explode_lines(objects: DataFrame) -> DataFrame:
    """Split whole files into numbered lines, preserving line order and any byte-order mark."""
    text = F.regexp_replace(F.col("content").cast("string"), r"\n\z", "")
    numbered = F.posexplode(F.split(text, "\n")).alias("line_no", "body")
    lines = objects.select("object_key", "landed_ts", "arrival_date", numbered)
    return lines.withColumn("line_no", F.col("line_no") + 1)
