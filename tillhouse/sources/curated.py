"""Curated sales and summary tables that refresh their catalog entries on write."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.catalog.names import CURATED_DB, SALES_TABLE, SUMMARY_TABLE
from tillhouse.functions.expressions import quote_name
from tillhouse.operators.frames import as_schema
from tillhouse.sources.files import NULL_PARTITION
from tillhouse.sources.registry import CatalogEntry
from tillhouse.sources.staging import unique_name
from tillhouse.sources.table import ParquetTable

# Columns common to every curated table.
CORE_SCHEMA = "id string, region string, sales decimal(12,2)"

SUMMARY_SCHEMA = "region string, total_sales decimal(22,2)"

# Column that stores the original region when the partition value is hashed; null otherwise.
REGION_TEXT = "_region_text"
_DIGEST_PREFIX = "~sha256-"
_IS_HASHED_REGION = f"startswith(region, '{_DIGEST_PREFIX}') <=> true"

# Maximum size of the value in a ``region=<value>`` directory name on common file systems, and the
# characters that are percent-encoded there (three bytes each).
_MAX_FOLDER_NAME_BYTES = 248
_ESCAPED_IN_FOLDERS = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


class CuratedTable(ParquetTable):
    """Sales table partitioned by region, with separate files per arrival date, sorted by id.

    Regions that are not valid partition directory names are hashed on write and restored on read.
    """

    files_per = "arrival_date"
    sorted_by = "id"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, partition_by="region")

    def register(self) -> None:
        """Register the table as ``curated_db.sales`` with its current schema and partitions.

        If any region is hashed, that name becomes a view over the ``sales_files`` table.
        """
        stored = self.schema()
        has_hashes = self._has_stand_ins()
        schema = (
            _with_region_text(stored)
            if has_hashes
            else stored or as_schema(CORE_SCHEMA)
        )
        entry = self._entry(f"{SALES_TABLE}_files" if has_hashes else SALES_TABLE)
        entry.define_table(f"({schema.toDDL()}) USING parquet PARTITIONED BY (region)")
        if stored:
            self.spark.sql(f"REPAIR TABLE {entry.name} SYNC PARTITIONS")
        if has_hashes:
            cols = ", ".join(
                quote_name(name) for name in stored.names if name != "region"
            )
            self._entry(SALES_TABLE).define_view(
                f"SELECT {cols}, region FROM {entry.name} WHERE NOT {_IS_HASHED_REGION} UNION ALL "
                f"SELECT {cols}, {REGION_TEXT} FROM {entry.name} WHERE {_IS_HASHED_REGION}"
            )

    def _entry(self, name: str) -> CatalogEntry:
        return CatalogEntry(self.spark, CURATED_DB, name, self.path)

    def refresh_catalog(self) -> None:
        if self._entry(SALES_TABLE).exists():
            self.register()

    def _has_stand_ins(self) -> bool:
        return bool(self._files.entries(self.path, f"region={_DIGEST_PREFIX}*"))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if df.schema["region"].dataType != StringType():
            return df
        region = F.col("region")
        unsafe_region = F.when(_needs_hashing(region), region)
        partition = F.coalesce(
            F.concat(F.lit(_DIGEST_PREFIX), F.sha2(unsafe_region, 256)), region
        )
        return df.withColumns({"region": partition, REGION_TEXT: unsafe_region})

    def _scan(
        self, schema: StructType, paths: Sequence[str], *extra_cols: Column
    ) -> DataFrame:
        if not self._has_stand_ins():
            return super()._scan(schema, paths, *extra_cols)
        # Union two scans so that filters on region still get partition pruning.
        df = super()._scan(_with_region_text(schema), paths, *extra_cols)
        restored_df = df.filter(_IS_HASHED_REGION).withColumn(
            "region", F.col(REGION_TEXT)
        )
        return (
            df.filter(f"NOT {_IS_HASHED_REGION}").union(restored_df).drop(REGION_TEXT)
        )


class SummaryTable(ParquetTable):
    """Summary table that is overwritten in full.

    The catalog points to an immutable snapshot under ``_versions/`` and switches only when the next
    one is complete, so overwrites are atomic for SQL readers even if a job fails midway.
    """

    def register(self) -> None:
        """Register the table as ``curated_db.daily_sales_summary``."""
        schema = self.schema()
        ddl = f"({schema.toDDL() if schema else SUMMARY_SCHEMA}) USING parquet"
        self._entry().define_table(ddl, self._current_version() if schema else "")

    def _entry(self) -> CatalogEntry:
        return CatalogEntry(self.spark, CURATED_DB, SUMMARY_TABLE, self.path)

    def refresh_catalog(self) -> None:
        if self._entry().exists():
            self.register()

    def _current_version(self) -> str:
        version = (
            f"_versions/{sha256(repr(self.data_files()).encode()).hexdigest()[:16]}"
        )
        if not self._files.exists(f"{self.path}/{version}"):
            temp_path = f"{self.path}/_versions/draft-{unique_name()}"
            self.read().write.parquet(temp_path)
            self._files.move(temp_path, f"{self.path}/{version}")
        return version


def open_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open an existing table, as a :class:`CuratedTable` if it is partitioned by region."""
    table = ParquetTable.open(spark, path)
    return CuratedTable(spark, path) if table.partition_by == "region" else table


def scan_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read all curated rows with a unified schema and ``region`` as a string.

    A missing table reads as empty. Null and empty regions share a partition and both read as null.
    """
    return CuratedTable(spark, path).read(if_missing=CORE_SCHEMA)


def append_curated(df: DataFrame, path: str, change_id: str | None = None) -> bool:
    """Append ``df`` as Parquet partitioned by region, without modifying existing files."""
    return CuratedTable(df.sparkSession, path).append(df, change_id)


def overwrite_summary(df: DataFrame, path: str) -> None:
    """Overwrite a summary. The previous one stays readable until the new one is fully written."""
    SummaryTable(df.sparkSession, path).replace(df)


def _with_region_text(schema: StructType) -> StructType:
    return StructType([*schema, StructField(REGION_TEXT, StringType())])


def _needs_hashing(region: Column) -> Column:
    size = F.octet_length(region)
    escaped = F.regexp_count(region, F.lit(_ESCAPED_IN_FOLDERS))
    too_long = (size * 3 > _MAX_FOLDER_NAME_BYTES) & (
        size + escaped * 2 > _MAX_FOLDER_NAME_BYTES
    )
    is_reserved = (region == NULL_PARTITION) | region.startswith(_DIGEST_PREFIX)
    return too_long | is_reserved | region.contains("\0")
