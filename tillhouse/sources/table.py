"""Parquet tables with fault-tolerant append, overwrite and merge operations."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.expressions import named
from tillhouse.operators.frames import empty_frame, unique_column_name, null_safe_join
from tillhouse.sources.files import FileSystem, list_files
from tillhouse.sources.staging import StagedFolder
from tillhouse.sources.workspace import cached


def compaction_group(file_path: Column) -> Column:
    """Return the key that groups files for compaction: the directory plus the file name prefix."""
    return F.regexp_extract(file_path, r"(?s)\A(?:.*/)?(?:[^/]*?(?=part-))?", 0)


class ParquetTable:
    """A plain Parquet directory, optionally partitioned by one column.

    Writes are staged, so they are recoverable after a failure and idempotent when given a
    ``change_id``. They return whether they changed the table. The schema is stored in ``_schema/``
    so that reads do not have to open every file's footer.

    Attributes:
        files_per: Date column whose values are written to separate files, if present.
        sorted_by: Column used to sort the rows within each file, if present.
        compression: Parquet codec. Defaults to the session setting.
    """

    files_per: str | None = None
    sorted_by: str | None = None
    compression: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._folder = StagedFolder(spark, path)
        self._files = self._folder.files
        self.path = self._folder.path

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ParquetTable:
        """Open an existing table, inferring the partition column from its directory names."""
        folders = (
            name
            for name, is_folder in FileSystem(spark, path).entries(path)
            if is_folder
        )
        return cls(
            spark,
            path,
            next((name.split("=")[0] for name in folders if "=" in name), None),
        )

    def has_applied(self, change_id: str) -> bool:
        return self._folder.has_applied(change_id)

    def schema(self) -> StructType | None:
        """Return the table schema, or None if the directory is missing or empty."""
        self._folder.recover()
        schema_files = self._schema_files()
        if schema_files:
            schema_json = self._files.read_text(
                f"{self.path}/_schema/{schema_files[-1]}"
            )
            return StructType.fromJson(json.loads(schema_json))
        return (
            self._schema_from_footers()
            if any(self._files.data_files(self.path))
            else None
        )

    def read(self, if_missing: StructType | str | None = None) -> DataFrame:
        """Read all rows. A missing table raises unless ``if_missing`` gives a fallback schema."""
        schema = self.schema()
        if schema is not None:
            return self._scan(schema, [self.path])
        if if_missing is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return empty_frame(self.spark, if_missing)

    def data_files(self) -> list[str]:
        self._folder.recover()
        return list(self._files.data_files(self.path))

    def listing(self) -> DataFrame:
        """List each data ``file`` with its ``length`` in bytes."""
        if self.schema() is None:
            return empty_frame(self.spark, "file string, length bigint")
        return list_files(self.spark, self.path).select(self._file_of_row(), "length")

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given data files, specified relative to the table root."""
        return self._scan(self.schema(), [f"{self.path}/{file}" for file in files])

    def located(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read each ``row`` of the table or ``files`` with its source ``file`` and a ``lot`` hash.

        ``lot`` is a pseudo-random value derived from the file path and row index. ``row`` is a
        struct so that table columns cannot collide with columns a job adds.
        """
        schema = self.schema()
        paths = (
            [self.path] if files is None else [f"{self.path}/{file}" for file in files]
        )
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
            "lot"
        )
        meta_col = unique_column_name("place", schema.names)
        df = self._scan(
            schema, paths, F.struct(self._file_of_row(), position_hash).alias(meta_col)
        )
        return df.select(
            F.struct(*map(named, schema.names)).alias("row"), f"{meta_col}.*"
        )

    def files_holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """List files with rows that pass ``filter_fn``, reading only the columns it references."""
        schema = self.schema()
        if schema is None:
            return []
        uri_col = unique_column_name("uri", schema.names)
        df = filter_fn(
            self._scan(schema, [self.path], F.col("_metadata.file_path").alias(uri_col))
        )
        files_df = df.select(uri_col).distinct().select(self._file_of_row(uri_col))
        return sorted(file for (file,) in files_df.collect())

    def append(self, df: DataFrame, change_id: str | None = None) -> bool:
        """Append ``df``. New columns are added to the schema and are null in existing rows."""
        return self.rewrite([], df, change_id)

    def replace(self, df: DataFrame, change_id: str | None = None) -> bool:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        files = self.data_files()
        pattern = (
            rf"{re.escape(self.partition_by)}=[^/]*/[^/]+"
            if self.partition_by
            else "[^/]+"
        )
        for file in files:
            if not re.fullmatch(pattern, file):
                raise ValueError(
                    f"{self.path} holds {file}, which is no part of such a table"
                )
        return self._write(self._balanced(df), df.schema, files, change_id)

    def rewrite(
        self,
        files: Sequence[str],
        df: DataFrame,
        change_id: str | None = None,
        rebalance: bool = True,
    ) -> bool:
        """Replace ``files`` with the rows of ``df``, leaving all other files unchanged."""
        schema = _merge_schemas(self.schema() or StructType(), df.schema)
        return self._write(
            self._balanced(df) if rebalance else df, schema, files, change_id
        )

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> bool:
        """Merge ``updates_df`` into the table, rewriting only the files with matching keys.

        ``merge_fn(existing_df, updates_df)`` receives all rows of those files and returns their
        replacement. The file lookup reads only the key columns, pruned by :meth:`could_hold`.
        """
        if change_id and self.has_applied(change_id):
            self.refresh_catalog()
            return False
        if self.schema() is None:
            return self.append(merge_fn(updates_df.limit(0), updates_df), change_id)
        with cached(updates_df):
            keys_df = updates_df.select(*keys)
            in_range = self.could_hold(keys_df)
            files = self.files_holding(
                lambda df: null_safe_join(
                    df.filter(in_range), keys_df.distinct(), keys, "left_semi"
                )
            )
            return self.rewrite(
                files, merge_fn(self.read_files(files), updates_df), change_id
            )

    def accumulate(
        self, partials_df: DataFrame, change_id: str, **metrics: Column
    ) -> bool:
        """Upsert partial aggregates into the table, once per ``change_id``.

        ``metrics`` maps each column to the aggregate that combines its existing and new values.
        The remaining columns form the grouping key.
        """
        keys = [name for name in partials_df.columns if name not in metrics]
        agg_exprs = [expr.alias(name) for name, expr in metrics.items()]

        def merge_aggregates(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return existing_df.unionByName(updates_df).groupBy(*keys).agg(*agg_exprs)

        return self.merge(partials_df, keys, merge_aggregates, change_id)

    def could_hold(self, keys_df: DataFrame) -> Column:
        """Build a data-skipping predicate that keeps at least every row matching ``keys_df``.

        It uses an IN list for partition pruning and a min/max range for each other column, which
        Parquet checks against its row group statistics.
        """

        def column_stats(name: str) -> Column:
            bounds = F.array_compact(F.array(F.min(named(name)), F.max(named(name))))
            values = F.collect_set(named(name)) if name == self.partition_by else bounds
            return F.struct(
                values.cast("array<string>"), F.bool_or(named(name).isNull())
            )

        condition = F.lit(True)
        stats = keys_df.agg(*map(column_stats, keys_df.columns)).first()
        for field, (str_values, has_null) in zip(keys_df.schema, stats, strict=True):
            column, values = named(field.name), [
                F.lit(v).cast(field.dataType) for v in str_values
            ]
            use_range = values and field.name != self.partition_by
            matches = column.between(*values) if use_range else column.isin(values)
            condition &= (matches | column.isNull()) if has_null else matches
        return condition

    def refresh_catalog(self) -> None:
        """Refresh the table's catalog entry, if it has one. Called after every write."""

    def _file_of_row(self, uri_col: str = "_metadata.file_path") -> Column:
        """Return the file path relative to the table root, without decoding ``+`` as a space."""
        relative_uri = F.substring_index(uri_col, "/", -2 if self.partition_by else -1)
        return F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B"))).alias(
            "file"
        )

    def _scan(
        self, schema: StructType, paths: Sequence[str], *extra_cols: Column
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if list(paths) != [self.path]:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select("*", *extra_cols)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Encode rows for storage. Subclasses that override this decode them in :meth:`_scan`."""
        return df

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to avoid small files and split skewed partitions across tasks."""
        if self.partition_by is None:
            return df.hint("rebalance")
        if self.partition_by not in df.columns:
            raise ValueError(
                f"rows for {self.path} have no {self.partition_by!r} column"
            )
        return df.hint(
            "rebalance", self.partition_by, *{self.files_per} & set(df.columns)
        )

    def _write_files(self, df: DataFrame, staging_dir: str) -> None:
        """Write data files, turning temporary ``files_per`` partitions into file name prefixes."""
        partition_cols = [self.partition_by] if self.partition_by else []

        def write(output_df: DataFrame, target: str, *keys: str) -> None:
            if self.sorted_by in df.columns:
                output_df = output_df.sortWithinPartitions(*keys, self.sorted_by)
            output_df.write.parquet(
                target, partitionBy=list(keys), compression=self.compression
            )

        if self.files_per not in df.columns:
            write(df, staging_dir, *partition_cols)
            return
        prefix_col = unique_column_name("files", df.columns)
        temp_dir = f"{staging_dir}-apart"
        prefix = F.coalesce(
            named(self.files_per).try_cast("date").cast("string"), F.lit("-")
        )
        write(df.withColumn(prefix_col, prefix), temp_dir, prefix_col, *partition_cols)
        offset = len(self._files.absolute(temp_dir)) + len(f"/{prefix_col}=")
        moves = []
        for (source,) in list_files(self.spark, temp_dir).select("path").collect():
            value, *subdirs, name = source[offset:].split("/")
            moves.append(
                (
                    source,
                    "/".join([staging_dir, *subdirs, f"{value}-{name}".lstrip("-")]),
                )
            )
        self._folder.move_all(moves)

    def _write(
        self,
        df: DataFrame,
        schema: StructType,
        supersedes: Sequence[str],
        change_id: str | None,
    ) -> bool:
        def write(staging_dir: str) -> None:
            self._write_files(self._as_stored(df), staging_dir)
            schema_files = self._schema_files()
            if not schema_files or _column_types(self.schema()) != _column_types(
                schema
            ):
                schema_path = f"{staging_dir}/_schema/{len(schema_files):08d}.json"
                self._files.write_text(schema_path, schema.toNullable().json())

        changed = self._folder.apply(write, change_id, supersedes)
        self.refresh_catalog()
        return changed

    def _schema_files(self) -> list[str]:
        return list(self._files.data_files(f"{self.path}/_schema"))

    def _schema_from_footers(self) -> StructType:
        """Infer the schema of an externally written table from its Parquet footers.

        Partition columns stay strings; Spark would otherwise parse ``01`` and ``1`` as one number.
        """
        inferred = self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        partition_cols = {
            entry.name.split("=")[0] for entry in self._files.entries(self.path)
        }
        return StructType(
            [
                StructField(f.name, StringType()) if f.name in partition_cols else f
                for f in inferred
            ]
        )


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    types = dict(_column_types(stored))
    for name, data_type in _column_types(incoming):
        if types.get(name, data_type) != data_type:
            raise ValueError(
                f"column {name!r} is stored as {types[name]}, not {data_type}"
            )
    return StructType(
        [*stored, *(field for field in incoming if field.name not in types)]
    )
