"""File operations built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Partition directory value for nulls and empty strings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Autoscaling clusters start with few cores, so assume at least this many.
_DEFAULT_CORES = 32
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


class FileEntry(NamedTuple):
    name: str
    is_folder: bool


def file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that caps batches at ``max_bytes`` (default: scaled by core count)."""
    cores = max(spark.sparkContext.defaultParallelism, _DEFAULT_CORES)
    reader = spark.readStream.option(
        "maxBytesPerTrigger", max_bytes or cores * _BATCH_BYTES_PER_CORE
    )
    # Spark's default would ignore a late file whose modification time is over a week old.
    return reader.option("maxFileAge", "36500d")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with ``path``, ``modificationTime``, ``length`` and ``content``.

    Spark lists large directories in parallel and only opens files if ``content`` is selected.
    """
    return spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return a listed file's ``path`` relative to ``folder``, with a leading slash."""
    return F.substr(
        "path", F.length(F.lit(FileSystem(spark, folder).absolute(folder))) + 1
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark skips a file or directory with this name when reading a table."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class FileSystem:
    """Hadoop file system wrapper for ``location``. Creates and moves files but never deletes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def modified(self, path: str) -> datetime:
        millis = self._hadoop.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def entries(self, folder: str, pattern: str | None = None) -> list[FileEntry]:
        """List direct children, optionally filtered by a glob. Empty if ``folder`` is missing."""
        if not self.exists(folder):
            return []
        filters = (
            [self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)] if pattern else []
        )
        statuses = self._hadoop.listStatus(self._path(folder), *filters)
        return sorted(
            FileEntry(s.getPath().getName(), s.isDirectory()) for s in statuses
        )

    def data_files(self, folder: str) -> Iterator[str]:
        """Recursively yield the files Spark would read, as paths relative to ``folder``."""
        for name, is_folder in self.entries(folder):
            if is_hidden(name):
                continue
            if is_folder:
                yield from (
                    f"{name}/{file}" for file in self.data_files(f"{folder}/{name}")
                )
            else:
                yield name

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Repeating a completed move is a no-op."""
        cause = None
        try:
            if self._hadoop.rename(self._path(source), self._path(target)):
                return
        except Py4JJavaError as error:
            cause = error
        if self.exists(source) or not self.exists(target):
            raise OSError(f"cannot move {source} to {target}") from cause

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
