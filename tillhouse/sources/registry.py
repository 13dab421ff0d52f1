"""Session catalog entries for stored tables. Updating an entry never modifies data files."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import SparkSession

from tillhouse.functions.expressions import quote_name, quote_text
from tillhouse.sources.files import FileSystem


class CatalogEntry:
    """A catalog table or view that exposes the directory ``path`` to SQL.

    The entry's comment stores a hash of its location and, for tables, of its DDL.
    """

    def __init__(
        self, spark: SparkSession, database: str, name: str, path: str
    ) -> None:
        self.spark, self._database = spark, database
        self.name = f"{database}.{quote_name(name)}"
        self.location = FileSystem(spark, path).absolute(path)
        self._owner = f"Crawled by tillhouse, folder {_digest(self.location)}"

    def exists(self) -> bool:
        """Return whether the name is registered for this location."""
        return self._registered()[1].startswith(self._owner)

    def define_table(self, ddl: str, subdir: str = "") -> None:
        """Register an external table at the location or its ``subdir`` and refresh file listings.

        If the DDL is unchanged, the table switches to the new location atomically.
        """
        comment = f"{self._owner}, layout {_digest(ddl)}"
        location = quote_text(f"{self.location}/{subdir}".rstrip("/"))
        if self._registered()[1] != comment:
            self._clear()
            self.spark.sql(
                f"CREATE TABLE {self.name} {ddl} "
                f"LOCATION {location} COMMENT {quote_text(comment)}"
            )
        elif subdir:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
        else:
            self.spark.catalog.refreshTable(self.name)

    def define_view(self, query: str) -> None:
        if self._registered()[0] != "VIEW":
            self._clear()
        comment = quote_text(self._owner)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT {comment} AS {query}"
        )

    def _registered(self) -> tuple[str | None, str]:
        if not self.spark.catalog.tableExists(self.name):
            return None, ""
        table = self.spark.catalog.getTable(self.name)
        return table.tableType, table.description or ""

    def _clear(self) -> None:
        table_type = self._registered()[0]
        if table_type in ("EXTERNAL", "VIEW"):
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.name}"
            )
        elif table_type:
            raise ValueError(
                f"{self.name} is not an external table; replacing it would lose data"
            )
        elif not self.spark.catalog.databaseExists(self._database):
            db_path = quote_text(
                f"{self.location.rpartition('/')[0]}/_databases/{self._database}"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {db_path}"
            )


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:16]
