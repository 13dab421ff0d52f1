"""Table extracts restricted to the columns a principal is allowed to read.

Intended for sharing data. Extracts do not restrict anyone with access to the underlying files.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.names import CURATED_DB, SALES_TABLE
from tillhouse.functions.expressions import named
from tillhouse.governance.grants import READ_PERMISSION, expand_grants
from tillhouse.operators.frames import small_frame
from tillhouse.sources.staging import unique_name


def get_readable_columns(
    df: DataFrame,
    grants: DataFrame,
    principals: Sequence[str],
    database: str = CURATED_DB,
    table: str = SALES_TABLE,
) -> dict[str, list[str]]:
    """Return the columns of ``df`` that each principal may read, in schema order."""
    catalog = small_frame(
        df.sparkSession,
        [(database, table, name) for name in df.columns],
        "db_name string, table_name string, column_name string",
    )
    read_grants = grants.filter(
        (F.col("permission") == READ_PERMISSION) & F.col("principal").isin(*principals)
    )
    granted_pairs = set(
        expand_grants(read_grants, catalog).select("principal", "column_key").collect()
    )
    return {
        principal: [
            name for name in df.columns if (principal, name.lower()) in granted_pairs
        ]
        for principal in principals
    }


def governed_view(sales: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """Select only the curated sales columns that ``principal`` may read."""
    columns = get_readable_columns(sales, grants, [principal])[principal]
    if not columns:
        raise PermissionError(
            f"{principal!r} may read no column of {CURATED_DB}.{SALES_TABLE}"
        )
    return sales.select(*map(named, columns))


def publish_extracts(
    sales: DataFrame, grants: DataFrame, principals: Sequence[str], output_dir: str
) -> dict[str, str]:
    """Write a Parquet extract for each principal with readable columns and return the paths.

    Each call writes to a new directory, so its output never retains columns from revoked grants.
    """
    run_dir = f"{output_dir}/{unique_name()}"
    paths = {}
    for principal, columns in get_readable_columns(sales, grants, principals).items():
        if columns:
            paths[principal] = f"{run_dir}/for-{quote(principal, safe='')}"
            sales.select(*map(named, columns)).write.parquet(paths[principal])
    return paths
