"""Authorize and audit access requests against database, table and column grants.

Database, table and column names are case-insensitive. Principals and permissions match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import null_safe_join

READ_PERMISSION = "SELECT"

_TABLE_JOIN_KEYS = ["db_key", "table_key"]
_COLUMN_JOIN_KEYS = [*_TABLE_JOIN_KEYS, "column_key"]


def expand_grants(grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expand grants to one row per ``principal``, ``permission`` and granted catalog column.

    A null table or column in a grant is a wildcard. Each catalog column is exploded into the four
    scopes that could match it, which allows a plain equi-join.
    """
    catalog_scopes = (
        _with_join_keys(catalog)
        .select(*_COLUMN_JOIN_KEYS)
        .withColumn("table_scope", F.explode(F.array("table_key", F.lit(None))))
        .withColumn("column_scope", F.explode(F.array("column_key", F.lit(None))))
    )
    grant_scopes = _with_join_keys(grants.dropna(subset="principal")).select(
        "principal",
        "permission",
        "db_key",
        F.col("table_key").alias("table_scope"),
        F.col("column_key").alias("column_scope"),
    )
    granted_columns = null_safe_join(
        grant_scopes, catalog_scopes, ["db_key", "table_scope", "column_scope"]
    )
    return granted_columns.select(
        "principal", "permission", *_COLUMN_JOIN_KEYS
    ).distinct()


def authorize_requests(
    requests: DataFrame, grants: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one ``decision`` per request, with any ``blocked_columns`` that caused a denial."""
    # Both collected arrays are bounded by the number of columns in a table.
    table_columns = (
        _with_join_keys(catalog)
        .groupBy(*_TABLE_JOIN_KEYS)
        .agg(F.collect_set("column_key").alias("cataloged"))
    )
    granted_columns = (
        expand_grants(grants, catalog)
        .groupBy("principal", "permission", *_TABLE_JOIN_KEYS)
        .agg(F.collect_list("column_key").alias("covered"))
    )
    catalog_columns = F.col("cataloged")
    required_columns = F.when(F.size("asked") > 0, F.col("asked")).otherwise(
        catalog_columns
    )
    requests_with_catalog = null_safe_join(
        _deduplicate_requests(requests), table_columns, _TABLE_JOIN_KEYS, "left"
    )
    evaluated_requests = (
        null_safe_join(
            requests_with_catalog,
            granted_columns,
            ["principal", "permission", *_TABLE_JOIN_KEYS],
            "left",
        )
        .withColumn("unknown", F.array_except(required_columns, catalog_columns))
        .withColumn(
            "uncovered",
            F.array_except(required_columns, F.coalesce("covered", F.array())),
        )
    )
    decision = (
        F.when(catalog_columns.isNull(), _build_decision("unknown_table"))
        .when(F.size("unknown") > 0, _build_decision("unknown_column", "unknown"))
        .when(F.size("uncovered") > 0, _build_decision("denied", "uncovered"))
        .otherwise(_build_decision("allowed"))
    )
    return evaluated_requests.withColumn("verdict", decision).select(
        "request_id", "principal", "verdict.*"
    )


def review_column_access(
    requests: DataFrame, grants: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report read access and read request counts per principal and catalog column."""
    is_read = F.col("permission") == READ_PERMISSION
    # Pre-aggregate requests by column (null if none is specified) before joining the catalog,
    # so that only the counts fan out across all columns of a table.
    request_counts = (
        _deduplicate_requests(requests.filter(is_read))
        .withColumn("column_scope", F.explode_outer("asked"))
        .groupBy("principal", *_TABLE_JOIN_KEYS, "column_scope")
        .agg(
            F.count("*").alias("request_count"),
            F.max("requested_ts").alias("last_requested"),
        )
    )
    catalog_columns = _with_join_keys(catalog)
    catalog_scopes = catalog_columns.withColumn(
        "column_scope", F.explode(F.array("column_key", F.lit(None)))
    )
    requested_columns = null_safe_join(
        request_counts, catalog_scopes, [*_TABLE_JOIN_KEYS, "column_scope"]
    ).withColumn("granted", F.lit(False))
    granted_columns = expand_grants(grants.filter(is_read), catalog).join(
        catalog_columns, _COLUMN_JOIN_KEYS
    )
    return (
        requested_columns.unionByName(
            granted_columns.withColumn("granted", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("principal", "db_name", "table_name", "column_name", "is_sensitive")
        .agg(
            F.bool_or("granted").alias("granted"),
            F.zeroifnull(F.sum("request_count")).alias("request_count"),
            F.max("last_requested").alias("last_requested"),
        )
    )


def _with_join_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"{level}_key": F.lower(f"{level}_name")
            for level in ("db", "table", "column")
        }
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and list each one's distinct lowercase column names in ``asked``."""
    column_names = F.transform(
        F.array_compact(F.coalesce("column_names", F.array())), F.lower
    )
    return requests.distinct().select(
        "request_id",
        "requested_ts",
        "principal",
        "permission",
        F.lower("db_name").alias("db_key"),
        F.lower("table_name").alias("table_key"),
        F.array_distinct(column_names).alias("asked"),
    )


def _build_decision(decision: str, blocked_col: str | None = None) -> Column:
    blocked_names = (
        F.array_join(F.sort_array(blocked_col), ",")
        if blocked_col
        else F.lit(None).cast("string")
    )
    return F.struct(
        F.lit(decision).alias("decision"), blocked_names.alias("blocked_columns")
    )
