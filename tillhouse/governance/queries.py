"""Access control queries and extracts over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.governance.extracts import publish_extracts
from tillhouse.governance.grants import authorize_requests, review_column_access
from tillhouse.operators.frames import conform_to_schema, empty_frame
from tillhouse.sources.datasets import load_table
from tillhouse.sources.workspace import scratch_folder

EXTRACT_PRINCIPALS = ("bi_reader", "support_agent", "admin_role", "visitor")

_ACCESS_TABLES = ("access_requests", "lake_grants", "catalog_columns")
_EXTRACT_OVERVIEW_SCHEMA = (
    "principal string, id string, region string, sales decimal(12,2), "
    "customer_id string, email string"
)


def authorize_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorization decision for each logged request."""
    return authorize_requests(
        *(load_table(spark, data_dir, name) for name in _ACCESS_TABLES)
    )


def column_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which principals have or have requested read access to each catalog column."""
    return review_column_access(
        *(load_table(spark, data_dir, name) for name in _ACCESS_TABLES)
    )


def governed_sales_extracts(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = EXTRACT_PRINCIPALS
) -> DataFrame:
    """Publish an extract per principal and return their union, with null for missing columns."""
    sales = load_table(spark, data_dir, "curated_sales")
    grants = load_table(spark, data_dir, "lake_grants")
    paths = publish_extracts(sales, grants, principals, scratch_folder(spark))
    combined = empty_frame(spark, _EXTRACT_OVERVIEW_SCHEMA)
    for principal, path in paths.items():
        extract = spark.read.parquet(path).withColumn("principal", F.lit(principal))
        combined = combined.union(conform_to_schema(extract, _EXTRACT_OVERVIEW_SCHEMA))
    return combined
