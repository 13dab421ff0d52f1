"""Dashboard queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import chains, customers, estimates
from tillhouse.sources.datasets import load_table
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import scratch_lake


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and sales for each monthly first-purchase cohort."""
    return customers.compute_cohorts(load_table(spark, data_dir, "curated_sales"))


def customer_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by sales, with a running total and share."""
    return customers.compute_sales_concentration(
        load_table(spark, data_dir, "curated_sales")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared email addresses."""
    return customers.identity_groups(load_table(spark, data_dir, "curated_sales"))


def net_sales_by_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each original sale net of all linked refunds, adjustments and instalments."""
    return chains.compute_net_sales_by_original(
        load_table(spark, data_dir, "curated_sales")
    )


def approx_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer sketches and use them to estimate distinct customers by region and month."""
    sketches = ParquetTable(spark, scratch_lake(spark).summary("customer_sketches"))
    sketches.append(
        estimates.customer_sketches(load_table(spark, data_dir, "curated_sales"))
    )
    return estimates.roll_up_customers(sketches.read())


def approx_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per region."""
    return estimates.estimate_sales_percentiles(
        load_table(spark, data_dir, "curated_sales")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear in about 0.4% of rows or more, with estimated counts."""
    return estimates.find_frequent_products(
        load_table(spark, data_dir, "curated_sales")
    )


def sample_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 200 sales per region for previews, with sampling weights."""
    sales = load_table(spark, data_dir, "curated_sales")
    return estimates.sample_by_region(
        sales.select("id", "region", "sales", "load_date")
    )
