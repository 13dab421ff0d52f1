"""Entry points that run the models on the tables in a data directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import categories, forecast, prices, segments
from tillhouse.sources.datasets import load_table
from tillhouse.sources.workspace import materialize_with_metrics, scratch_folder

logger = logging.getLogger(__name__)

# Rows loaded on or after this date are held out from training for model evaluation.
HOLDOUT_FROM = date(2025, 11, 1)


def forecast_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily sales per region."""
    return forecast.forecast_sales(load_table(spark, data_dir, "curated_sales"))


def predict_missing_category(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict a category for each uncategorised or held-out sale."""
    sales = load_table(spark, data_dir, "curated_sales").filter(
        F.col("product").isNotNull()
    )
    is_training = categories.has_category() & (F.col("load_date") < holdout_from)
    model = categories.CategoryModel.train(
        sales.filter(is_training), scratch_folder(spark)
    )
    role = F.when(categories.has_category(), "holdout").otherwise("missing")
    sales_to_score = sales.filter(~is_training).select(
        "id", "product", "category", role.alias("role")
    )
    predictions, metrics = materialize_with_metrics(
        model.predict(sales_to_score), accuracy=categories.accuracy()
    )
    logger.info("category accuracy on held-out sales: %s", metrics["accuracy"])
    return predictions


def estimate_zeroed_sales(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Estimate the amount of each sale zeroed during curation and of each held-out sale."""
    amount = F.col("sales")
    sales = load_table(spark, data_dir, "curated_sales").filter(
        F.isnull("ref_id") & (amount >= 0)
    )
    is_training = (amount > 0) & (F.col("load_date") < holdout_from)
    role = F.when(amount == 0, "zeroed").otherwise("holdout")
    scored_sales = prices.estimate_sales(
        sales.filter(~is_training), prices.train_unit_prices(sales.filter(is_training))
    )
    estimates, metrics = materialize_with_metrics(
        scored_sales.select(
            "id", "region", amount, role.alias("role"), "estimated_sales"
        ),
        error=prices.median_absolute_error(),
    )
    logger.info("median absolute error on held-out sales: %s", metrics["error"])
    return estimates


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(load_table(spark, data_dir, "curated_sales"))
