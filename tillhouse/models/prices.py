"""Impute sale amounts that could not be parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.ranking import lower_medians
from tillhouse.sources.workspace import materialize

# Join keys for the price lookup, in priority order.
_LEVELS = ("product", "category")


def train_unit_prices(sales: DataFrame) -> DataFrame:
    """Compute the median unit price of positive sales per ``level`` and ``key``, and overall.

    Medians are robust to outliers such as misplaced decimal points and occasional discounts.
    """
    unit_price = F.greatest(
        (F.col("sales") / _effective_quantity()).cast(MONEY_TYPE),
        F.lit("0.01").cast(MONEY_TYPE),
    )
    keys = {**{level: F.col(level) for level in _LEVELS}, "overall": F.lit("")}
    levels = (
        F.struct(F.lit(name).alias("level"), key.alias("key"))
        for name, key in keys.items()
    )
    prices = (
        sales.filter(F.col("sales") > 0)
        .select(unit_price.alias("unit_price"), F.inline(F.array(*levels)))
        .filter(F.col("key").isNotNull())
    )
    return materialize(lower_medians(prices, ["level", "key"], "unit_price"))


def estimate_sales(sales: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """Add ``estimated_sales`` as quantity times the most specific unit price available.

    The ``sales`` column is left unchanged.
    """
    priced_sales = sales
    for level in _LEVELS:
        prices = unit_prices.filter(F.col("level") == level).select(
            F.col("key").alias(level), F.col("median").alias(f"_{level}_price")
        )
        priced_sales = null_safe_join(priced_sales, prices, [level], "left")
    overall_price = (
        unit_prices.filter(F.col("level") == "overall").select("median").scalar()
    )
    unit_price = F.coalesce(*(f"_{level}_price" for level in _LEVELS), overall_price)
    return priced_sales.select(
        *sales.columns,
        (unit_price.cast("double") * _effective_quantity()).alias("estimated_sales"),
    )


def median_absolute_error() -> Column:
    """Return an aggregate expression for median absolute error over rows with a positive amount."""
    error = F.when(F.col("sales") > 0, F.abs(F.col("estimated_sales") - F.col("sales")))
    return F.percentile_approx(error, 0.5)


def _effective_quantity() -> Column:
    """Return the quantity, defaulting to 1 if it is null or not positive."""
    return F.greatest("quantity", F.lit(1))
