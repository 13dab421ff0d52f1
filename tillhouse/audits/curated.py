"""The state of the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.expressions import empty_to_null, named
from tillhouse.functions.money import MONEY_TOTAL_TYPE, total
from tillhouse.operators.frames import null_safe_join, small_frame
from tillhouse.operators.ranking import lower_medians
from tillhouse.sources.workspace import materialize


def profile_columns(rows: DataFrame) -> DataFrame:
    """Exact statistics for every column, from one scan. Lengths are given for text columns only."""
    value, copies = F.col("value"), F.col("copies")
    cells = F.array(*(named(name).cast("string") for name in rows.columns))
    figures = (
        rows.select(F.posexplode(cells).alias("place", "value"))
        .groupBy("place", value)
        .agg(F.count("*").alias("copies"))
        .groupBy("place")
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(F.when(value.isNull(), copies)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), copies)).alias("top_count"),
            F.sum(F.when(value == "", copies)).alias("empty_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    columns = small_frame(
        rows.sparkSession,
        [
            (i, f.name, isinstance(f.dataType, StringType))
            for i, f in enumerate(rows.schema)
        ],
        "place int, column_name string, is_text boolean",
    )
    counts = ("row_count", "null_count", "distinct_count", "top_count")
    return columns.join(figures, "place", "left").select(
        "column_name",
        *(F.zeroifnull(name).alias(name) for name in counts),
        F.when(F.col("is_text"), F.zeroifnull("empty_count")).alias("empty_count"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def summarize_lateness_by_load(sales: DataFrame) -> DataFrame:
    """Per ``load_date``: how many sales were on time, late, dated in the future or without a time.

    A sale is on time if it is loaded on its own day or the next.
    """
    lag, rows = F.col("lag"), F.col("rows")
    days_behind = F.date_diff("load_date", F.col("event_time").cast("date"))
    by_lag = sales.groupBy("load_date", days_behind.alias("lag")).agg(
        F.count("*").alias("rows"), total("sales").alias("sales")
    )
    classes = {
        "on_time_count": lag.between(0, 1),
        "late_count": lag > 1,
        "future_count": lag < 0,
        "untimed_count": lag.isNull(),
    }
    return by_lag.groupBy("load_date").agg(
        F.sum(rows).alias("row_count"),
        *(
            F.sum(F.when(holds, rows).otherwise(0)).alias(name)
            for name, holds in classes.items()
        ),
        total(F.when(lag > 1, F.col("sales"))).alias("late_sales"),
        F.count_if(lag > 1).alias("reopened_days"),
        F.max(lag).alias("max_lag_days"),
    )


def canonicalize_regions(sales: DataFrame) -> DataFrame:
    """Each spelling of a region with the ``canonical_region`` and ``merged_sales`` of its family.

    A family differs only in case and outer spaces, and goes by its most used spelling.
    """
    spellings = sales.groupBy("region").agg(
        F.count("*").alias("row_count"), total("sales").alias("total_sales")
    )
    trimmed = empty_to_null(F.trim("region"))
    family = (
        Window.partitionBy(F.lower(trimmed))
        .orderBy(F.desc("row_count"), "region")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return spellings.select(
        "region",
        F.first(trimmed).over(family).alias("canonical_region"),
        "row_count",
        "total_sales",
        F.sum("total_sales").over(family).cast(MONEY_TOTAL_TYPE).alias("merged_sales"),
    )


def find_outliers(sales: DataFrame, factor: int = 20, min_rows: int = 5) -> DataFrame:
    """The sales of more than ``factor`` times their product's exact median positive amount."""
    priced = sales.filter((F.col("sales") > 0) & F.col("product").isNotNull())
    # Once their size is known, few medians are broadcast and the sales need no shuffle.
    medians = materialize(
        lower_medians(priced, ["product"], "sales")
        .filter(F.col("row_count") >= min_rows)
        .withColumnsRenamed({"median": "median_sales", "row_count": "product_rows"})
    )
    candidates = priced.select("id", "region", "product", "quantity", "sales")
    return null_safe_join(candidates, medians, ["product"]).filter(
        F.col("sales") > F.col("median_sales") * factor
    )
