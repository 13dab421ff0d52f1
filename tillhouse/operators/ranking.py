"""Running totals and medians that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.workspace import materialize

# Bucket width. Twelve-digit amounts give a million buckets of up to a million distinct values each.
_AMOUNT_BAND = 10_000


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    bucket_expr: Column,
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each of ``amounts``.

    Running totals include the current row. ``bucket_expr`` splits each group into buckets of
    bounded size and must be non-decreasing along ``order_by``. Rows are summed within their
    bucket, and only the bucket totals are summed across a group.
    """
    keys = [*group_by, "_band"]
    bucketed = df.withColumn("_band", bucket_expr)
    group_window = Window.partitionBy(*group_by).orderBy("_band")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(preceding_buckets).alias(f"_before_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(all_buckets).alias(f"{name}_total") for name in amounts),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(amount).over(bucket_window) + F.zeroifnull(f"_before_{name}")
        for name, amount in amounts.items()
    }
    temp_columns = ["_band", *(f"_before_{name}" for name in amounts)]
    return (
        null_safe_join(bucketed, offsets, keys)
        .withColumns(running_sums)
        .drop(*temp_columns)
    )


def overall_running_totals(
    df: DataFrame, order_by: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Compute :func:`running_totals` over all rows. ``order_by`` must have no ties."""
    # Range boundaries are sampled, so materialize the partition ids to keep the buckets stable.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return running_totals(
        materialize(partitioned), [], F.col("_range"), order_by, **amounts
    ).drop("_range")


def lower_medians(df: DataFrame, group_by: Sequence[str], amount_col: str) -> DataFrame:
    """Return each group's ``row_count`` n and exact ``median``, the amount at rank ceil(n / 2)."""
    value_counts = df.groupBy(*group_by, amount_col).agg(F.count("*").alias("copies"))
    bucket_expr = F.floor(F.col(amount_col) / _AMOUNT_BAND)
    ranked = running_totals(
        value_counts, group_by, bucket_expr, [amount_col], place=F.col("copies")
    )
    median_rank = F.expr("(place_total + 1) div 2")
    is_median = median_rank.between(
        F.col("place") - F.col("copies") + 1, F.col("place")
    )
    return ranked.filter(is_median).select(
        *group_by,
        F.col(amount_col).alias("median"),
        F.col("place_total").alias("row_count"),
    )
