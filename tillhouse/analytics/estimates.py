"""Fast approximate analytics using bounded-size sketches and samples."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import month_start
from tillhouse.operators.frames import null_safe_join

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192

# Pre-merge each region's sketches in this many groups so no single task merges them all.
_MERGE_GROUPS = 256

# Products are hashed into disjoint shards so no single task merges all sketches.
_PRODUCT_SHARDS = 16

# With this many counters, the count error is below 0.03% of the shard's row count.
_PRODUCTS_TRACKED = 10_000


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute ``row_count`` and a HyperLogLog customer ``sketch`` per region and load month."""
    # Hash IDs first because the sketch ignores empty strings.
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("region", month_start(F.col("load_date")).alias("load_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias("sketch"),
        )
    )


def roll_up_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by ``region_month``, ``region``, ``month`` and ``all``."""
    levels = F.array(*map(F.lit, ["region_month", "region", "month", "all"]))
    return (
        sketches.cube("region", "load_month")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .select("level", "region", "load_month", "row_count", "customer_estimate")
    )


def estimate_sales_percentiles(sales: DataFrame) -> DataFrame:
    """Return ``sale_count`` and the approximate p50, p90 and p99 sale amounts per region."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cents = (F.col("sales") * 100).cast("bigint")
    sketch = F.col("sketch")
    region_sketches = (
        sales.groupBy("region", F.pmod(F.spark_partition_id(), _MERGE_GROUPS))
        .agg(F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("region")
        .agg(F.kll_merge_agg_bigint(sketch, _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(probabilities.values()))
    )
    return region_sketches.select(
        "region",
        F.kll_sketch_get_n_bigint(sketch).alias("sale_count"),
        *(
            (quantiles[i] * Decimal("0.01")).cast(MONEY_TYPE).alias(name)
            for i, name in enumerate(probabilities)
        ),
    )


def find_frequent_products(sales: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return products estimated to appear in at least ``min_share`` of rows with a product."""
    max_items = math.ceil(1 / min_share) + 1
    top_k = F.expr(
        f"approx_top_k(product, {max_items}, {max(_PRODUCTS_TRACKED, max_items)})"
    )
    shards = (
        sales.filter(F.col("product").isNotNull())
        .groupBy(F.pmod(F.xxhash64("product"), _PRODUCT_SHARDS))
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
    )
    return (
        shards.select("all_rows", F.inline("top").alias("product", "count_estimate"))
        .filter(F.col("count_estimate") >= F.col("all_rows") * min_share)
        .drop("all_rows")
    )


def sample_by_region(sales: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to ``size`` rows per region, with a sampling ``weight``.

    Each row gets a pseudorandom sort key derived from its values, and the smallest keys are
    selected. The sample depends only on the data and the seed, not on files or partitioning.
    """
    frequency = F.col("_copies")
    distinct_rows = sales.groupBy(*sales.columns).agg(F.count("*").alias("_copies"))
    # Include null flags in the hash because xxhash64 skips nulls.
    row_hash = F.xxhash64(F.lit(seed), *sales.columns, *map(F.isnull, sales.columns))
    region_window = Window.partitionBy("region").orderBy("_draw", *sales.columns)
    sampled = (
        distinct_rows.withColumn(
            "_draw", F.explode(_sample_smallest_exponentials(row_hash, frequency, size))
        )
        .withColumn("_place", F.row_number().over(region_window))
        .filter(F.col("_place") <= size)
        .select(*sales.columns)
    )
    count = F.count("*")
    weights = sales.groupBy("region").agg(
        (count / F.least(count, F.lit(size))).alias("weight")
    )
    return null_safe_join(sampled, weights, ["region"])


def _sample_smallest_exponentials(
    row_hash: Column, frequency: Column, size: int
) -> Column:
    """Generate only the ``size`` smallest of ``frequency`` exponential draws.

    The spacings between exponential order statistics are independent exponentials, each divided
    by the number of remaining draws (Renyi, 1953). This keeps heavily duplicated rows cheap.
    """

    def draw_spacing(index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(row_hash, index), 11) + 1) / float(
            2**53
        )
        return -F.log(uniform) / (frequency - index)

    def append_draw(draws: Column, index: Column) -> Column:
        return F.array_append(draws, F.element_at(draws, -1) + draw_spacing(index))

    first_draw = F.array(draw_spacing(F.lit(0)))
    num_draws = F.least(frequency, F.lit(size))
    all_draws = F.aggregate(
        F.sequence(F.lit(1), num_draws - 1), first_draw, append_draw
    )
    return F.when(num_draws > 1, all_draws).otherwise(first_draw)
