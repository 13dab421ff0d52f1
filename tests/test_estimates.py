"""Compare approximate aggregations and samples with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

from tests.expected import group_by_key
from tests.support import assert_rows, read_table_rows
from tillhouse.analytics import queries
from tillhouse.analytics.estimates import find_frequent_products, sample_by_region


def test_customer_estimates_are_within_tolerance_at_every_rollup_level(
    spark, any_data_dir
):
    def rollup_keys(region, month):
        yield from (("region_month", region, month), ("region", region, None))
        yield from (("month", None, month), ("all", None, None))

    customers = group_by_key(
        (key, row["customer_id"])
        for row in read_table_rows(any_data_dir, "curated_sales")
        if row["customer_id"] is not None
        for key in rollup_keys(row["region"], row["load_date"].replace(day=1))
    )
    rows = queries.approx_customers_rollup(spark, any_data_dir).collect()
    assert_rows(
        [row[:4] for row in rows], [(*key, len(ids)) for key, ids in customers.items()]
    )
    for row in rows:
        exact = len(set(customers[row[:3]]))
        assert abs(row.customer_estimate - exact) <= 0.03 * exact


def test_percentiles_are_within_rank_tolerance(spark, any_data_dir):
    amounts = group_by_key(
        (row["region"], row["sales"])
        for row in read_table_rows(any_data_dir, "curated_sales")
    )
    rows = queries.approx_sales_percentiles(spark, any_data_dir).collect()
    assert_rows(
        [row[:2] for row in rows], [(region, len(a)) for region, a in amounts.items()]
    )
    for row in rows:
        ordered = sorted(amounts[row.region])
        tolerance = 0.001 * row.sale_count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            low = bisect_left(ordered, value) + 1
            high = bisect_right(ordered, value)
            assert (
                low <= high
                and low - tolerance <= quantile * row.sale_count <= high + tolerance
            )


def test_frequent_products_are_found_with_counts_within_tolerance(spark, any_data_dir):
    counts = Counter(
        row["product"] for row in read_table_rows(any_data_dir, "curated_sales")
    )
    del counts[None]
    total = counts.total()
    actual = dict(queries.approx_frequent_products(spark, any_data_dir).collect())
    assert {
        product for product, count in counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for product, estimate in actual.items():
        assert (
            counts[product] >= 0.003 * total
            and abs(estimate - counts[product]) <= 0.001 * total
        )


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    sales = spark.range(600_000).selectExpr(
        "if(id % 200 = 0, 'kite', string(id)) AS product"
    )
    ((product, estimate),) = find_frequent_products(sales).collect()
    assert product == "kite" and abs(estimate - 3000) <= 600


def test_stratified_samples_match_region_distributions(spark, any_data_dir):
    rows_by_region = group_by_key(
        (row["region"], (row["id"], row["region"], row["sales"], row["load_date"]))
        for row in read_table_rows(any_data_dir, "curated_sales")
    )
    samples = group_by_key(
        (row.region, row)
        for row in queries.sample_sales_by_region(spark, any_data_dir).collect()
    )
    assert samples.keys() == rows_by_region.keys()
    for region, sample in samples.items():
        rows = rows_by_region[region]
        assert len(sample) == min(200, len(rows))
        assert {row.weight for row in sample} == {len(rows) / len(sample)}
        assert Counter(row[:4] for row in sample) <= Counter(rows)
        for column in (2, 3):
            population, sampled = (
                sorted(row[column] for row in group) for group in (rows, sample)
            )
            cdf_diffs = (
                bisect_right(population, v) / len(population)
                - bisect_right(sampled, v) / len(sampled)
                for v in population
            )
            assert max(map(abs, cdf_diffs)) <= 0.2


def test_sampling_treats_duplicates_independently_and_is_deterministic_per_seed(spark):
    sales = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS id", "'N' AS region"
    )
    sample = sample_by_region(sales, size=600).collect()
    assert 160 < sum(row.id == -1 for row in sample) < 240
    assert_rows(sample_by_region(sales.repartition(5), size=600), sample)
    assert set(sample_by_region(sales, size=600, seed=1).collect()) != set(sample)
