"""Compare iterative graph and range-bucketed ranking operators with plain Python equivalents."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate, pairwise
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.expected import group_by_key
from tests.support import assert_rows, make_df, settings
from tillhouse.operators.graph import connected_components, find_roots
from tillhouse.operators.ranking import lower_medians, overall_running_totals


@pytest.mark.parametrize("length", [1, 3, 4, 15, 16, 17, 700])
def test_find_roots_distinguishes_chains_from_cycles(spark, length):
    chain = [(node, node - 1) for node in range(1, length + 1)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -5), (-5, -2), (-6, -2), (-7, -6)]
    roots = find_roots(make_df(spark, chain + cycles, "node int, parent int"))
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_rows(roots, expected)


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(3)
    path = pairwise(rng.sample(range(150), 150))
    star = ((leaf, 999) for leaf in range(200, 260))
    random_edges = (rng.sample(range(300, 500), 2) for _ in range(150))
    edges = [sorted(edge) for edge in (*path, *star, *random_edges)]

    components = {node: {node} for edge in edges for node in edge}
    for low, high in edges:
        merged = components[low] | components[high]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_rows(
        connected_components(make_df(spark, edges, "low int, high int")), expected
    )


def test_running_totals_carry_across_range_partitions(spark):
    values = random.Random(4).sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = make_df(spark, zip(values), "value int")
        ranked = overall_running_totals(df, [F.desc("value")], running=F.col("value"))
    ordered = sorted(values, reverse=True)
    assert_rows(
        ranked.select("value", "running", "running_total"),
        zip(ordered, accumulate(ordered), [sum(values)] * 500, strict=True),
    )


def test_medians_are_exact_across_range_buckets(spark):
    rng = random.Random(5)
    amounts = [Decimal(rng.randint(-(10**7), 10**7)) / 100 for _ in range(60)]
    rows = [(rng.choice([None, *range(30)]), rng.choice(amounts)) for _ in range(400)]
    medians = lower_medians(
        make_df(spark, rows, "key int, amount decimal(12,2)"), ["key"], "amount"
    )
    assert_rows(
        medians,
        [
            (key, median_low(values), len(values))
            for key, values in group_by_key(rows).items()
        ],
    )
