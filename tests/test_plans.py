"""Test the physical plan properties needed to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, get_query_plan, settings
from tillhouse.analytics import queries as analytics
from tillhouse.audits import queries as audits
from tillhouse.audits.curated import find_outliers
from tillhouse.governance import queries as governance
from tillhouse.operators import queries as operators
from tillhouse.operators.batches import build_responses
from tillhouse.operators.records import normalize_records
from tillhouse.sources.curated import CORE_SCHEMA, CuratedTable
from tillhouse.sources.datasets import load_table

# Substring that identifies a full JSON parse of an event in a query plan.
JSON_PARSE_MARKER = "from_json(ArrayType(MapType"

PARSING_QUERIES = [
    audits.ingest_counts,
    audits.payload_key_spellings,
    operators.collapse_retried_batches,
    operators.flatten_payload_fields,
]

JOINING_QUERIES = [
    analytics.customer_sales_concentration,
    analytics.sample_sales_by_region,
    audits.redelivered_raw_objects,
    audits.sales_outliers,
    governance.authorize_access_requests,
    governance.column_access_review,
]


def test_normalization_parses_once_without_shuffle_or_python_udfs(
    spark, data_dir, capsys
):
    records = normalize_records(load_table(spark, data_dir, "stream_records"))
    batches = build_responses(load_table(spark, data_dir, "record_batches"))
    for df in (records.filter("result = 'Ok'"), batches):
        plan = get_query_plan(df, capsys)
        assert not re.search("Exchange|Python|Arrow", plan)
        assert plan.count(JSON_PARSE_MARKER) == 1


@pytest.mark.parametrize("query", PARSING_QUERIES)
def test_each_payload_is_parsed_once(spark, data_dir, capsys, query):
    assert get_query_plan(query(spark, data_dir), capsys).count(JSON_PARSE_MARKER) == 1


@pytest.mark.parametrize("query", JOINING_QUERIES)
def test_queries_use_equi_joins_without_forced_broadcast(
    spark, data_dir, capsys, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian", get_query_plan(query(spark, data_dir), capsys)
        )


def test_merge_prunes_rows_with_predicate_pushdown(spark, lake, capsys):
    table = CuratedTable(spark, lake.sales)
    table.append(
        make_df(
            spark,
            [(sale_id, region, 1) for sale_id in "1234" for region in "NSW"],
            CORE_SCHEMA,
        )
    )
    merge_keys = make_df(spark, [("2", "N"), ("3", "W")], "id string, region string")
    candidates = (
        table.read().filter(table.could_hold(merge_keys)).select("id", "region")
    )
    assert_rows(candidates, [(sale_id, region) for sale_id in "23" for region in "NW"])
    assert "GreaterThanOrEqual(id,2)" in get_query_plan(candidates, capsys)


def test_skew_join_splits_hot_key_when_joined_with_its_own_aggregate(spark, capsys):
    sales = spark.range(0, 60_000, numPartitions=8).select(
        F.col("id").cast("string"),
        F.expr("if(id % 3 = 0, 'hot', string(id % 500))").alias("product"),
        F.expr("decimal(if(id = 30, 999, 1))").alias("sales"),
        F.lit("N").alias("region"),
        F.lit(1).alias("quantity"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        outliers = find_outliers(sales)
        assert [row.id for row in outliers.collect()] == ["30"]
        assert "skew=true" in get_query_plan(outliers, capsys)
