"""Tests for virtual slot sharding: load balance, slot map versions and data moved on rebalance."""

import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_query_plan, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, load_slot_map, rebalance, write_shards


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def spread(rows):
    """Return the shard skew: the ratio of the largest to the smallest shard size in bytes."""
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len(row.text.encode()) + 1
    return max(shard_bytes.values()) / min(shard_bytes.values())


def test_adding_shard_moves_few_records_and_retains_previous_version(spark, tmp_path):
    docs_df = documents(spark, [generate_text(n, 5 + n % 50) for n in range(3000)])
    path = str(tmp_path)
    old_map = rebalance(docs_df, path, 8)
    assert rebalance(docs_df, path, 8) == old_map
    new_map = rebalance(docs_df, path, 9)
    assert (old_map.version, new_map.version) == (1, 2)
    assert (load_slot_map(spark, path, 1), load_slot_map(spark, path)) == (
        old_map,
        new_map,
    )

    before, after = (
        sorted(assign_shards(docs_df, slot_map).collect())
        for slot_map in (old_map, new_map)
    )
    assert spread(before) < 1.02 and spread(after) < 1.02
    assert [row.virtual_slot for row in before] == [row.virtual_slot for row in after]
    assert sum(old.shard != new.shard for old, new in zip(before, after)) < 3000 / 8
    assert set(rebalance(docs_df, path, 3).shards) == {0, 1, 2}


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    texts = [generate_text("hot", 20)] * 1000 + [
        generate_text(n // 2, 20) for n in range(2000)
    ]
    docs_df = documents(spark, texts)
    rows = sorted(
        assign_shards(docs_df, rebalance(docs_df, str(tmp_path), 16)).collect()
    )
    assert spread(rows) < 1.05
    assert sum(a.shard != b.shard for a, b in zip(rows[1000::2], rows[1001::2])) <= 2
    assert_contiguous_positions((row.shard, row.position) for row in rows)


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    write_shards(
        docs_df, rebalance(docs_df, f"{tmp_path}/map", 4), f"{tmp_path}/shards"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_input_columns_preserved(stored_df, ["shard", "position", "virtual_slot"])
    assert_rows(stored_df.select(stored_df.columns[:5]), make_edge_case_rows())
    assert_contiguous_positions(stored_df.select("shard", "position").collect())


def test_rebalance_accepts_empty_input_and_rejects_too_few_slots(spark, tmp_path):
    empty_df = documents(spark, [])
    slot_map = rebalance(empty_df, str(tmp_path), 4, slots=8)
    assert slot_map.shards == (0, 1, 2, 3) * 2
    assert assign_shards(empty_df, slot_map).count() == 0
    with pytest.raises(ValueError, match="8 slots"):
        rebalance(empty_df, str(tmp_path), 9)


def test_balanced_shards_distributes_bytes_evenly_without_python_udfs(
    spark, data_dir, capsys
):
    result_df = queries.balanced_shards(spark, data_dir)
    assert not any(
        name in get_query_plan(result_df, capsys) for name in ("Python", "Arrow", "RDD")
    )
    rows, shard_bytes = result_df.collect(), Counter()
    content_by_id = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(data_dir, "documents")
    }
    assert_rows(
        [row[:3] for row in rows],
        [
            (doc_id, len(content) + 1, zlib.crc32(content))
            for doc_id, content in content_by_id.items()
        ],
    )
    for row in rows:
        shard_bytes[row.shard] += row.size
    assert sorted(shard_bytes) == list(range(16)) and max(
        shard_bytes.values()
    ) < 1.02 * min(shard_bytes.values())
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
