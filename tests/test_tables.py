"""Test that table writes are idempotent, recover from crashes and retain superseded files."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.odd_tables import REGIONS
from tests.support import (
    NOON,
    SimulatedCrash,
    assert_rows,
    data_files,
    make_df,
    stop_after_moves,
)
from tillhouse.sources.curated import CuratedTable, scan_curated
from tillhouse.sources.raw_zone import land_raw, read_raw_lines
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import materialize, shared_folder, tidy_step

SCHEMA = "id int, region string"


@pytest.fixture
def table(spark, tmp_path):
    return CuratedTable(spark, str(tmp_path / "a table"))


def test_region_partition_values_round_trip(spark, table):
    table.append(make_df(spark, enumerate(REGIONS), SCHEMA))
    expected = [(index, region or None) for index, region in enumerate(REGIONS)]
    assert_rows(table.read(), expected)
    assert table.files_holding(lambda df: df) == data_files(table.path)
    assert sorted(dict(table.listing().collect())) == data_files(table.path)
    assert_rows(table.read_files(table.data_files()), expected)


def test_external_parquet_is_read_with_merged_schema_and_string_regions(spark, table):
    make_df(spark, [(1, "01")], SCHEMA).write.parquet(table.path, partitionBy="region")
    evolved_df = make_df(spark, [(2, "1", "x")], f"{SCHEMA}, note string")
    evolved_df.write.parquet(table.path, mode="append", partitionBy="region")
    assert_rows(scan_curated(spark, table.path), [(1, None, "01"), (2, "x", "1")])


def test_append_is_idempotent_per_change_id(spark, table):
    df = make_df(spark, [(1, "a")], SCHEMA)
    assert [table.append(df, "load-1"), table.append(df, "load-1")] == [True, False]
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="change id"):
        table.append(df, "../elsewhere")


def test_append_rejects_incompatible_schema(spark, table):
    table.append(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(ValueError, match="'id' is stored as int"):
        table.append(make_df(spark, [("1", "a")], "id string, region string"))
    with pytest.raises(ValueError, match="no 'region' column"):
        table.append(make_df(spark, [(1,)], "id int"))


def test_replace_rejects_directory_with_unrelated_content(spark, table, tmp_path):
    table.append(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(ValueError, match="no part of such a table"):
        ParquetTable(spark, str(tmp_path)).replace(spark.range(1))
    assert table.read().count() == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("int(raise_error('broken')) AS id", "region")
        )
    assert_rows(table.read(), [(1, "a")])


def test_replace_is_atomic_when_interrupted_at_any_file_move(
    spark, tmp_path, monkeypatch
):
    before = [(1, "a"), (2, "b")]
    after = [(3, "a"), (4, "c")]
    for max_moves in count():
        table = CuratedTable(spark, str(tmp_path / str(max_moves)))
        table.append(make_df(spark, before, SCHEMA))
        try:
            with stop_after_moves(monkeypatch, max_moves):
                table.replace(make_df(spark, after, SCHEMA), "change")
        except SimulatedCrash:
            assert sorted(table.read().collect()) in (before, after)
            table.replace(make_df(spark, after, SCHEMA), "change")
            assert_rows(table.read(), after)
        else:
            break
    assert max_moves >= 5


def test_superseded_files_are_retained(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(spark.range(1))
    old_files = data_files(tmp_path)
    table.replace(spark.range(2), "second")
    assert data_files(tmp_path / "_history/second/superseded") == old_files
    assert spark.read.parquet(table.path).count() == 2


def test_raw_lines_are_written_unchanged_to_their_hour_partition(spark, lake):
    # The first line is deliberately malformed: it starts with a byte-order mark.
    bodies = ["\N{ZERO WIDTH NO-BREAK SPACE}{}", ' {"é": 1}\t']
    land_raw(
        make_df(
            spark,
            [(NOON, body) for body in bodies],
            "arrival_ts timestamp_ntz, body string",
        ),
        lake.raw,
    )
    (file,) = data_files(lake.raw)
    assert (
        file.startswith("2025/12/30/12/")
        and bodies[1] in Path(lake.raw, file).read_text()
    )
    lines = (
        read_raw_lines(spark, lake.raw)
        .filter("body != ''")
        .select("hour_folder", "body")
    )
    assert_rows(lines, [("2025/12/30/12", body) for body in bodies])


def test_materialize_writes_to_checkpoint_directory(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_step_cleans_up_only_its_own_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    shared_dir = Path(shared_folder(spark))
    before = set(shared_dir.iterdir())
    result = tidy_step(lambda df: materialize(materialize(df)))(input_df)
    assert (
        before < set(shared_dir.iterdir())
        and len(set(shared_dir.iterdir()) - before) == 1
    )
    assert_rows(result, input_df.collect())


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
