"""Tests for crawlers, SQL access and saved query results."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from tests.odd_tables import NOTES
from tests.support import (
    assert_rows,
    data_files,
    make_df,
)
from tillhouse.sources.results import read_query_result, save_query_result


@pytest.mark.parametrize(
    "name", ["../sales", "/tmp/x", "a/b", "..", "", "file:x", "a\n"]
)
def test_result_name_validation_prevents_path_traversal(spark, lake, name):
    with pytest.raises(ValueError, match="result name"):
        save_query_result(spark.range(1), lake, name)


def test_each_result_is_saved_to_unique_path(spark, lake):
    paths = {Path(save_query_result(spark.range(1), lake, "same")) for _ in range(2)}
    assert len(paths) == 2 and all(
        path.is_relative_to(lake.query_results) for path in paths
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, lake):
    rng = random.Random(5)
    fragments = [
        *"\"\\,\r\n \t#'a\0\x1a",
        "\r\n",
        "NULL",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    notes = [*NOTES, "long " * 50_000]
    notes += ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(5000)]
    rows = [(note, datetime(1969, 12, 31, 23, 59, 59, 999_999), note) for note in notes]
    rows.append((None, None, None))
    input_df = make_df(spark, rows, "first string, time timestamp_ntz, last string")
    assert_rows(
        read_query_result(spark, save_query_result(input_df, lake, "notes")), rows
    )


def test_single_column_result_preserves_nulls(spark, lake):
    rows = [(None,), ("",), (" ",), ("a",), (None,)]
    path = save_query_result(make_df(spark, rows, "note string"), lake, "notes")
    assert_rows(read_query_result(spark, path), rows)
