"""Helpers for building test input and comparing results."""

from __future__ import annotations

import base64
import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import FileSystem
from tillhouse.sources.records import ENVELOPE_SCHEMA

NOON = datetime(2025, 12, 30, 12)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(rows, schema):
    struct = StructType.fromDDL(schema)
    named_rows = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(named_rows, to_arrow_schema(struct))


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def encode_payload(payload):
    """Base64-encode a payload, serializing it as JSON first unless it is a string or bytes."""
    if not isinstance(payload, str | bytes):
        payload = json.dumps(payload)
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def record(record_id, payload, arrival=NOON, producer="till"):
    return (
        record_id,
        producer,
        arrival,
        None if payload is None else encode_payload(payload),
    )


def write_record_file(directory, records):
    """Write record envelopes to a new Parquet file in a landing directory."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    file = directory / f"push-{len(list(directory.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(records, ENVELOPE_SCHEMA), file)


def write_lines(directory, name, *lines):
    """Write a JSON Lines file. Strings are written as is; other values are serialized as JSON."""
    file = Path(directory, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    file.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")


def data_files(directory):
    """Return sorted relative file paths under ``directory``, skipping hidden and metadata paths."""
    paths = (
        file.relative_to(directory)
        for file in Path(directory).rglob("*")
        if file.is_file()
    )
    return sorted(
        str(file) for file in paths if not any(part[0] in "._" for part in file.parts)
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb(sql, data_dir):
    """Run ``sql`` on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_rows(actual, expected):
    """Assert that rows match in any order, including duplicate counts.

    Doubles are compared to ten significant digits.
    """
    actual_counts = Counter(
        map(
            _normalize_row,
            actual.collect() if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_row, expected))
    unexpected = list((actual_counts - expected_counts).items())[:5]
    missing = list((expected_counts - actual_counts).items())[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_columns(df, schema):
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stop_after_moves(monkeypatch, allowed):
    """Simulate a killed job by failing every file move after the first ``allowed`` moves."""
    original_move = FileSystem.move
    remaining_moves = iter(range(allowed))

    def move_or_crash(self, source, target):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash(source)
        original_move(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "move", move_or_crash)
        yield


def _normalize_row(row):
    return tuple(
        (
            f"{value + 0.0:.9e}"
            if isinstance(value, float) and math.isfinite(value)
            else value
        )
        for value in row
    )
