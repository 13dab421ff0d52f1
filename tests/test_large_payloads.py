"""Test exact processing of synthetic deeply nested, wide, long and high-precision events."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests import expected
from tests.odd_tables import SCHEMAS
from tests.support import NOON, make_arrow_table, assert_rows, record
from tillhouse.audits.queries import payload_key_spellings
from tillhouse.operators.queries import flatten_payload_fields
from tillhouse.streaming.queries import stream_region_totals

DEEP_PAYLOAD = '{"region":"deep","m":' + '{"k":[' * 60 + "1" + "]}" * 60 + "}"
LONG_PAYLOAD = json.dumps(
    {"Tags": [{"x": n, f"k{n}": None} for n in range(5000)], "note": "é{[" * 100_000}
)
WIDE_PAYLOAD = json.dumps(
    {
        f"{letter}{n}": sign * n
        for letter, sign in (("K", 1), ("k", -1))
        for n in range(300)
    }
)
NUMERIC_PAYLOADS = [
    '{"Region":2.0,"ID":12345678.5,"sales":1.00499999999999999}',
    '{"region":2.0,"sales":9999999999.9949999}',
    '{"region":2.0,"tenders":[{"Method":1.0,"Paid":0.00499999999999999999}]}',
    '{"Region":1E2,"sales":1e400}',
]
PAYLOADS = [DEEP_PAYLOAD, LONG_PAYLOAD, WIDE_PAYLOAD, *NUMERIC_PAYLOADS]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("large")
    bodies = list(enumerate(PAYLOADS))
    tables = {
        "raw_lines": [("file", index, NOON, NOON, body) for index, body in bodies],
        "stream_records": [record(str(index), body) for index, body in bodies],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        payload_key_spellings,
        flatten_payload_fields,
        stream_region_totals,
    ],
)
def test_query_matches_reference(spark, large_dir, query):
    assert_rows(query(spark, large_dir), getattr(expected, query.__name__)(large_dir))
