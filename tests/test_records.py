"""Test record normalization. The malformed payloads are synthetic."""

from __future__ import annotations

import base64
import json
import os
from datetime import UTC

from tests.support import (
    NOON,
    assert_rows,
    write_record_file,
    encode_payload,
    make_df,
    record,
    write_lines,
)
from tillhouse.cli import main
from tillhouse.operators.batches import build_responses
from tillhouse.operators.records import normalize_records
from tillhouse.plans.dead_letters import route_records
from tillhouse.plans.responses import write_responses
from tillhouse.sources.datasets import load_record_stream, load_table
from tillhouse.sources.records import ENVELOPE_SCHEMA, read_records

BATCH_SCHEMA = "batch_id bigint, records array<struct<record_id:string,data:string>>"


def test_only_top_level_keys_are_lowercased(spark):
    sale = {"ID": "7", "Amount": 12.75, "Meta": {"Key": 1}, "N": None}
    row = normalize_records(
        make_df(spark, [record("r", sale)], ENVELOPE_SCHEMA)
    ).first()
    assert (row.record_id, row.result, row.key_list) == ("r", "Ok", "amount,id,meta,n")
    assert json.loads(base64.b64decode(row.data)) == {
        key.lower(): v for key, v in sale.items()
    }


def test_normalization_changes_only_keys(spark):
    values = [
        "2.0",
        "1e400",
        r'"\ud83d"',
        "0." + "1234567" * 6,
        '{"B":1.50,"A":[1e2,"x, y:"]}',
    ]
    values += ["[" * 1500 + "]" * 1500, "7" * 1500]
    cases = {f'{{"Key" : {value}}}': f'{{"key":{value}}}' for value in values}
    cases |= {
        '{"a":1,"A":2,"a":3}': '{"a":2}',
        f'{{"{"K" * 60_000}":1}}': f'{{"{"k" * 60_000}":1}}',
    }
    df = normalize_records(
        make_df(spark, [record("r", text) for text in cases], ENVELOPE_SCHEMA)
    )
    assert_rows(
        df.select("result", "data"),
        [("Ok", encode_payload(f"{line}\n")) for line in cases.values()],
    )


def test_json_responses_preserve_request_record_order(spark, tmp_path):
    entries = [
        {"recordId": "b", "data": encode_payload({"A": 1}), "other": 1},
        7,
        {"recordId": "a"},
    ]
    requests = [
        {"invocationId": "x", "records": entries},
        {"invocationId": "y", "region": "z"},
    ]
    write_lines(tmp_path, "requests/a.json", *requests)
    main(["answer", f"{tmp_path}/requests", f"{tmp_path}/responses"], spark)
    responses = dict(spark.read.parquet(f"{tmp_path}/responses").collect())
    assert responses["y"] == '{"records":[]}'
    assert json.loads(responses["x"])["records"] == [
        {"recordId": "b", "result": "Ok", "data": encode_payload('{"a":1}\n')},
        {"recordId": None, "result": "ProcessingFailed", "data": None},
        {"recordId": "a", "result": "ProcessingFailed", "data": None},
    ]


def test_record_without_id_fails_and_preserves_data(spark):
    row = normalize_records(
        make_df(spark, [record(None, {"A": 1})], ENVELOPE_SCHEMA)
    ).first()
    assert (row.result, row.key_list, row.data) == (
        "ProcessingFailed",
        None,
        encode_payload({"A": 1}),
    )


def test_normalization_is_idempotent(spark, data_dir):
    normalized = normalize_records(load_table(spark, data_dir, "stream_records"))
    assert_rows(normalize_records(normalized), normalized.collect())


def test_streaming_output_matches_batch(spark, data_dir, tmp_path):
    writer = normalize_records(load_record_stream(spark, data_dir)).writeStream
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    query = writer.trigger(availableNow=True).start(
        output, checkpointLocation=checkpoint
    )
    query.awaitTermination()
    batch = normalize_records(load_table(spark, data_dir, "stream_records"))
    assert_rows(spark.read.parquet(output), batch.collect())


def test_input_directory_reads_as_empty_until_a_file_arrives(spark, tmp_path):
    input_dir = str(tmp_path / "drop")
    assert read_records(spark, input_dir).count() == 0
    write_record_file(input_dir, [record("r", {})])
    assert_rows(read_records(spark, input_dir), [record("r", {})])


def test_missing_arrival_time_defaults_to_file_modification_time(spark, tmp_path):
    write_record_file(tmp_path, [record("r", {}, arrival=None)])
    mtime = NOON.replace(tzinfo=UTC).timestamp()
    os.utime(next(tmp_path.iterdir()), (mtime, mtime))
    assert_rows(read_records(spark, str(tmp_path)), [record("r", {}, NOON)])


def test_each_record_is_routed_to_exactly_one_output(spark, tmp_path):
    records = [record("good", {"A": 1}), record("blank", " \n"), record("bad", "[1]")]
    route_records(make_df(spark, records, ENVELOPE_SCHEMA), str(tmp_path))

    def read_output(result, column):
        return spark.read.parquet(f"{tmp_path}/result={result}").select(
            "record_id", column
        )

    assert_rows(read_output("Ok", "body"), [("good", '{"a":1}')])
    assert_rows(read_output("Dropped", "data"), [("blank", encode_payload(" \n"))])
    assert_rows(
        read_output("ProcessingFailed", "data"), [("bad", encode_payload("[1]"))]
    )


def test_each_batch_gets_a_response_and_records_are_counted(spark, tmp_path):
    envelopes = [
        {"record_id": "b", "data": encode_payload({})},
        None,
        {"record_id": "a", "data": ""},
    ]
    batches = make_df(spark, [(1, None), (2, []), (3, envelopes)], BATCH_SCHEMA)
    results = dict(
        build_responses(batches).select("batch_id", "records.result").collect()
    )
    assert results == {1: [], 2: [], 3: ["Ok", "ProcessingFailed", "Dropped"]}
    assert write_responses(batches, str(tmp_path / "responses")) == 3
