"""Normalization of incoming records. Every step supports batch and streaming, without a shuffle."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import strict_json
from tillhouse.functions.expressions import let
from tillhouse.functions.payloads import decode_base64, decode_payload, encode_payload

# Possible results of normalizing a record.
OK = "Ok"
DROPPED = "Dropped"
FAILED = "ProcessingFailed"


class RoutedRecords(NamedTuple):
    ok: DataFrame
    dropped: DataFrame
    failed: DataFrame


def decode_payloads(records: DataFrame) -> DataFrame:
    """Add ``payload``: ``data`` decoded and stripped, or null if it is not base64-encoded UTF-8."""
    return records.withColumn("payload", _decoded_payload())


def flag_blank_payloads(decoded: DataFrame) -> DataFrame:
    """Add ``state``: whether the payload is ``undecodable``, ``blank`` or ``text``."""
    payload = F.col("payload")
    state = (
        F.when(payload.isNull(), "undecodable")
        .when(payload == "", "blank")
        .otherwise("text")
    )
    return decoded.withColumn("state", state)


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``result`` by checking the payload's syntax, without normalizing it."""
    return records.withColumn("result", _record_result())


def normalize_payload(record_id: Column, payload: Column) -> Column:
    """Return a struct with a record's ``result`` and, if Ok, its JSON ``body`` and ``keys``."""

    def build_struct(event: Column) -> Column:
        return F.struct(
            _classify_result(record_id, payload, event.isNotNull()).alias("result"),
            event["line"].alias("body"),
            event["keys"].alias("keys"),
        )

    return let(
        F.when(record_id.isNotNull(), strict_json.normalize_object(payload)),
        build_struct,
    )


def lowercase_payload_keys(records: DataFrame) -> DataFrame:
    """Add the fields returned by :func:`normalize_payload` as columns."""
    return records.select("*", _normalized_fields())


def encode_payloads(normalized: DataFrame) -> DataFrame:
    """Encode the normalized event into ``data`` for Ok records, leaving other records unchanged."""
    return normalized.withColumn(
        "data", F.coalesce(encode_payload(F.col("body")), "data")
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Return each record with its normalized ``data``, ``result`` and sorted ``key_list``."""
    envelopes = records.drop("result", "key_list")
    return encode_payloads(lowercase_payload_keys(envelopes)).select(
        *envelopes.columns,
        "result",
        F.array_join(F.sort_array("keys"), ",").alias("key_list"),
    )


def record_outcomes(records: DataFrame) -> DataFrame:
    """Prepare records for storage, keeping ``body`` if Ok and the original ``data`` otherwise.

    For failed records, ``reason`` identifies the first stage that failed.
    """
    result = F.col("result")
    return lowercase_payload_keys(records).select(
        *(name for name in records.columns if name != "data"),
        F.when(result != OK, F.col("data")).alias("data"),
        result,
        "body",
        F.when(result == FAILED, _failure_reason()).alias("reason"),
    )


def route_failed_records(outcomes: DataFrame) -> RoutedRecords:
    """Split the output of :func:`record_outcomes` into disjoint Ok, dropped and failed sets."""
    result = F.col("result")
    return RoutedRecords(
        ok=outcomes.filter(result == OK).drop("result", "data", "reason"),
        dropped=outcomes.filter(result == DROPPED).drop("result", "body", "reason"),
        failed=outcomes.filter(result == FAILED).drop("result", "body"),
    )


def count_results(outcomes: DataFrame) -> dict[str, int]:
    """Count the records for each of the three results."""
    counts = (
        F.count_if(F.col("result") == result).alias(result)
        for result in (OK, DROPPED, FAILED)
    )
    return outcomes.agg(*counts).first().asDict()


def _classify_result(record_id: Column, payload: Column, is_object: Column) -> Column:
    return (
        F.when(record_id.isNull(), FAILED)
        .when(payload == "", DROPPED)
        .when(is_object, OK)
        .otherwise(FAILED)
    )


# Cached because these take hundreds of JVM calls to build and every micro-batch needs them.
@cache
def _decoded_payload() -> Column:
    return decode_payload(F.col("data"))


@cache
def _record_result() -> Column:
    record_id = F.col("record_id")
    return let(
        _decoded_payload(),
        lambda text: _classify_result(record_id, text, strict_json.is_object(text)),
    )


@cache
def _normalized_fields() -> Column:
    record_id = F.col("record_id")
    return F.inline(
        F.array(
            let(_decoded_payload(), lambda text: normalize_payload(record_id, text))
        )
    )


@cache
def _failure_reason() -> Column:
    data = F.col("data")
    decode_error = F.when(decode_base64(data).isNull(), "bad_base64").otherwise(
        "bad_utf8"
    )
    return let(
        _decoded_payload(),
        lambda text: F.when(F.col("record_id").isNull(), "no_record_id")
        .when(data.isNull(), "no_data")
        .when(text.isNull(), decode_error)
        .when(strict_json.is_json(text), "not_object")
        .otherwise("bad_json"),
    )
