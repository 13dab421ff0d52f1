"""Buffered batches of record envelopes: ``batch_id``, ``invoked_ts`` and the array ``records``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let
from tillhouse.functions.payloads import decode_payload, encode_payload
from tillhouse.functions.strict_json import allow_duplicate_keys
from tillhouse.operators.records import classify_records, normalize_payload

# Maximum number of retries for a failed batch.
MAX_RETRIES = 3

_ENTRY_KEYS = ("recordId", "data")


def build_responses(batches: DataFrame) -> DataFrame:
    """Build one response per batch, with one normalized record per input record, in order.

    The array is transformed in place, which avoids a shuffle to reassemble each batch.
    """
    response_records = F.transform(
        F.coalesce("records", F.array()), _build_response_record
    )
    return batches.select("batch_id", response_records.alias("records"))


def parse_requests(documents: DataFrame) -> DataFrame:
    """Parse the JSON request in each ``body`` into a batch.

    Requests have the form ``{"invocationId":...,"records":[{"recordId":...,"data":...}]}``.
    The invocation id becomes ``batch_id``. Other keys are ignored, a non-object entry gets a null
    id and null data, and a document without a ``records`` array has no records.
    """

    def parse_envelope(entry: Column) -> Column:
        record_id, data = (
            F.try_variant_get(entry, f"$.{key}", "string") for key in _ENTRY_KEYS
        )
        return F.struct(record_id.alias("record_id"), data.alias("data"))

    allow_duplicate_keys(documents.sparkSession)
    request = F.from_json("body", "invocationId string, records array<variant>")
    return documents.select(F.inline(F.array(request))).select(
        F.col("invocationId").alias("batch_id"),
        F.transform("records", parse_envelope).alias("records"),
    )


def response_document(response_records: Column) -> Column:
    """Serialize response records as ``{"records":[{"recordId":...,"result":...,"data":...}]}``."""

    def build_entry(record: Column) -> Column:
        fields = {"recordId": "record_id", "result": "result", "data": "data"}
        return F.struct(*(record[name].alias(key) for key, name in fields.items()))

    document = F.struct(F.transform(response_records, build_entry).alias("records"))
    return F.to_json(document, {"ignoreNullFields": "false"})


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response record, numbered from 1 within its batch."""
    exploded = responses.select(
        "batch_id", F.posexplode("records").alias("place", "answer")
    )
    return exploded.select(
        "batch_id", (F.col("place") + 1).alias("record_no"), "answer.*"
    )


def collapse_retries(batches: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return one row per record id with its attempt count (one per batch) and latest result."""
    occurrences = batches.select(
        "batch_id", "invoked_ts", F.posexplode("records").alias("place", "record")
    ).select("batch_id", "invoked_ts", "place", "record.*")
    # Classify before grouping to avoid shuffling the payloads.
    attempts = (
        classify_records(occurrences.filter(F.col("record_id").isNotNull()))
        .groupBy("record_id", "batch_id", "invoked_ts")
        .agg(F.max_by("result", "place").alias("result"))
    )
    per_record = attempts.groupBy("record_id").agg(
        F.count("*").alias("attempts"),
        F.min("invoked_ts").alias("first_invoked"),
        F.max(F.struct("invoked_ts", "batch_id", "result")).alias("last"),
    )
    return per_record.select(
        "record_id",
        "attempts",
        (F.col("attempts") > max_retries).alias("retries_used_up"),
        "first_invoked",
        F.col("last.batch_id").alias("last_batch_id"),
        "last.result",
    )


def _build_response_record(record: Column) -> Column:
    def build_struct(normalized: Column) -> Column:
        return F.struct(
            record["record_id"].alias("record_id"),
            normalized["result"].alias("result"),
            F.array_size(normalized["keys"]).alias("key_count"),
            F.coalesce(encode_payload(normalized["body"]), record["data"]).alias(
                "data"
            ),
        )

    payload = decode_payload(record["data"])
    return let(
        let(payload, lambda text: normalize_payload(record["record_id"], text)),
        build_struct,
    )
