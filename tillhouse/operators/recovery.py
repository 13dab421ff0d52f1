"""Recovery of sale events from records that failed with recoverable errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let
from tillhouse.functions.payloads import decode_damaged_payload, strip_white_space
from tillhouse.functions.strict_json import parse_elements, normalize_object


def recover_events(dead_letters: DataFrame) -> DataFrame:
    """Return one row per recovered event, with its normalized ``body`` and ``event_no``.

    Events are numbered from 1 within each record. Missing base64 padding and a byte-order mark
    are tolerated. The decoded text may be a single JSON object, an array or newline-delimited
    JSON; elements and lines that are not objects are skipped.
    """
    events = F.posexplode(_recovered_lines()).alias("event_no", "body")
    recovered = dead_letters.select("record_id", "arrival_ts", events)
    return recovered.withColumn("event_no", F.col("event_no") + 1)


def _recovered_lines() -> Column:
    def select_events(lines: Column) -> Column:
        return F.when(lines[0].isNull(), F.array_compact(lines)).otherwise(
            F.array(lines[0])
        )

    candidates = let(decode_damaged_payload(F.col("data")), _recovery_candidates)
    lines = F.transform(candidates, lambda text: normalize_object(text)["line"])
    return let(lines, select_events)


def _recovery_candidates(text: Column) -> Column:
    """Return ``text`` followed by its elements if it is a JSON array, or by its lines otherwise."""
    lines = F.transform(F.split(text, "\n"), strip_white_space)
    return F.concat(F.array(text), F.coalesce(parse_elements(text), lines))
