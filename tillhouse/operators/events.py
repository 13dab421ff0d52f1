"""Sale events: JSON objects with case-insensitive top-level keys.

An event is passed as a column expression and read inside a generator, so each row is parsed once.
A filter on the generator's output cannot be pushed down and duplicate the parse expression, and
the parsed map is never materialized in a row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.expressions import let
from tillhouse.functions.fields import (
    as_elements,
    as_entries,
    as_text,
    kind_of,
    cast_text,
)
from tillhouse.functions.payloads import decode_payload
from tillhouse.functions.strict_json import (
    allow_duplicate_keys,
    parse_event,
    parse_fields,
)

FieldReader = Callable[[Column], Column]


# Cached because parse expressions are slow to build and every micro-batch needs them.
@cache
def line_fields() -> Column:
    """Parse a line's ``body`` into a map of strings; null unless it is a single JSON object."""
    return parse_fields(F.col("body"))


@cache
def record_fields() -> Column:
    """Parse a record's ``data`` into a map of strings; null unless the record is Ok."""
    return _parse_record(parse_fields)


def parse_line_event(lines: DataFrame) -> Column:
    """Like :func:`line_fields`, but with variant values to expose JSON types and nested data."""
    allow_duplicate_keys(lines.sparkSession)
    return _parse_body_event()


def parse_record_event(records: DataFrame) -> Column:
    """Like :func:`record_fields`, but with variant values."""
    allow_duplicate_keys(records.sparkSession)
    return _parse_record(parse_event)


def cast_line_value(
    lines: DataFrame, data_type: DataType, key: Column, text: Column
) -> Column:
    """Cast ``text``, a line's value for ``key``, to ``data_type``; null if it is incompatible."""
    # Distinguishing a JSON string from other literals requires a second parse, so only do it if the
    # line contains the quoted text or an escape sequence that could encode it.
    is_quoted = F.col("body").contains(F.concat(F.lit('"'), text, F.lit('"')))
    is_string = F.coalesce(kind_of(_last_value(lines, key)) == "string", is_quoted)
    return cast_text(
        text, data_type, (is_quoted | F.col("body").contains("\\")) & is_string
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces and tabs."""
    return lines.filter(~F.col("body").rlike(r"\A[ \t]*+\z"))


def explode_event(event: Column, build_struct: Callable[[Column], Column]) -> Column:
    """Return a generator that expands ``build_struct(event)`` to columns, skipping null events."""
    return F.inline(
        let(
            event,
            lambda parsed: F.when(parsed.isNotNull(), F.array(build_struct(parsed))),
        )
    )


def read_fields(event: Column, **readers: FieldReader) -> Column:
    """Extract one column for each of ``readers`` using :func:`explode_event`."""

    def build_struct(parsed: Column) -> Column:
        return F.struct(*(read(parsed).alias(name) for name, read in readers.items()))

    return explode_event(event, build_struct)


def flatten_fields(records: DataFrame) -> DataFrame:
    """Return one row per top-level key of each Ok record, with type-specific value columns."""
    kind, value = F.col("kind"), F.col("value")
    entries = records.select("record_id", F.explode(parse_record_event(records)))
    return entries.withColumn("kind", kind_of(value)).select(
        "record_id",
        F.col("key").alias("column_name"),
        kind,
        F.when(kind.isin("string", "boolean"), as_text(value)).alias("text_value"),
        F.when(kind == "integer", value.try_cast("bigint")).alias("integer_value"),
        F.when(kind == "number", value.try_cast("double")).alias("number_value"),
        F.when(kind == "array", F.size(as_elements(value)))
        .when(kind == "object", F.size(as_entries(value)))
        .alias("item_count"),
    )


def _last_value(lines: DataFrame, key: Column) -> Column:
    """Return the last value for ``key`` as a variant. Assumes the line is a valid event."""
    allow_duplicate_keys(lines.sparkSession)
    entries = F.map_entries(F.from_json("body", "map<string,variant>"))
    matching = F.filter(entries, lambda entry: F.lower(entry["key"]) == key)
    return F.try_element_at(matching, F.lit(-1))["value"]


@cache
def _parse_body_event() -> Column:
    return parse_event(F.col("body"))


@cache
def _parse_record(parse: Callable[..., Column]) -> Column:
    event = parse(decode_payload(F.col("data")), by_spelling=True)
    return F.when(F.col("record_id").isNotNull(), event)
