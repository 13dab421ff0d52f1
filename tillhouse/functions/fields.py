"""Typed getters for the fields of a parsed sale event.

Producers may change field types at any time. Casts return null for incompatible values, so one
invalid field does not invalidate the whole event. Event-level getters take a map of either
variants or strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tillhouse.functions.expressions import empty_to_null, let
from tillhouse.functions.money import MONEY_TYPE, is_numeric, money_or_zero, parse_money
from tillhouse.functions.times import parse_instant

# JSON scalar types, keyed by the first three letters of the Spark variant type name.
_KINDS = {
    "BIG": "integer",
    "BOO": "boolean",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "VOI": "null",
}


def kind_of(value: Column, integers_apart: bool = True) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``.

    With ``integers_apart``, a 64-bit number with no decimal point or exponent is an ``integer``.
    """
    json_types = _KINDS if integers_apart else {**_KINDS, "BIG": "number"}
    map_args = ", ".join(
        f"'{prefix}', '{json_type}'" for prefix, json_type in json_types.items()
    )
    # Check for objects and arrays first: inferring their full schema can take quadratic time.
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "object")
        .when(as_elements(value).isNotNull(), "array")
        .otherwise(
            F.expr(f"map({map_args})")[F.substring(F.schema_of_variant(value), 1, 3)]
        )
    )


def as_text(value: Column) -> Column:
    """Return strings unquoted, JSON null as null, and any other value as JSON text."""
    return value.try_cast("string")


def as_entries(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def as_elements(value: Column) -> Column:
    return value.try_cast("array<variant>")


def cast_text(text: Column, data_type: DataType, is_string: Column) -> Column:
    """Cast ``text`` to ``data_type``. ``is_string`` indicates whether the JSON value was quoted.

    Numeric values may be quoted or unquoted. Negative integers and booleans must be unquoted.
    """
    match data_type:
        case IntegralType():
            is_negative = text.startswith("-") & text.rlike(r"\A-\d++\z") & ~is_string
            value = F.when(text.rlike(r"\A\d++\z") | is_negative, text)
        case BooleanType():
            value = F.when(text.isin("true", "false") & ~is_string, text)
        case DecimalType() if data_type == MONEY_TYPE:
            value = parse_money(text)
        case FractionalType():
            value = F.when(is_numeric(text), text)
        case DateType():
            value = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text)
        case TimestampNTZType():
            value = parse_instant(text)
        case TimestampType():
            value = F.concat(parse_instant(text).cast("string"), F.lit("Z"))
        case ArrayType() | MapType() | StructType() | VariantType():
            value = F.coalesce(
                F.when(~is_string, F.try_parse_json(text)), text.cast("variant")
            )
        case _:
            return text.try_cast(data_type)
    return F.when(text.isNotNull(), value.try_cast(data_type))


def make_text_getter(key: str) -> Callable[[Column], Column]:
    """Return a getter that extracts ``key`` from an event as a string."""
    return lambda event: as_text(event[key])


def make_money_getter(key: Column | str) -> Callable[[Column], Column]:
    """Return a getter that parses an event's ``key`` as money, or 0.00 if missing or invalid."""
    return lambda event: let(as_text(event[key]), money_or_zero)


def sale_time(event: Column) -> Column:
    return let(as_text(event["event_time"]), parse_instant)


def sale_region(event: Column) -> Column:
    """Return the event's region as a string, or null if empty, matching the partitioned table."""
    return let(as_text(event["region"]), empty_to_null)


def sale_amount(event: Column) -> Column:
    """Parse ``sales``, falling back to ``amount`` if missing or null. Return 0.00 if invalid."""
    return let(
        F.coalesce(as_text(event["sales"]), as_text(event["amount"])), money_or_zero
    )
