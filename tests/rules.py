"""Pure-Python reference rules for payload and value parsing, used to verify the Spark code."""

from __future__ import annotations

import base64
import json
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

ZERO = Decimal("0.00")
INVALID = object()

_PADDED_BASE64_PATTERN = re.compile(
    r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
)
_NUMERIC_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
_ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)


class JsonObject(dict):
    """A JSON object that preserves its original key-value pairs, including duplicate keys."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


class JsonFloat(float):
    """A JSON number with a decimal point or exponent that preserves its source text."""

    def __init__(self, source):
        self.source = source


def payload_bytes(data, add_padding=False):
    if data is None or not data.isascii():
        return None
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", data)
    cleaned += "=" * (-len(cleaned) % 4 * add_padding)
    return (
        base64.b64decode(cleaned) if _PADDED_BASE64_PATTERN.fullmatch(cleaned) else None
    )


def payload(data, forgiving=False):
    content = payload_bytes(data, add_padding=forgiving)
    if content is None:
        return None
    try:
        return str(content, "utf-8-sig" if forgiving else "utf-8").strip()
    except UnicodeDecodeError:
        return None


def parse_json(source):
    try:
        return json.loads(
            source or "",
            object_pairs_hook=JsonObject,
            parse_constant=str,
            parse_float=JsonFloat,
        )
    except ValueError:
        return INVALID


def lowercase_keys(value, by_spelling=False):
    if not isinstance(value, JsonObject):
        return None
    return {
        key.lower(): item
        for key, item in (value.items() if by_spelling else value.pairs)
    }


def event(source):
    return lowercase_keys(parse_json(source))


def parse_record_event(data):
    return lowercase_keys(parse_json(payload(data)), by_spelling=True)


def result(data):
    if payload(data) == "":
        return "Dropped"
    return "ProcessingFailed" if event(payload(data)) is None else "Ok"


def kind(value, integers_apart=True):
    if type(value) is int and integers_apart and -(2**63) <= value < 2**63:
        return "integer"
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        JsonObject: "object",
    }
    return json_types.get(type(value), "number")


def text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, JsonFloat):
        return value.source
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def is_numeric(value):
    return bool(_NUMERIC_PATTERN.fullmatch(text(value) or ""))


def parse_money(value):
    """Return a Decimal rounded to two places, or None if non-numeric or out of range."""
    if not is_numeric(value):
        return None
    number = Decimal(text(value).strip())
    if number.copy_abs() >= Decimal("9999999999.995"):
        return None
    return number.quantize(ZERO, ROUND_HALF_UP)


def parse_money_or_zero(value):
    return parse_money(value) or ZERO


def amount(fields):
    return parse_money_or_zero(
        fields.get("amount") if fields.get("sales") is None else fields["sales"]
    )


def region(fields):
    return text(fields.get("region")) or None


def integer(value):
    if isinstance(value, str) and value.isascii() and value.isdigit():
        value = int(value)
    return value if kind(value) == "integer" else None


def parse_timestamp(value):
    if not isinstance(value, str) or not _ISO_TIMESTAMP_PATTERN.fullmatch(value):
        return None
    try:
        return datetime.fromisoformat(value).astimezone(UTC).replace(tzinfo=None)
    except (ValueError, OverflowError):
        return None


def hour_folder(timestamp):
    return f"{timestamp:%Y/%m/%d/%H}"
