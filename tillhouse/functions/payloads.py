"""Base64 and UTF-8 encoding and decoding of record payloads. Invalid input yields null, not an error."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# All Unicode whitespace (the highest code point is U+3000) plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/="
_NON_BASE64_ASCII = "".join(
    char for char in map(chr, range(128)) if char not in _BASE64_ALPHABET
)


def strip_white_space(text: Column) -> Column:
    """Trim whitespace. Trimming scans the whole string, so skip the common brace-enclosed case."""
    in_braces = text.startswith("{") & text.endswith("}")
    return F.when(in_braces, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def decode_base64(data: Column) -> Column:
    """Decode correctly padded base64 to bytes, ignoring non-base64 ASCII such as line breaks."""
    return F.coalesce(
        _decode_padded(data), let(_strip_non_base64_ascii(data), _decode_padded)
    )


def decode_utf8(encoded: Column) -> Column:
    return F.try_validate_utf8(encoded.cast("string"))


def decode_payload(data: Column) -> Column:
    """Decode base64 ``data`` to trimmed UTF-8 text, or return null if decoding fails."""
    return let(decode_utf8(decode_base64(data)), strip_white_space)


def decode_damaged_payload(data: Column) -> Column:
    """Like :func:`decode_payload`, but tolerate missing padding and one leading byte-order mark."""
    padded = let(
        _strip_non_base64_ascii(data),
        lambda cleaned: F.concat(
            cleaned, F.repeat(F.lit("="), F.pmod(-F.octet_length(cleaned), 4))
        ),
    )
    text = decode_utf8(let(padded, _decode_padded))
    return let(F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""), strip_white_space)


def encode_payload(line: Column) -> Column:
    """Base64-encode ``line`` plus a trailing newline, without line wrapping."""
    wrapped = F.base64(F.concat(line, F.lit("\n")).cast("binary"))
    return F.replace(wrapped, F.lit("\r\n"), F.lit(""))


def _strip_non_base64_ascii(data: Column) -> Column:
    return F.translate(data, _NON_BASE64_ASCII, "")


def _decode_padded(data: Column) -> Column:
    """Decode strict base64. Spark tolerates whitespace and missing padding, so check the length."""
    padding = F.when(data.endswith("=="), 2).when(data.endswith("="), 1).otherwise(0)
    expected_length = F.octet_length(data) / 4 * 3 - padding
    decoded = F.try_to_binary(data, F.lit("base64"))
    return let(
        decoded,
        lambda content: F.when(F.octet_length(content) == expected_length, content),
    )
