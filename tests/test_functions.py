"""Compare column expressions with the Python reference rules. All malformed input is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import rules
from tests.support import encode_payload, make_df
from tillhouse.functions import fields, money, payloads, strict_json, times
from tillhouse.functions.expressions import named, quote_text

VALID_OBJECTS = [
    '{"ID":"7","Meta":{"Key":1,"Key":[2,{"x":null}]},"N":null}',
    '{"a":1,"A":2,"a":3}',
    '{"a": NaN, "b": [Infinity, -Infinity], "c": "NaN \\" Infinity", "d": -1e5}',
    '{"É":"é\\u00e9\\n","ΑΣ":true,"İ":-0.5,"":[]}',
    '{"end":{"k":1,"k":[]}}',
    "{}",
]
MALFORMED_OBJECTS = [
    '{"a":1',
    "{'a':1}",
    '{"a":1,}',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"end":0}',
    '{"a":1},{"end":0}]',
    '{"a":1}]',
    '{"a":01}',
    '{"a":+1}',
    '{"a":.5}',
    '{"a":+Infinity}',
    '{"a":-INF}',
    '{"a":-NaN}',
    '{"a":nan}',
    "{NaN:1}",
    '{"a":"tab\there"}',
    '{"a":1 /* note */}',
    payloads.BYTE_ORDER_MARK + "{}",
    "[1]",
    "1,2",
    "1],[2",
    "null",
    "42",
    "NaN",
    '"text"',
    '""',
    "",
]


def evaluate(spark, values, expression, data_type="string"):
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    strict_json.allow_duplicate_keys(spark)
    df = make_df(spark, enumerate(values), f"place int, value {data_type}").repartition(
        4
    )
    return [
        row[1]
        for row in sorted(df.select("place", expression(F.col("value"))).collect())
    ]


def generate_mutations(texts, fragments, count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randint(0, 2) :]
        yield text


def test_object_parsing_matches_strict_json_rules(spark):
    fragments = [
        *'{}[]",:\\ \t\n\f\0-+.e019',
        "",
        "null",
        "NaN",
        "Infinity",
        '"a":1,',
        "é",
    ]
    texts = [
        *VALID_OBJECTS,
        *MALFORMED_OBJECTS,
        *generate_mutations(VALID_OBJECTS + MALFORMED_OBJECTS, fragments, 20_000, 1),
    ]
    # Long inputs that the parser rejects go through a fallback, which must be equally strict.
    texts += [text + " " * 1000 for text in texts[:5000]]
    actual = evaluate(
        spark,
        texts,
        lambda text: F.struct(
            F.to_json(strict_json.parse_event(text)),
            strict_json.is_object(text),
            strict_json.is_json(text),
            strict_json.normalize_object(text)["line"],
            strict_json.parse_fields(text),
        ),
    )
    for text, (line, is_object, is_json, normalized, texts_by_key) in zip(
        texts, actual, strict=True
    ):
        event = rules.event(text)
        assert is_object == (event is not None), text
        assert is_json == (rules.parse_json(text) is not rules.INVALID), text
        assert rules.event(line) == rules.event(json.dumps(event)), text
        assert rules.event(normalized) == rules.lowercase_keys(
            rules.parse_json(text), by_spelling=True
        ), text
        for key, value in (event or {}).items():
            if rules.kind(value) in ("object", "array", "integer"):
                assert rules.parse_json(texts_by_key[key]) == value, text
            else:
                assert texts_by_key[key] == rules.text(value), text


def test_numeric_literals_are_preserved_verbatim(spark):
    rng = random.Random(2)

    def random_digits():
        return "".join(rng.choices("0019", k=rng.randint(1, 10)))

    numbers = [
        f"{rng.choice(['', '-'])}{int(random_digits())}.{random_digits()}"
        for _ in range(20_000)
    ]
    numbers += ["-0", "1e400", "1E+2", "12345678.5", "1.00499999999999999", "9" * 1500]
    texts = [f'{{"n": {number}}}' for number in numbers]
    assert (
        evaluate(spark, texts, lambda text: strict_json.parse_fields(text)["n"])
        == numbers
    )


def test_long_inputs_are_parsed_without_truncation(spark):
    long_text = json.dumps(
        {"Note": 'a"b ' * 200_000, "Items": ["x"] * 50_000, "V": float("nan")}
    )
    (normalized,) = evaluate(spark, [long_text], strict_json.normalize_object)
    assert rules.parse_json(normalized.line) == rules.event(long_text)


@pytest.mark.parametrize(
    ("decode", "forgiving"),
    [(payloads.decode_payload, False), (payloads.decode_damaged_payload, True)],
)
def test_payload_decoding_matches_reference(spark, decode, forgiving):
    bom = payloads.BYTE_ORDER_MARK
    contents = [
        "{}",
        "",
        payloads.WHITESPACE + "a b" + payloads.WHITESPACE,
        f"{bom} é",
        bom * 2,
    ]
    encoded = [
        encode_payload(content)
        for content in [*contents, b"\xff", b"\xed\xa0\x80", b"\xc0\x80"]
    ]
    values = [None, "e30", "e3!0=", "!!!!", "====", "e30==", "e30=e30=", *encoded]
    values += generate_mutations(encoded, [*"=!\n \0-_Aé", ""], 3000, 2)
    assert evaluate(spark, values, decode) == [
        rules.payload(data, forgiving) for data in values
    ]


def test_encoding_appends_newline_and_does_not_wrap_base64(spark):
    assert evaluate(spark, ["é" * 200], payloads.encode_payload) == [
        encode_payload("é" * 200 + "\n")
    ]


def test_money_is_rounded_half_away_from_zero(spark):
    cases = {
        " 1.005 ": "1.01",
        "-2.675": "-2.68",
        "1e3": "1000",
        ".5": "0.5",
        "7.": "7",
    }
    cases |= {
        "9999999999.994": "9999999999.99",
        "0.004" + "9" * 60: "0",
        "0" * 60 + "1": "1",
    }
    invalid = [
        None,
        "",
        "abc",
        "1,200.50",
        "NaN",
        "9999999999.995",
        "1d",
        "١٢",
        "\x001",
        "0x1",
    ]
    cases |= dict.fromkeys(
        [*invalid, "1e-999999999", "1e999999999", "1e" + "9" * 30], "0"
    )
    assert evaluate(spark, cases, money.money_or_zero) == [
        Decimal(v) for v in cases.values()
    ]


def test_money_parsing_matches_decimal_arithmetic(spark):
    values = list(
        generate_mutations(
            ["12.345", "-0.005", "9999999999.99", "1e2"], "0159.eE+- ", 3000, 3
        )
    )
    assert evaluate(spark, values, money.parse_money) == [
        rules.parse_money(v) for v in values
    ]


def test_timestamp_parsing_requires_full_format_and_valid_date(spark):
    valid = [
        "2025-03-09T02:30:00Z",
        "2024-02-29T23:59:59-05:30",
        "2025-01-01T00:10:00+14:00",
    ]
    values = [
        *valid,
        "2025-06-01T00:00:00-00:30",
        "0001-01-01T00:00:00+01:00",
        "2025-06-30T23:59:60Z",
    ]
    values += [
        "2025-06-30T24:00:00Z",
        *generate_mutations(valid, "0123469 TZ:+-", 5000, 4),
    ]
    assert evaluate(spark, values, times.parse_instant) == [
        rules.parse_timestamp(v) for v in values
    ]


def test_time_buckets_ignore_daylight_saving_time(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 44, 59, 999_999),
        datetime(1969, 12, 31, 23, 45),
    ]
    actual = evaluate(
        spark,
        timestamps,
        lambda t: F.struct(
            times.hour_folder(t), times.floor_time(t, 15), times.month_start(t)
        ),
        "timestamp_ntz",
    )
    assert actual == [
        ("2025/03/09/02", datetime(2025, 3, 9, 2, 30), date(2025, 3, 1)),
        ("1969/12/31/23", datetime(1969, 12, 31, 23, 45), date(1969, 12, 1)),
    ]


def test_json_parsing_preserves_half_cent_rounding(spark):
    amount_text = F.format_string(
        "%d.%02d5",
        F.xxhash64("id") % F.pow(10, F.col("id") % 11).cast("long"),
        F.col("id") % 100,
    )
    event = strict_json.parse_fields(
        F.concat(F.lit('{"sales":'), amount_text, F.lit("}"))
    )
    is_mismatch = fields.sale_amount(event) != money.money_or_zero(amount_text)
    assert spark.range(200_000).filter(is_mismatch).count() == 0


def test_kind_of_distinguishes_integers_from_other_numbers(spark):
    texts = ["1", "1.0", "1e2", str(2**63), '"1"', "true", "null", "[]", "{}"]
    actual = evaluate(spark, texts, lambda text: fields.kind_of(F.parse_json(text)))
    assert actual == [rules.kind(rules.parse_json(text)) for text in texts]


def test_quoting_preserves_special_characters_in_identifiers_and_literals(spark):
    text = "a.b `c` 'd' \\ ${spark.app.name}"
    assert (
        spark.sql(f"SELECT {quote_text(text)}")
        .toDF(text)
        .select(named(text))
        .first()[0]
        == text
    )
