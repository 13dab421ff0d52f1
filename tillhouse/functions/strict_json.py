"""Strict parsing of schemaless JSON that preserves the original values.

Spark's parser validates the syntax and handles the common case. However, it reformats some numbers
and rejects very deep nesting, very long keys and very long numbers. Top-level keys and values are
extracted verbatim from the text only in those cases, or when rewriting an object.

The logic is written in SQL so that jobs and the catalog's stored views share one definition.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.expressions import quote_text

_STRICT_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_UNLIMITED_OPTIONS = (
    f"{_STRICT_OPTIONS}, 'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647'"
)
# Only input longer than this can exceed any of Spark's parser limits.
_MIN_PARSER_LIMIT = 1000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_VALID_STRING = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_NEXT_NON_FINITE = rf'\G((?:[^"NI-]++|{_STRING}|-(?!I))*+)(NaN|-?Infinity)(?!\s*+:)'
_NEXT_SPACE = rf'\G((?:[^"\s]++|{_STRING})*+)\s++'
_NEXT_SEPARATOR = rf'\G((?:[^",:]++|{_STRING})*+)[,:]'
_THROUGH_BRACKET = rf'(?:[^"{{}}\[\]]++|{_STRING})*+[{{}}\[\]]'
# Patterns for numbers that round-trip through Spark's parser, and for any other numeric value.
_ROUND_TRIP_NUMBER = r"(?:0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9]))"
_NON_ROUND_TRIP_NUMBER = (
    rf"[:,\[]\s*+(?=-?\d[\d.eE+-]*+\s*+[,}}\]])(?!{_ROUND_TRIP_NUMBER}[\s,}}\]])"
)

# Builds a SQL expression from the name of its input.
SqlBuilder = Callable[[str], str]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of duplicate nested keys. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. Unquoted NaN and Infinity count as strings."""
    return _apply_sql(
        lambda name: f"{_parse_map(name)} IS NOT NULL OR {_exceeds_parser_limits(name)}",
        text,
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type."""
    elements = _apply_sql(_parse_array, F.concat(F.lit("["), text, F.lit("]")))
    return F.array_size(elements).eqNullSafe(1)


def extract_raw_keys(text: Column) -> Column:
    """Return an object's top-level keys, preserving order, case and duplicates."""
    return _apply_sql(_parse_text_members, text)["keys"]


def parse_fields(text: Column, by_spelling: bool = False) -> Column:
    """Parse an object into a map with lowercase keys. Strings are unquoted; other values stay JSON.

    Numbers keep their original format. When keys collide, the last occurrence wins. ``by_spelling``
    prefers the case variant introduced last, so ``a``, ``A``, ``a`` keeps the value of ``A``.
    """
    return _apply_sql(partial(fields_sql, by_spelling=by_spelling), text)


def fields_sql(name: str, by_spelling: bool = False) -> str:
    """Return the SQL equivalent of :func:`parse_fields` for the column ``name``."""
    return _lowercase_keys(_parse_text_members(name), by_spelling)


def parse_event(text: Column, by_spelling: bool = False) -> Column:
    """Like :func:`parse_fields`, but return variant values, which preserve their JSON type.

    An object or array that exceeds the variant limits is replaced with an empty one.
    """

    def to_variant(part: str) -> str:
        empty_container = f"parse_json(CASE left({part}, 1) WHEN '{{' THEN '{{}}' WHEN '[' THEN '[]' END)"
        return f"coalesce(try_parse_json({part}), {empty_container}, try_cast({part} AS double)::variant)"

    def build_members_sql(name: str) -> str:
        return _let(
            f"""CASE WHEN _map IS NOT NULL THEN {_map_to_members("_map")}
                     WHEN {_exceeds_parser_limits(name)} THEN {_extract_members(name, to_variant)} END""",
            _map=_parse_map(name, "variant"),
        )

    return _apply_sql(
        lambda name: _lowercase_keys(build_members_sql(name), by_spelling), text
    )


def parse_raw_fields(text: Column) -> Column:
    """Like :func:`parse_fields`, but return raw JSON values. ``text`` must be a valid object."""
    return _apply_sql(
        lambda name: _lowercase_keys(_extract_members(name, str), False), text
    )


def normalize_object(text: Column) -> Column:
    """Lowercase an object's keys, returning the ``keys`` and the object as a single JSON ``line``.

    Key collisions resolve as with ``by_spelling``. Values are unchanged, except that non-finite
    numbers are quoted.
    """
    member_sql = "concat(btrim(to_json(array(_entry.key)), '[]'), ':', _entry.value)"
    members_sql = (
        f"array_join(transform(map_entries(_event), _entry -> {member_sql}), ',')"
    )

    def build_normalized_sql(name: str) -> str:
        rewritten = _let(
            f"struct(map_keys(_event) AS keys, concat('{{', {members_sql}, '}}') AS line)",
            _event=_lowercase_keys(_extract_members(name, str), True),
        )
        return _let(
            f"""CASE WHEN array_distinct(transform(_keys, _key -> lower(_key))) = _keys
                      AND NOT (contains({name}, '\\n') OR contains({name}, '\\r'))
                     THEN struct(_keys AS keys, {_quote_non_finite(name)} AS line)
                     WHEN _keys IS NOT NULL OR {_exceeds_parser_limits(name)} THEN {rewritten} END""",
            _keys=f"map_keys({_parse_map(name)})",
        )

    return _apply_sql(build_normalized_sql, text)


def parse_elements(text: Column) -> Column:
    """Return each element as JSON text, or null unless ``text`` is exactly one JSON array."""
    return _apply_sql(
        lambda name: f"if({_parse_array(name)} IS NULL, NULL, {_parts(name)})", text
    )


def parse_members(text: Column) -> Column:
    """Like :func:`parse_fields`, but preserve key case. ``text`` must be a valid object."""

    def build_members_sql(name: str) -> str:
        return _let(
            _keep_last_per_key("_sent.keys", "_at"),
            _sent=_extract_members(name, _as_text),
        )

    return _apply_sql(build_members_sql, text)


def deduplicate_keys(keys: Column) -> Column:
    """Deduplicate an object's ``keys`` case-insensitively, keeping the last occurrence."""
    return F.map_values(
        _apply_sql(
            lambda name: _lowercase_keys(
                f"struct({name} AS keys, {name} AS items)", False
            ),
            keys,
        )
    )


def _apply_sql(build_sql: SqlBuilder, value: Column) -> Column:
    merge = F.expr("(_kept, _none) -> _kept")
    finish = F.expr(f"_input -> {build_sql('_input')}")
    return F.call_function("aggregate", F.array(), value, merge, finish)


def _let(body: str, **bindings: str) -> str:
    """Bind several values in order. The SQL form of :func:`~tillhouse.functions.expressions.let`."""
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (_kept, _none) -> _kept, {name} -> {body})"
    return body


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {quote_text(pattern)}, {quote_text(replacement)})"


def _quote_non_finite(name: str) -> str:
    """Convert unquoted ``NaN``, ``Infinity`` and ``-Infinity`` to JSON strings."""
    quoted = _regexp_replace(name, _NEXT_NON_FINITE, '$1"$2"')
    return (
        f"if(contains({name}, 'NaN') OR contains({name}, 'Infinity'), {quoted}, {name})"
    )


def _parse_strict(text: str, data_type: str, options: str = _STRICT_OPTIONS) -> str:
    """Parse ``text`` as ``data_type``, returning null if anything follows the first value.

    ``from_json`` ignores trailing content. To detect it, the text is parsed as the first of two
    array elements and accepted only if the second, a sentinel, follows immediately. The sentinel
    includes a hash of the text, so the text cannot contain it by accident.
    """
    if data_type.startswith("array"):
        prefix = "["
        suffix = "]"
        sentinel = "get(get(_pair, 1), 0)"
    else:
        prefix = '{"end":'
        suffix = "}"
        sentinel = "get(_pair, 1)['end']"
    wrapped_json = f"""concat('[', _json, ',{prefix}"', _seal, '"{suffix}]')"""
    return _let(
        f"if(size(_pair) = 2 AND try_cast({sentinel} AS string) = _seal, _pair[0], NULL)",
        _json=text,
        _seal="string(xxhash64(_json))",
        _pair=f"from_json({wrapped_json}, 'array<{data_type}>', map({options}))",
    )


def _parse_map(name: str, value_type: str = "string") -> str:
    return _parse_strict(_quote_non_finite(name), f"map<string,{value_type}>")


def _parse_array(name: str) -> str:
    return _parse_strict(_quote_non_finite(name), "array<string>")


def _exceeds_parser_limits(name: str) -> str:
    """Check whether rejected input is a valid object once strings are emptied and limits lifted."""
    blanked_json = _regexp_replace(_quote_non_finite(name), _NEXT_VALID_STRING, '$1""')
    parsed = _parse_strict(blanked_json, "struct<end:string>", _UNLIMITED_OPTIONS)
    return (
        f"if(octet_length({name}) > {_MIN_PARSER_LIMIT}, {parsed} IS NOT NULL, false)"
    )


def _parts(name: str) -> str:
    """Split a valid array into its elements, or a valid object into alternating keys and values."""
    opens_container = "endswith(_pieces[_at], '{') OR endswith(_pieces[_at], '[')"
    top_level_indices = f"""aggregate(
        sequence(0, size(_pieces) - 1),
        struct(0 AS depth, array(-1) AS places),
        (_seen, _at) -> struct(
            _seen.depth + if({opens_container}, 1, -1) AS depth,
            if(_seen.depth = 1, concat(_seen.places, array(_at)), _seen.places) AS places)
    ).places"""
    # Tab is a safe delimiter: whitespace between tokens is removed and JSON strings have no raw tabs.
    delimited = _regexp_replace("_piece", _NEXT_SEPARATOR, "$1\t")
    segment = f"if(array_contains(_outermost, _at), {delimited}, _piece)"
    return _let(
        "array_remove(split(substr(_marked, 2, length(_marked) - 2), '\\t'), '')",
        _tight=_regexp_replace(_quote_non_finite(name), _NEXT_SPACE, "$1"),
        _pieces=f"regexp_extract_all(_tight, {quote_text(_THROUGH_BRACKET)}, 0)",
        _outermost=top_level_indices,
        _marked=f"concat_ws('', transform(_pieces, (_piece, _at) -> {segment}))",
    )


def _as_text(part: str) -> str:
    return f"""CASE WHEN NOT startswith({part}, '"') THEN if({part} = 'null', NULL, {part})
                    WHEN contains({part}, '\\\\') THEN try_parse_json({part})::string
                    ELSE substr({part}, 2, length({part}) - 2) END"""


def _extract_members(name: str, parse_value: SqlBuilder) -> str:
    """Extract the ``keys`` and ``items`` of a valid object directly from its text."""

    def parse_alternating(offset: int, parse: SqlBuilder) -> str:
        selected = f"filter(_parts, (_part, _at) -> _at % 2 = {offset})"
        return f"transform({selected}, _part -> {parse('_part')})"

    members_sql = f"struct({parse_alternating(0, _as_text)} AS keys, {parse_alternating(1, parse_value)} AS items)"
    return _let(members_sql, _parts=_parts(name))


def _map_to_members(name: str) -> str:
    return f"struct(map_keys({name}) AS keys, map_values({name}) AS items)"


def _parse_text_members(name: str) -> str:
    return _let(
        f"""CASE WHEN _map IS NOT NULL AND NOT {name} RLIKE {quote_text(_NON_ROUND_TRIP_NUMBER)}
                 THEN {_map_to_members("_map")}
                 WHEN _map IS NOT NULL OR {_exceeds_parser_limits(name)}
                 THEN {_extract_members(name, _as_text)} END""",
        _map=_parse_map(name),
    )


def _lowercase_keys(members: str, by_spelling: bool) -> str:
    """Build a map from the lowercased ``keys`` of ``members`` to its ``items``."""
    priority = "array_position(_sent.keys, _sent.keys[_at])" if by_spelling else "_at"
    return _let(
        f"""if(size(array_distinct(_names)) = size(_names),
               map_from_arrays(_names, _sent.items), {_keep_last_per_key("_names", priority)})""",
        _sent=members,
        _names="transform(_sent.keys, _key -> lower(_key))",
    )


def _keep_last_per_key(keys: str, priority: str) -> str:
    """Map ``keys`` to ``_sent.items``, keeping each key's last item with the highest ``priority``."""
    entry = f"struct(_name AS name, {priority} AS priority, _at AS place)"
    deduplicated = (
        "filter(_sorted, (_one, _at) -> NOT _one.name <=> get(_sorted, _at + 1).name)"
    )
    return _let(
        f"map_from_entries(transform({deduplicated}, _one -> (_one.name, _sent.items[_one.place])))",
        _sorted=f"sort_array(transform({keys}, (_name, _at) -> {entry}))",
    )
