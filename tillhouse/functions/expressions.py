"""Helpers for building expressions from dynamic column names and values."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression in each ``CASE`` branch that references it, which multiplies
    the cost of parsing. An ``aggregate`` over an empty array passes its initial value directly
    to the finish function as a lambda variable, which is read without being recomputed.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda bound: body(bound))


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def named(name: str) -> Column:
    """Return the top-level column ``name``, treating special characters literally."""
    return F.col(quote_name(name))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
