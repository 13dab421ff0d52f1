"""Exact decimal parsing and arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(12, 2)
MONEY_TOTAL_TYPE = DecimalType(22, 2)

_NUMERIC_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_numeric(text: Column) -> Column:
    """Check whether ``text`` is an ASCII decimal number with an optional sign and exponent."""
    return text.rlike(_NUMERIC_PATTERN)


def parse_money(text: Column) -> Column:
    """Parse ``text``, rounding half away from zero to cents; null if invalid or on overflow."""
    # Detect tiny values as doubles: rescaling 1e-999999999 as a decimal would stall the task.
    is_tiny = F.abs(text.try_cast("double")) < 0.001
    amount = F.when(is_tiny, F.lit(0).cast(MONEY_TYPE)).otherwise(
        text.try_cast(MONEY_TYPE)
    )
    return F.when(is_numeric(text), amount)


def money_or_zero(text: Column) -> Column:
    return F.coalesce(parse_money(text), F.lit(0).cast(MONEY_TYPE))


def total(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
