"""Generic DataFrame utilities with no sales-specific logic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.expressions import named


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (named(f.name) if f.name in existing_columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in as_schema(schema)
        )
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers that is evaluated without a Python worker."""
    struct_type = as_schema(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def write_if_not_empty(df: DataFrame, write: Callable[[DataFrame], object]) -> bool:
    """Call ``write(df)`` unless ``df`` is empty. Returns whether it was called."""
    if df.isEmpty():
        return False
    write(df)
    return True


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Put the large side on the left. Null-safe join keys force a separate shuffle on each side, even
    one already grouped by those keys, which lets adaptive query execution split a skewed key.
    """
    aliases = {
        key: unique_column_name(f"_right_{key}", left.columns + right.columns)
        for key in keys
    }
    conditions = [named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
