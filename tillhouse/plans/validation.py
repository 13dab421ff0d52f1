"""Validation of raw lines against the catalog's column types before they are curated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.names import RAW_DB, RAW_TABLE
from tillhouse.functions.expressions import let, string_array_literal
from tillhouse.functions.fields import kind_of
from tillhouse.operators.events import parse_line_event, drop_blank_lines
from tillhouse.sources.table import ParquetTable
from tillhouse.sources.workspace import cached

VALID = "valid"
MISTYPED = "mistyped"
MALFORMED = "malformed"

# JSON types accepted by each catalog type. Catalog types not listed here accept any value.
_COMPATIBLE_KINDS = {
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "boolean": ["boolean"],
    "struct": ["object"],
    "array": ["array"],
}


def classify_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each non-blank line with its ``status`` and any type mismatches in ``bad_columns``.

    Null values, missing columns and unregistered keys always pass validation.
    """
    is_raw_table = (F.col("db_name") == RAW_DB) & (F.col("table_name") == RAW_TABLE)
    registered = (
        catalog.filter(is_raw_table)
        .groupBy("data_type")
        .agg(F.collect_set("column_name"))
    )
    columns_by_type = dict(registered.collect())

    def validate_event(event: Column) -> Column:
        def find_type_mismatches(data_type: str, kinds: list[str]) -> Column:
            names = string_array_literal(columns_by_type.get(data_type, []))
            return F.filter(
                names, lambda name: ~let(event[name], kind_of).isin("null", *kinds)
            )

        def build_struct(bad_columns: Column) -> Column:
            is_mistyped = F.size(bad_columns) > 0
            status = (
                F.when(event.isNull(), MALFORMED)
                .when(is_mistyped, MISTYPED)
                .otherwise(VALID)
            )
            names = F.when(
                is_mistyped,
                F.array_join(F.sort_array(F.array_distinct(bad_columns)), ","),
            )
            return F.struct(status.alias("status"), names.alias("bad_columns"))

        return let(
            F.concat(
                *(find_type_mismatches(*rule) for rule in _COMPATIBLE_KINDS.items())
            ),
            build_struct,
        )

    return drop_blank_lines(lines).select(
        "*", F.inline(F.array(let(parse_line_event(lines), validate_event)))
    )


def validate_lines(
    lines: DataFrame,
    catalog: DataFrame,
    valid_path: str,
    quarantine_path: str,
    change_id: str | None = None,
) -> None:
    """Validate lines and append each, unchanged, to ``valid_path`` or ``quarantine_path``.

    Valid lines are ready to be appended to or merged into the curated table. Passing a
    ``change_id`` makes the writes idempotent, so retrying an interrupted run adds no duplicates.
    """
    spark = lines.sparkSession
    is_valid = F.col("status") == VALID
    with cached(classify_lines(lines, catalog)) as classified:
        ParquetTable(spark, quarantine_path).append(
            classified.filter(~is_valid), change_id
        )
        ParquetTable(spark, valid_path).append(
            classified.filter(is_valid).select(lines.columns), change_id
        )
