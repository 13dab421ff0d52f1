"""Store query results as CSV with a header, under the lake's fixed results directory.

Files follow RFC 4180. Null is an empty field and the empty string is ``""``. Single-column results
are padded with an empty column, because CSV readers skip the blank line a null row would produce.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CalendarIntervalType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillhouse.functions.expressions import named
from tillhouse.lake import Lake
from tillhouse.operators.frames import conform_to_schema
from tillhouse.sources.files import FileSystem
from tillhouse.sources.staging import validate_folder_name, unique_name

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000


def save_query_result(df: DataFrame, lake: Lake, name: str) -> str:
    """Write ``df`` to a new subdirectory of the results directory and return its path.

    Callers control only ``name``, which is validated to prevent path traversal.
    """
    path = f"{lake.query_results}/{validate_folder_name(name, 'result name')}/{unique_name()}"
    renamed_df = df.toDF(*_deduplicate_column_names(df.columns))
    csv_df = renamed_df.select(
        *(_csv_value(f).alias(f.name) for f in renamed_df.schema)
    )
    writer = conform_to_schema(csv_df, _pad_schema(csv_df.schema)).write.options(
        **_CSV_OPTIONS
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(path)
    FileSystem(df.sparkSession, path).write_text(
        f"{path}/_schema.json", csv_df.schema.json()
    )
    return path


def read_query_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored query result using its saved schema."""
    schema_json = FileSystem(spark, path).read_text(f"{path}/_schema.json")
    schema = StructType.fromJson(json.loads(schema_json))
    # By default Spark also reads "" as null. A unique nullValue sentinel prevents that.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=unique_name())
    return conform_to_schema(
        reader.csv(path, schema=_pad_schema(schema), mode="FAILFAST"), schema
    )


def _pad_schema(schema: StructType) -> StructType:
    if len(schema) > 1:
        return schema
    return StructType([*schema, StructField(f"{schema[0].name}_", StringType())])


def _csv_value(field: StructField) -> Column:
    value = named(field.name)
    match field.dataType:
        case ArrayType() | MapType() | StructType() | VariantType():
            return F.to_json(value)
        case BinaryType():
            return F.hex(value)
        case NullType() | CalendarIntervalType():
            return value.cast("string")
    return value


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Append underscores to duplicate column names, which queries allow but files do not."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
