"""Run a principal's SQL against catalog tables with column-level access control.

Intended for services that submit SQL on behalf of users. It does not restrict anyone with direct
access to the Spark session or the underlying files.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.catalog.names import (
    CURATED_DB,
    RAW_DB,
    RAW_TABLE,
    SALES_TABLE,
    SUMMARY_TABLE,
)
from tillhouse.catalog.serving import query_lake
from tillhouse.functions.expressions import quote_name, quote_text
from tillhouse.governance.extracts import get_readable_columns

_TABLE_DATABASES = {
    RAW_TABLE: RAW_DB,
    SALES_TABLE: CURATED_DB,
    SUMMARY_TABLE: CURATED_DB,
}

# Matches a string literal (preserved) or the database qualifier of a known table (stripped).
_QUALIFIER = re.compile(
    r"""('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")|(?:\bspark_catalog\.)?(?:"""
    + "|".join(
        rf"`?\b{db}`?\s*\.\s*(?=`?{table}\b)" for table, db in _TABLE_DATABASES.items()
    )
    + ")",
    re.IGNORECASE,
)
# Logical plan leaf nodes that do not read stored data.
_ALLOWED_LEAF_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}


def query_as(
    spark: SparkSession, principal: str, sql: str, grants: DataFrame
) -> DataFrame:
    """Run a query with each table restricted to the columns currently granted to ``principal``.

    The query is first analyzed against empty stub tables with those columns. If analysis fails or
    the plan still reads stored data, a ``PermissionError`` is raised. This blocks unauthorized
    columns in any clause, other tables, views, file paths and write statements.
    """
    sql = _QUALIFIER.sub(lambda match: match[1] or "", sql.strip().rstrip(";"))
    stub_ctes, restricted_ctes = {}, {}
    for table, database in _TABLE_DATABASES.items():
        qualified_name = f"{database}.{table}"
        if table in sql.lower() and spark.catalog.tableExists(qualified_name):
            df = spark.table(qualified_name)
            if columns := get_readable_columns(
                df, grants, [principal], database, table
            )[principal]:
                schema_literal = quote_text(
                    StructType([df.schema[c] for c in columns]).json()
                )
                stub_ctes[table] = (
                    f"SELECT inline(array(from_json('{{}}', {schema_literal})))"
                )
                restricted_ctes[table] = (
                    f"SELECT {', '.join(map(quote_name, columns))} FROM {qualified_name}"
                )
    try:
        dry_run_df = query_lake(spark, _prepend_ctes(stub_ctes, sql))
    except AnalysisException as error:
        raise PermissionError(
            f"{principal!r} may not run this: {error.getCondition()}"
        ) from None
    if _has_external_access(dry_run_df):
        raise PermissionError(
            f"{principal!r} may read only granted columns of the lake's tables"
        )
    return query_lake(spark, _prepend_ctes(restricted_ctes, sql))


def _prepend_ctes(ctes: dict[str, str], sql: str) -> str:
    definitions = ", ".join(f"{name} AS ({query})" for name, query in ctes.items())
    return f"WITH {definitions} (\n{sql}\n)" if ctes else sql


def _has_external_access(df: DataFrame) -> bool:
    """Check whether the query or any subquery reads stored data or uses JVM reflection."""
    plan = df._jdf.queryExecution().analyzed()
    plans = [plan, *_seq_to_list(plan.subqueriesAll())]
    leaf_names = {
        leaf.nodeName()
        for subplan in plans
        for leaf in _seq_to_list(subplan.collectLeaves())
    }
    return (
        not leaf_names <= _ALLOWED_LEAF_NODES
        or "CallMethodViaReflection" in plan.toJSON()
    )


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
