"""Net refunds, adjustments and instalments against their original sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.graph import find_roots
from tillhouse.sources.workspace import materialize


def compute_net_sales_by_original(sales: DataFrame) -> DataFrame:
    """Return the id count, maximum chain depth and net sales for each original sale.

    References are followed transitively, and each id contributes the amount from its latest load.
    An id whose ``ref_id`` is null or not in the table is an original. Ids whose chain ends in a
    cycle are aggregated into one row with a null ``original_id``.
    """
    node, parent = F.col("node"), F.col("parent")
    nodes = materialize(
        sales.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("node"))
        .agg(
            F.max(F.struct("load_date", "sales"))["sales"].alias("amount"),
            F.min("ref_id").alias("ref_id"),
        )
    )
    # Most sales have no ref_id, so limit the graph traversal to those that do.
    edges = materialize(
        nodes.filter(F.col("ref_id").isNotNull())
        .join(nodes.select(node.alias("parent")), F.col("ref_id") == parent, "left")
        .drop("ref_id")
    )
    originals = nodes.filter(F.col("ref_id").isNull()).union(
        edges.filter(parent.isNull())
    )
    nodes_with_roots = find_roots(edges.filter(parent.isNotNull())).unionByName(
        originals.select(node, "amount", node.alias("root"), F.lit(0).alias("depth"))
    )
    return nodes_with_roots.groupBy(F.col("root").alias("original_id")).agg(
        F.count("*").alias("id_count"),
        F.max("depth").cast("int").alias("max_depth"),
        total("amount").alias("net_sales"),
    )
