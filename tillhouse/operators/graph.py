"""Graph traversal to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor costs at most one
iteration. Many nodes may link to the same node; the joins rely on adaptive query execution to
handle that skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.workspace import materialize, materialize_with_metrics

_JUMPS_PER_PASS = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by pointer jumping along its ``parent`` links.

    ``links`` has one row per node and is read several times, so it should be cheap to compute.
    The result replaces ``parent`` with ``root`` and ``depth``. Both are null for nodes whose path
    ends in a cycle.
    """
    depth = F.col("depth")
    # Invariant: each node points to its ancestor ``max_depth`` hops away, or to its root if closer.
    active = links.withColumnRenamed("parent", "root").withColumn(
        "depth", F.lit(1).cast("bigint")
    )
    resolved, max_depth = active.limit(0), 1
    while True:
        pointers = resolved.unionByName(active).select(
            F.col("node").alias("_from"),
            F.col("root").alias("_to"),
            depth.alias("_steps"),
        )
        for _ in range(_JUMPS_PER_PASS):
            active = (
                active.join(pointers, F.col("root") == F.col("_from"), "left")
                .withColumns(
                    {
                        "root": F.coalesce("_to", "root"),
                        "depth": depth + F.zeroifnull("_steps"),
                    }
                )
                .drop("_from", "_to", "_steps")
            )
        max_depth *= _JUMPS_PER_PASS + 1
        updated, counts = materialize_with_metrics(
            active,
            at_reach=F.count_if(depth == max_depth),
            just_short=F.count_if(depth == max_depth - 1),
        )
        resolved = resolved.unionByName(updated.filter(depth < max_depth))
        active = updated.filter(depth == max_depth)
        # A path to a root has a node at every depth, so any node beyond a gap must lead to a cycle.
        if not (counts["at_reach"] and counts["just_short"]):
            return resolved.unionByName(
                active.drop("root", "depth"), allowMissingColumns=True
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its connected component.

    Each edge must have ``low`` < ``high``. Roots have no row of their own. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees, which at least halves
    the graph every two iterations.
    """
    edges, counts = materialize_with_metrics(edges, remaining=F.count("*"))
    root_mappings = []
    while counts["remaining"]:
        parent_links = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = find_roots(materialize(parent_links)).drop("depth")
        root_mappings.append(roots)
        relabeled_edges = _relabel(_relabel(edges, "low", roots), "high", roots)
        contracted_edges = relabeled_edges.filter(F.col("low") != F.col("high")).select(
            F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
        )
        edges, counts = materialize_with_metrics(
            contracted_edges.distinct(), remaining=F.count("*")
        )

    # Resolve in reverse from the last (smallest) mapping so each node is looked up only once.
    components = (
        root_mappings.pop()
        if root_mappings
        else edges.selectExpr("high AS node", "low AS root")
    )
    for roots in reversed(root_mappings):
        components = components.unionByName(
            materialize(_relabel(roots, "root", components))
        )
    return components


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    mapping = roots.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
    joined = df.join(mapping, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
