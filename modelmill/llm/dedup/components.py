"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from modelmill.execution import lookup_table, materialize_with_count


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between ``doc_id`` and ``partner``, map each node to the smallest id in its component.

    The smallest node itself has no row. Iterations grow logarithmically with the longest path and are not
    capped. Neighbours are aggregated and never collected into a list, so nodes may have any degree.
    """
    oriented = pairs.select(
        greatest("doc_id", "partner").alias("node"),
        least("doc_id", "partner").alias("parent"),
    )
    edges, _ = materialize_with_count(oriented.filter("node != parent").distinct())
    while True:
        symmetric_edges = edges.union(edges.select("parent", "node"))
        min_id = least(F.min("parent"), "node").alias("smallest")
        nodes = lookup_table(
            symmetric_edges.groupBy("node").agg(min_id, count("*").alias("degree"))
        )
        if nodes.filter("smallest < node AND degree > 1").isEmpty():
            return edges.toDF("doc_id", "partner")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = edges.join(
            nodes.selectExpr("node AS parent", "smallest"), "parent"
        )
        large_star = large_star.selectExpr("node", "smallest AS parent")
        # Small-star: keep only each node's smallest parent and connect its other parents to that one.
        min_parents = lookup_table(
            large_star.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        reparented = (
            large_star.join(min_parents, "node")
            .filter("parent != smallest")
            .select("parent", "smallest")
        )
        edges, _ = materialize_with_count(
            min_parents.union(reparented).distinct().toDF("node", "parent")
        )
