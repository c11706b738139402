"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.llm.tables import TempTableScope


def connected_components(edges: DataFrame, scope: TempTableScope) -> DataFrame:
    """Label every `node` in `edges` (`node`, `other`) with its `component`, a member node's id.

    Each round merges every node into the lowest-ranked of itself and its neighbours. Ranks are
    re-randomised each round, so even a long chain shrinks by a constant factor. Neighbours are
    aggregated map-side before the shuffle, and plain joins let Spark split skewed partitions.
    """
    mappings = []
    edges = scope.store(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(scope.store(_select_merge_targets(edges, len(mappings))))
        merged = map_to_components(
            map_to_components(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        cols = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges = scope.store(merged.filter("node != other").select(*cols).distinct())
    components = mappings.pop()
    while mappings:
        components = scope.store(
            map_to_components(mappings.pop(), "component", components)
        )
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in `column` with their component ids, leaving unmatched nodes unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(column: str) -> Column:
        # Most edges point to a group's smallest node, so id order resolves those in round one.
        return F.xxhash64(F.lit(iteration), column) if iteration else F.col(column)

    symmetric_edges = edges.unionByName(
        edges.selectExpr("other AS node", "node AS other")
    )
    candidate = F.when(rank("node") < rank("other"), F.col("node")).otherwise(
        F.col("other")
    )
    merge_target = F.min_by(candidate, F.least(rank("node"), rank("other")))
    return symmetric_edges.groupBy("node").agg(merge_target.alias("component"))
