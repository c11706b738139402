"""Model evaluation on labelled records: per-node counts, error curves and pruning.

Each operator scans the records once, using those that have a label and can be scored. Counts are
pre-aggregated per task, so shuffle size depends on the model size rather than the record count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import index_of, aliased_columns
from treelab.functions.routing import argmax_class
from treelab.model import TreeModel
from treelab.operators.counting import sum_partial_aggregates
from treelab.operators.scoring import encode_evaluable, score
from treelab.operators.structure import (
    TREE_WINDOW,
    TREE_KEY,
    aggregate_trees,
    with_paths,
)


def node_traffic(
    records: DataFrame, model: TreeModel, label: str = "label"
) -> DataFrame:
    """Return the node table with counts of records reaching and misclassified by each node.

    `n_records` counts all records that reach the node; `n_wrong` uses the node's own prediction.
    """
    router = model.router

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last column counts labels that are unknown to the model.
        leaf_counts = np.zeros((router.n_nodes, len(router.class_counts) + 1), np.int64)
        for chunk in router.chunks(batch.columns for batch in batches):
            bins = (
                router.leaves(chunk) * leaf_counts.shape[1]
                + chunk[-1] % leaf_counts.shape[1]
            )
            leaf_counts += np.bincount(
                bins.ravel(), minlength=leaf_counts.size
            ).reshape(leaf_counts.shape)
        node_counts = router.subtree_sums(leaf_counts)
        counts = {
            "tree_no": router.tree_no,
            "node_no": router.node_no,
            "n": node_counts.sum(axis=1),
            "n_right": node_counts[np.arange(router.n_nodes), router.prediction],
        }
        yield pa.record_batch(counts).filter(counts["n"] > 0)

    partial_counts = encode_evaluable(records, model, label).mapInArrow(
        count_partition, "tree_no int, node_no int, n bigint, n_right bigint"
    )
    totals = partial_counts.groupBy("tree_no", "node_no").agg(
        *aliased_columns(n_records="sum(n)", n_wrong="sum(n - n_right)")
    )
    nodes = model.tables.nodes.join(totals, ["tree_no", "node_no"], "left")
    return nodes.fillna(0, ["n_records", "n_wrong"])


def class_traffic(
    records: DataFrame, model: TreeModel, label: str = "label", weight_sql: str = "1"
) -> DataFrame:
    """Return a single tree's node table with per-class record counts in `passing_counts`.

    `weight_sql` is a SQL expression for the number of records each input row represents.
    """
    if model.n_trees > 1:
        raise ValueError(
            f"{model.name!r} is a forest; classes are counted along one tree"
        )
    class_index = index_of(label, model.class_names)
    classes = range(len(model.class_names))
    by_leaf = score(records, model, outputs=["leaf_no"]).groupBy(
        *aliased_columns(node_no="leaf_no")
    )
    count_exprs = {
        f"n{i}": f"sum(if({class_index} = {i}, {weight_sql}, 0))" for i in classes
    }
    leaf_counts = by_leaf.agg(*aliased_columns(**count_exprs))
    path_nodes_sql = (
        "array_append(transform(path, branch -> shiftright(branch, 1)), node_no)"
    )
    joined = with_paths(model.tables.nodes).join(leaf_counts, "node_no", "left")
    totals_sql = ", ".join(f"coalesce(sum(n{i}), 0)" for i in classes)
    by_node = joined.withColumn("node_no", F.explode(F.expr(path_nodes_sql))).groupBy(
        "node_no"
    )
    node_counts = by_node.agg(*aliased_columns(passing_counts=f"array({totals_sql})"))
    return model.tables.nodes.join(node_counts, "node_no")


def error_by_depth(node_stats: DataFrame) -> DataFrame:
    """Compute each tree's leaf count and error at every `max_depth` from `node_traffic` output.

    An internal node acts as a leaf only when the tree is truncated at its depth. A leaf counts at
    its own depth and every greater one.
    """
    nodes = with_paths(node_stats).selectExpr("*", "size(path) AS depth")
    leaves_by_depth = nodes.selectExpr(
        "*", f"if(left_no < 0, max(depth) OVER ({TREE_WINDOW}), depth) AS last_cut"
    ).selectExpr("*", "explode(sequence(depth, last_cut)) AS max_depth")
    return leaves_by_depth.groupBy(*TREE_KEY, "max_depth").agg(
        *aliased_columns(
            n_leaves="int(count(*))",
            n_records="sum(n_records)",
            n_wrong="sum(n_wrong)",
            test_error="try_divide(sum(n_wrong), sum(n_records))",
        )
    )


def prune(node_stats: DataFrame) -> DataFrame:
    """Apply reduced-error pruning to the output of `node_traffic`.

    Returns each tree's smallest minimum-error subtree. Nodes are renumbered, so the result can be
    saved and used for scoring like any other node table. It also includes `old_node_no`,
    `n_records` and `n_wrong`, the errors remaining in the node's subtree.
    """
    # Each iteration propagates the minimum error counts up one level.
    min_errors_sql = """aggregate(
        sequence(0, array_max(transform(paths, path -> size(path)))),
        nodes.n_wrong,
        (fewest, pass) -> transform(nodes, node -> if(node.left_no < 0, node.n_wrong,
            least(node.n_wrong, fewest[node.left_no] + fewest[node.right_no]))))"""
    trees = aggregate_trees(node_stats).selectExpr("*", f"{min_errors_sql} AS fewest")
    flagged_nodes = trees.selectExpr(
        *TREE_KEY,
        """inline(transform(nodes, (node, no) -> struct(
            node,
            paths[no] AS path,
            fewest[no] AS n_wrong,
            fewest[no] < node.n_wrong AS splits,
            forall(transform(paths[no], branch -> shiftright(branch, 1)),
                   above -> fewest[above] < nodes[above].n_wrong) AS remains)))""",
    )
    # With breadth-first numbering, the children of the k-th split are nodes 2k - 1 and 2k.
    bfs_window = f"OVER ({TREE_WINDOW} ORDER BY size(path), path)"
    return flagged_nodes.filter("remains").selectExpr(
        *TREE_KEY,
        f"row_number() {bfs_window} - 1 AS node_no",
        "node.prediction",
        "node.impurity",
        "node.class_counts",
        "if(splits, node.gain, -1) AS gain",
        f"if(splits, 2 * int(count_if(splits) {bfs_window}) - 1, -1) AS left_no",
        f"if(splits, 2 * int(count_if(splits) {bfs_window}), -1) AS right_no",
        "if(splits, node.feature_no, -1) AS feature_no",
        "if(splits, node.split_values, array()) AS split_values",
        "if(splits, node.n_categories, -1) AS n_categories",
        "node.node_no AS old_node_no",
        "node.n_records",
        "n_wrong",
    )


def error_by_forest_size(
    records: DataFrame, model: TreeModel, label: str = "label"
) -> DataFrame:
    """Compute the error of the first `n_trees` trees, for every forest size.

    `n_changed` counts the predictions that differ from those of the full forest.
    """
    router = model.router

    def count_partition(batches: Iterable[pa.RecordBatch]) -> pa.Table:
        n_records, n_wrong, n_changed = np.zeros((3, router.n_trees), np.int64)
        for chunk in router.chunks(batch.columns for batch in batches):
            probabilities = router.class_shares.take(router.leaves(chunk), axis=1)
            predictions = argmax_class(probabilities.cumsum(axis=1))
            n_records += chunk.shape[1]
            n_wrong += (predictions != chunk[-1]).sum(axis=1)
            n_changed += (predictions != predictions[-1]).sum(axis=1)
        n_trees = np.arange(1, router.n_trees + 1, dtype=np.int32)
        return pa.table(
            {
                "n_trees": n_trees,
                "n_records": n_records,
                "n_wrong": n_wrong,
                "n_changed": n_changed,
            }
        )

    totals = sum_partial_aggregates(
        encode_evaluable(records, model, label), count_partition, ["n_trees"]
    )
    return totals.selectExpr("*", "try_divide(n_wrong, n_records) AS test_error")
