"""Train a random forest or a single decision tree on packed rows, using Gini impurity.

In each pass, tasks aggregate their blocks into histograms for the frontier nodes. Histograms are
shuffled by tree and summed, and only the best splits are collected to the driver. The result
matches the forest Spark ML trains from the same rows and seed, where Spark ML holds about 1 KB of
objects per record at 50 trees.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, repeat

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from treelab.functions.expressions import quoted
from treelab.functions.feature_draws import feature_subsets
from treelab.functions.histograms import Bins, Frontier, Node, Split, gini
from treelab.operators import forest_rows
from treelab.operators.classifier import SAVED_NODE_SCHEMA, FeatureSlot
from treelab.operators.forest_rows import Block
from treelab.session import run_concurrently
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import generate_unique_path

CELLS_PER_MB = 2**17

# Number of consecutive blocks processed per tree while its tables are in the CPU cache.
_BLOCKS_PER_BATCH = 8


def fit_forest(
    df: DataFrame,
    slots: Sequence[FeatureSlot],
    label_col: str,
    n_classes: int,
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Fit a random forest using the size parameters and seed of `estimator`.

    `df` should be cached and encoded, with one row per record.
    """
    n_rows = df.count()
    n_trees = estimator.getNumTrees()
    seed = estimator.getSeed()
    n_bins = min(estimator.getMaxBins(), n_rows)
    df = df.select(*(quoted(slot.field) for slot in slots), quoted(label_col))
    bins = forest_rows.find_bins(df, n_rows, slots, n_classes, n_bins, seed)
    blocks = forest_rows.pack_forest_blocks(df, n_rows, bins, n_classes, n_trees, seed)
    if n_rows >= forest_rows.MIN_MERGED_ROWS:
        blocks = forest_rows.merge_duplicate_rows(blocks)
    roots = [Node(tree_id, 0, [0] * n_classes) for tree_id in range(n_trees)]
    subsets = feature_subsets(seed, len(slots), math.ceil(math.sqrt(len(slots))))
    _grow_trees(df.sparkSession, roots, blocks, n_rows, bins, subsets, estimator)
    return _to_spark_model(df.sparkSession, roots, bins, estimator)


def fit_tree(
    df: DataFrame,
    slots: Sequence[FeatureSlot],
    label_col: str,
    n_classes: int,
    estimator: DecisionTreeClassifier,
) -> DecisionTreeClassificationModel:
    """Fit a single decision tree as in `fit_forest`, without bootstrapping or feature sampling."""
    n_rows = df.count()
    n_bins = min(estimator.getMaxBins(), n_rows)
    df = df.select(*(quoted(slot.field) for slot in slots), quoted(label_col))
    bins = forest_rows.find_bins(
        df, n_rows, slots, n_classes, n_bins, estimator.getSeed()
    )
    blocks = forest_rows.pack_tree_blocks(df, n_rows, bins, n_classes)
    roots = [Node(0, 0, [0] * n_classes)]
    subsets = repeat(list(range(len(slots))))
    _grow_trees(df.sparkSession, roots, blocks, n_rows, bins, subsets, estimator)
    return _to_spark_model(df.sparkSession, roots, bins, estimator)


def _grow_trees(
    spark: SparkSession,
    roots: Sequence[Node],
    blocks: RDD[Block],
    n_rows: int,
    bins: Sequence[Bins],
    subsets: Iterator[list[int]],
    estimator: DecisionTreeClassifier | RandomForestClassifier,
) -> None:
    """Grow the trees in place, splitting one batch of nodes per pass until none remain."""
    n_classes = len(roots[0].class_counts)
    max_depth = estimator.getMaxDepth()
    n_bins = min(estimator.getMaxBins(), n_rows)
    histogram_sizes = [
        n_classes * _reserved_bins(feature_bins, n_bins) for feature_bins in bins
    ]
    node_stack = list(roots)
    cell_budget = estimator.getMaxMemoryInMB() * CELLS_PER_MB
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while node_stack:
            nodes_by_tree = _select_nodes_to_split(
                node_stack, subsets, histogram_sizes, cell_budget
            )
            frontiers = {
                i: Frontier(roots[i], nodes, bins) for i, nodes in nodes_by_tree.items()
            }
            splits = _find_best_splits(blocks, frontiers, n_classes, n_rows)
            for tree_id in _scala_map_order(spark, nodes_by_tree):
                for node, split in zip(
                    nodes_by_tree[tree_id], splits[tree_id], strict=True
                ):
                    node_stack += _split(node, split, max_depth)
    finally:
        blocks.unpersist()


def _reserved_bins(feature_bins: Bins, n_bins: int) -> int:
    """Return the number of bins a feature reserves in the per-pass memory budget.

    Feature subsets are sampled pass by pass, so this value affects the trained forest.
    """
    if feature_bins.all_subsets:
        return 2 ** (feature_bins.n_codes - 1) - 1
    return (
        n_bins
        if feature_bins.n_codes == 1 and feature_bins.thresholds is None
        else feature_bins.n_codes
    )


def _select_nodes_to_split(
    node_stack: list[Node],
    subsets: Iterator[list[int]],
    histogram_sizes: Sequence[int],
    cell_budget: int,
) -> dict[int, list[Node]]:
    """Pop nodes from `node_stack` while they fit in `cell_budget`, and group them by tree.

    Samples candidate features for each node. The first node is selected even if over budget.
    """
    nodes_by_tree = defaultdict(list)
    while node_stack:
        node = node_stack[-1]
        node.candidates = next(subsets)
        cell_budget -= sum(
            histogram_sizes[feature_index] for feature_index in node.candidates
        )
        if cell_budget < 0 and nodes_by_tree:
            break
        nodes_by_tree[node.tree_no].append(node_stack.pop())
    return nodes_by_tree


def _scala_map_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return tree IDs in Scala map iteration order, so that feature sampling matches Spark ML."""
    scala_map = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(tree_ids), True))
    return [int(tree_id) for tree_id in scala_map.keysIterator().mkString(" ").split()]


def _find_best_splits(
    blocks: RDD[Block], frontiers: Mapping[int, Frontier], n_classes: int, n_rows: int
) -> dict[int, list[Split]]:
    """Find the best split for each tree's frontier nodes in a single pass over the blocks."""
    bc_frontiers = blocks.context.broadcast(frontiers)
    count_dtype = np.uint32 if n_rows < 2**31 else np.int64

    def build_histograms(
        partition: Iterable[Block],
    ) -> Iterable[tuple[int, np.ndarray]]:
        histograms = {
            i: np.zeros(frontier.n_cells, count_dtype)
            for i, frontier in bc_frontiers.value.items()
        }
        decoded_blocks = (
            (packed // n_classes, packed, weights) for packed, weights in partition
        )
        for batch in batched(decoded_blocks, _BLOCKS_PER_BATCH):
            for tree_id, frontier in bc_frontiers.value.items():
                for codes, packed, weights in batch:
                    frontier.count(histograms[tree_id], codes, packed, weights[tree_id])
        return histograms.items()

    def select_splits(
        tree_histogram: tuple[int, np.ndarray],
    ) -> tuple[int, list[Split]]:
        tree_id, histogram = tree_histogram
        return tree_id, list(
            bc_frontiers.value[tree_id].best_splits(histogram.astype(np.int64))
        )

    n_tasks = min(len(frontiers), blocks.getNumPartitions())
    merged_histograms = blocks.mapPartitions(build_histograms).reduceByKey(
        partial(np.add, dtype=np.int64), n_tasks
    )
    try:
        return merged_histograms.map(select_splits).collectAsMap()
    finally:
        bc_frontiers.destroy()


def _split(node: Node, split: Split, max_depth: int) -> list[Node]:
    """Apply `split` if its gain is positive and depth allows; return the splittable children."""
    node.class_counts, node.gain = [sum(pair) for pair in zip(*split.sides)], split.gain
    if node.gain > 0 and node.depth < max_depth:
        node.feature_no, node.goes_left = split.feature_no, split.goes_left
        node.children = tuple(
            Node(node.tree_no, node.depth + 1, counts) for counts in split.sides
        )
    impure_children = (
        child
        for child in node.children
        if max(child.class_counts) < sum(child.class_counts)
    )
    return [child for child in impure_children if child.depth < max_depth]


def _majority_class(node: Node) -> int:
    return node.class_counts.index(max(node.class_counts))


def _saved_nodes(root: Node, bins: Sequence[Bins]) -> Iterator[dict]:
    """Yield a tree's nodes in Spark ML's persistence format.

    Splits whose leaves all predict the same class are first pruned in place.
    """
    for node in reversed(list(root.subtree())):
        leaf_predictions = [
            _majority_class(child) for child in node.children if not child.children
        ]
        if len(leaf_predictions) == 2 and leaf_predictions[0] == leaf_predictions[1]:
            node.children = ()
    node_ids = {node: node_id for node_id, node in enumerate(root.subtree())}
    impurities = gini(np.array([node.class_counts for node in node_ids]).T)
    for node, node_id in node_ids.items():
        split, (left, right) = (-1, [], -1), [
            node_ids[child] for child in node.children
        ] or (-1, -1)
        if node.children:
            feature_bins = bins[node.feature_no]
            left_codes = np.flatnonzero(node.goes_left).tolist()
            if feature_bins.thresholds is None:
                split = node.feature_no, left_codes, feature_bins.n_codes
            else:
                split = node.feature_no, [feature_bins.thresholds[left_codes[-1]]], -1
        yield {
            "id": node_id,
            "prediction": _majority_class(node),
            "impurity": impurities[node_id] if node.gain >= 0 else -1,
            "impurityStats": node.class_counts,
            "gain": node.gain if node.children else -1,
            "leftChild": left,
            "rightChild": right,
            "split": split,
            "rawCount": sum(node.class_counts),
        }


def _to_spark_model(
    spark: SparkSession,
    roots: Sequence[Node],
    bins: Sequence[Bins],
    estimator: DecisionTreeClassifier | RandomForestClassifier,
) -> DecisionTreeClassificationModel | RandomForestClassificationModel:
    """Convert the trees to a Spark ML model.

    PySpark only accepts nodes from a saved model, so they are written out and loaded back.
    """
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    dimensions = {"numFeatures": len(bins), "numClasses": len(roots[0].class_counts)}

    def build_metadata(
        model_type: str, uid: str, param_names: Iterable[str], **extra: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
            "paramMap": {name: params[name] for name in param_names},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | dimensions | extra)

    node_schema = f"{SAVED_NODE_SCHEMA}, rawCount bigint"
    if isinstance(estimator, DecisionTreeClassifier):
        metadata_rows = [(build_metadata("DecisionTree", estimator.uid, params),)]
        parts = {
            "metadata": (metadata_rows, "value string", "text"),
            "data": (
                [[*n.values()] for n in _saved_nodes(roots[0], bins)],
                node_schema,
                "parquet",
            ),
        }
        return DecisionTreeClassificationModel.load(_write_model_parts(spark, parts))

    shared_params = "impurity", "maxBins", "maxDepth", "seed"
    tree_rows = [
        (i, build_metadata("DecisionTree", f"dtc_{i}", shared_params), 1.0)
        for i in range(len(roots))
    ]
    node_rows = [
        (root.tree_no, node) for root in roots for node in _saved_nodes(root, bins)
    ]
    metadata_rows = [
        (build_metadata("RandomForest", estimator.uid, params, numTrees=len(roots)),)
    ]
    parts = {
        "metadata": (metadata_rows, "value string", "text"),
        "treesMetadata": (
            tree_rows,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        "data": (node_rows, f"treeID int, nodeData struct<{node_schema}>", "parquet"),
    }
    return RandomForestClassificationModel.load(_write_model_parts(spark, parts))


def _write_model_parts(
    spark: SparkSession, parts: Mapping[str, tuple[Sequence, str, str]]
) -> str:
    """Write `parts` to a new model directory and return its path.

    `parts` maps each subdirectory name to its (rows, schema, file format).
    """
    model_path = generate_unique_path(spark, "model")
    write_tasks = [
        partial(
            create_literal_dataframe(spark, rows, schema).write.save,
            f"{model_path}/{name}",
            file_format,
        )
        for name, (rows, schema, file_format) in parts.items()
    ]
    run_concurrently(spark, write_tasks)
    return model_path
