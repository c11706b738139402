"""Export all saved trees in a directory in human-readable formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.model import ModelTables
from treelab.operators import structure
from treelab.plans.training.reports import write_documents
from treelab.sources.outputs import OutputFolder


def tree_node_export(
    spark: SparkSession, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nodes of all saved trees to a denormalized `nodes` table.

    Each row has the node's parent, depth, class name, split field, and left and right categories.
    """
    nodes_df = structure.denormalize_nodes(ModelTables.read(spark, model_dir))
    export_df = nodes_df.drop("left_no", "right_no", "training_weight")
    return OutputFolder(spark, out_dir).write("nodes", export_df)


def tree_json_export(
    spark: SparkSession, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each saved tree as a nested JSON document for visualisation tools.

    Writes `documents` as JSON Lines: one line per tree, with the nested root under `tree_json`.
    """
    return write_documents(
        OutputFolder(spark, out_dir), ModelTables.read(spark, model_dir)
    )


def tree_rule_lines(spark: SparkSession, model_dir: str) -> DataFrame:
    """Render all saved trees as indented rules, one row per line of text.

    Order by `line_no` to read a tree's `line_text`. The other columns hold each line's components.
    """
    return structure.rule_lines(ModelTables.read(spark, model_dir)).drop("named_text")


def tree_leaf_conditions(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the conditions a record must satisfy to reach each leaf of the saved trees.

    There is one row per leaf and field on its path, with numeric bounds or the allowed `categories`.
    """
    return structure.leaf_conditions(ModelTables.read(spark, model_dir))


def saved_feature_importances(spark: SparkSession, model_dir: str) -> DataFrame:
    """Rank each saved model's features by impurity-based importance.

    A model's importances sum to 1, unless it has no splits.
    """
    return structure.feature_importances(ModelTables.read(spark, model_dir))
