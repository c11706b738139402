"""Evaluate saved models on the test set to find where they generalise and where they overfit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.functions.expressions import aliased_columns
from treelab.model import ModelTables, TreeModel, load_model
from treelab.operators import traffic
from treelab.operators.scoring import score
from treelab.operators.structure import NODE_WEIGHT
from treelab.plans.records import load_census_records
from treelab.sources.outputs import OutputFolder


def tree_node_traffic(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_forest",
) -> DataFrame:
    """Count the test records and misclassifications at each node of a saved model.

    Compare the counts with `training_share` to find branches that are no longer used or accurate.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    nodes_df = traffic.node_traffic(_load_test_records(spark, data_dir, model), model)
    share_expr = f"{NODE_WEIGHT} / first({NODE_WEIGHT}) OVER (PARTITION BY tree_no ORDER BY node_no)"
    return nodes_df.select(
        "tree_no",
        "node_no",
        "n_records",
        "n_wrong",
        *aliased_columns(training_share=share_expr),
    )


def tree_depth_error_curve(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_deep_tree",
) -> DataFrame:
    """Compute the test error of a saved tree truncated at each depth.

    Levels beyond the depth with the lowest error only overfit the training data.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    nodes_df = traffic.node_traffic(_load_test_records(spark, data_dir, model), model)
    return traffic.error_by_depth(nodes_df).drop("model_name", "tree_no")


def tree_pruning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_deep_tree",
) -> DataFrame:
    """Prune every split of a saved tree that does not reduce the test error.

    Writes the remaining nodes to `pruned_nodes` and returns them with their original node numbers.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    nodes_df = traffic.node_traffic(_load_test_records(spark, data_dir, model), model)
    pruned_df = OutputFolder(spark, out_dir).write(
        "pruned_nodes", traffic.prune(nodes_df)
    )
    return pruned_df.selectExpr(
        "old_node_no AS node_no",
        "left_no < 0 AS is_leaf",
        "prediction",
        "n_records",
        "n_wrong",
    )


def forest_size_error_curve(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_forest",
) -> DataFrame:
    """Compute the test error of the first k trees of a saved forest, for every k.

    Once the error plateaus and `n_changed` approaches 0, more trees only add scoring time.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    return traffic.error_by_forest_size(
        _load_test_records(spark, data_dir, model), model
    )


def surrogate_leaf_agreement(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    surrogate_name: str = "income_surrogate",
    forest_name: str = "income_forest",
) -> DataFrame:
    """Compute per-leaf agreement between a saved surrogate and its forest on the test records.

    A leaf with low `agreement` should not be used to explain the forest's predictions.
    """
    tables = ModelTables.read(spark, model_dir or data_dir)
    surrogate = tables.load(surrogate_name)
    forest = tables.load(forest_name)
    fields = list(dict.fromkeys(surrogate.fields + forest.fields))
    surrogate_scores_df = score(
        load_census_records(spark, data_dir, "test", fields),
        surrogate,
        outputs=["leaf_no"],
    )
    surrogate_scores_df = surrogate_scores_df.filter(
        "status = 'scored'"
    ).withColumnRenamed("prediction", "leaf_class")
    forest_scores_df = score(
        surrogate_scores_df, forest, ["leaf_no", "leaf_class"], ["probability"]
    )
    paired_scores_df = forest_scores_df.filter("status = 'scored'")
    leaf_stats_df = paired_scores_df.groupBy("leaf_no").agg(
        *aliased_columns(
            n_records="count(*)",
            n_agree="count_if(prediction = leaf_class)",
            agreement="avg(int(prediction = leaf_class))",
            mean_forest_score1="avg(probability[1])",
        )
    )
    leaves_df = surrogate.tables.nodes.filter("left_no < 0").selectExpr(
        "node_no AS leaf_no", "prediction AS surrogate_prediction"
    )
    return leaves_df.join(leaf_stats_df, "leaf_no", "left").fillna(
        0, ["n_records", "n_agree"]
    )


def _load_test_records(
    spark: SparkSession, data_dir: str, model: TreeModel
) -> DataFrame:
    return load_census_records(spark, data_dir, "test", [*model.fields, "label"])
