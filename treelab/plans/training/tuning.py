"""Tuning jobs for the income tree: depth selection, feature elimination and per-area models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS, CENSUS_CORE
from treelab.operators.grouped_trees import train_per_group
from treelab.operators.parsing import filter_complete_records
from treelab.operators.selection import cross_validate_depths, eliminate_fields
from treelab.plans.records import load_census_records
from treelab.plans.training.census import INCOME_TREE


def census_tree_cross_validation(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (5, 6, 10),
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate candidate depths for the income tree using only the training set.

    Returns one row per depth and fold. `is_best` marks the most accurate depth.
    """
    train_df = load_census_records(spark, data_dir, "train", keep=["record_id"])
    return cross_validate_depths(
        train_df, "record_id", CENSUS_CORE, INCOME_TREE, depths, n_folds
    )


def census_field_elimination(
    spark: SparkSession, data_dir: str, n_dropped: int = 3
) -> DataFrame:
    """Run recursive feature elimination for the income tree.

    Trains on all 14 census fields, then drops the least important and retrains, `n_dropped` times.
    Returns the feature importances and test accuracy of each round.
    """
    train_df = load_census_records(
        spark, data_dir, "train", CENSUS.columns, keep=["record_id"]
    )
    test_df = load_census_records(spark, data_dir, "test", CENSUS.columns)
    steps_df = eliminate_fields(
        train_df, test_df, CENSUS, INCOME_TREE, n_dropped, "record_id"
    )
    return steps_df.withColumnRenamed("step_no", "round_no")


def area_income_trees(
    spark: SparkSession, data_dir: str, max_depth: int = 3, min_records: int = 100
) -> DataFrame:
    """Train a shallow tree per area and use it to score that area's test records.

    Per-area trees can capture local patterns. Areas with fewer than `min_records` training records
    get no tree and are omitted from the output.
    """
    train_df = load_census_records(spark, data_dir, "train", keep=["area_id"])
    trees = train_per_group(train_df, "area_id", CENSUS_CORE, max_depth, min_records)
    test_df = load_census_records(
        spark, data_dir, "test", keep=["record_id", "area_id"]
    )
    return trees.score(
        filter_complete_records(test_df, CENSUS_CORE), ["record_id", "label"]
    ).select(
        "record_id",
        "area_id",
        "label",
        "n_train",
        "leaf_no",
        "n_leaf",
        "predicted_label",
    )
