"""Jobs that explain a random forest with an interpretable surrogate tree fit to its predictions.

Jobs that write `predictions` add these reports, using the forest's predictions as ground truth:
`surrogate_accuracy`, `surrogate_confusion_matrix`, `fidelity`, `surrogate_rules` and
`surrogate_importances`. If `surrogate_dir` is set, the tree is saved there as 'income_surrogate'.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS_CORE
from treelab.model import ModelTables, TreeModel, load_model
from treelab.operators.encoding import vocabulary_to_df
from treelab.operators.evaluation import compute_fidelity
from treelab.operators.scoring import score
from treelab.operators.structure import NODE_WEIGHT, rule_lines
from treelab.operators.training import fit_surrogate, fit_with_surrogate
from treelab.plans.records import load_census_records
from treelab.plans.training import reports
from treelab.plans.training.census import INCOME_FOREST, INCOME_TREE
from treelab.plans.training.census_data import CensusData
from treelab.sources.outputs import OutputFolder
from treelab.spec import TreeSettings

SURROGATE_NAME = "income_surrogate"


def census_forest_surrogate(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    train_csv: str | None = None,
    test_csv: str | None = None,
    model_dir: str | None = None,
    surrogate_dir: str | None = None,
    forest_settings: TreeSettings = INCOME_FOREST,
    settings: TreeSettings = INCOME_TREE,
) -> DataFrame:
    """Train the income forest and a surrogate tree, and compare their predictions.

    Reads from `data_dir` or headerless CSV files. Also writes the forest's `accuracy`,
    `confusion_matrix` and `feature_importances`, plus `category_index` and `quarantine`.
    Saves the forest to `model_dir` if set.
    """
    for save_dir in filter(None, (model_dir, surrogate_dir)):
        ModelTables.require_none_in(spark, save_dir)
    output = OutputFolder(spark, out_dir)
    data = CensusData.read(output, CENSUS_CORE, data_dir, train_csv, test_csv)
    keep = ["record_id", "indexed_label"]
    fitted_forest, forest, fitted_surrogate = fit_with_surrogate(
        data.training,
        data.spec,
        forest_settings,
        settings,
        "income_forest",
        data.training_key,
    )
    surrogate = fitted_surrogate.model(SURROGATE_NAME)
    for model, save_dir in ((forest, model_dir), (surrogate, surrogate_dir)):
        if save_dir:
            model.tables.save(save_dir)
    model_reports = {
        "feature_importances": reports.importance_report(forest.tables),
        "category_index": vocabulary_to_df(spark, fitted_forest.vocabulary),
        **_build_surrogate_reports(surrogate),
        **data.left_out(forest),
    }
    predictions = _add_surrogate_predictions(data.predictions(forest), surrogate, keep)
    evaluate = partial(_evaluate_forest_and_surrogate, forest, surrogate)
    stored_df = reports.write_with_reports(output, predictions, evaluate, model_reports)
    fidelity_column = (
        output.read("fidelity").select("fidelity").scalar().alias("fidelity")
    )
    return stored_df.select(
        *keep, "forest_prediction", "surrogate_prediction", fidelity_column
    )


def saved_forest_surrogate_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_forest",
    surrogate_dir: str | None = None,
    settings: TreeSettings = INCOME_TREE,
) -> DataFrame:
    """Distill a saved forest into a surrogate tree trained on the forest's predictions.

    No true labels are required. Returns both models' predicted labels and the surrogate's leaf
    for each test record.
    """
    forest = load_model(spark, model_dir or data_dir, model_name)
    surrogate = _train_surrogate(spark, data_dir, forest, settings, surrogate_dir)
    test_df = load_census_records(
        spark, data_dir, "test", forest.fields, keep=["record_id"]
    )
    forest_scored_df = score(test_df, forest, outputs=[]).filter("status = 'scored'")
    stored_df = reports.write_with_reports(
        OutputFolder(spark, out_dir),
        _add_surrogate_predictions(forest_scored_df, surrogate, ["record_id"]),
        partial(_evaluate_surrogate, surrogate),
        _build_surrogate_reports(surrogate),
    )
    return stored_df.select(
        "record_id", "forest_label", "surrogate_leaf", "surrogate_label"
    )


def surrogate_tree_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_forest",
    surrogate_dir: str | None = None,
    settings: TreeSettings = INCOME_TREE,
) -> DataFrame:
    """Fit a surrogate tree to a saved forest, save it, and export the saved tree as JSON.

    Returns one row with the JSON document and the number of training records on which both models
    agree. Writes `documents` and `surrogate_importances`. If `surrogate_dir` (default
    `<out_dir>/model`) already contains the tree, it is exported without retraining.
    """
    output = OutputFolder(spark, out_dir)
    surrogate_dir = surrogate_dir or f"{output.path}/model"
    if not ModelTables.is_saved_in(spark, surrogate_dir):
        forest = load_model(spark, model_dir or data_dir, model_name)
        _train_surrogate(spark, data_dir, forest, settings, surrogate_dir)
    surrogate_tables = ModelTables.read(spark, surrogate_dir).only(SURROGATE_NAME)
    output.write("surrogate_importances", reports.importance_report(surrogate_tables))
    leaves_df = surrogate_tables.nodes.filter("left_no < 0")
    weight_exprs = {"n_records": NODE_WEIGHT, "n_agree": "class_counts[prediction]"}
    count_columns = (
        leaves_df.selectExpr(f"bigint(sum({weight_exprs[name]}))").scalar().alias(name)
        for name in weight_exprs
    )
    return reports.write_documents(output, surrogate_tables).select(
        *count_columns, "n_nodes", "tree_json"
    )


def _train_surrogate(
    spark: SparkSession,
    data_dir: str,
    forest: TreeModel,
    settings: TreeSettings,
    surrogate_dir: str | None,
) -> TreeModel:
    if surrogate_dir:
        ModelTables.require_none_in(spark, surrogate_dir)
    train_df = load_census_records(
        spark, data_dir, "train", forest.fields, keep=["record_id"]
    )
    surrogate = fit_surrogate(train_df, forest, settings, "record_id").model(
        SURROGATE_NAME
    )
    if surrogate_dir:
        surrogate.tables.save(surrogate_dir)
    return surrogate


def _add_surrogate_predictions(
    forest_scored_df: DataFrame, surrogate: TreeModel, keep: list[str]
) -> DataFrame:
    """Add surrogate predictions by scoring the forest's output directly, which avoids a join."""
    renames = {"prediction": "forest_prediction", "predicted_label": "forest_label"}
    keep = [*keep, *renames.values()]
    return score(
        forest_scored_df.withColumnsRenamed(renames), surrogate, keep, ["leaf_no"]
    ).selectExpr(
        *keep,
        "leaf_no AS surrogate_leaf",
        "prediction AS surrogate_prediction",
        "predicted_label AS surrogate_label",
    )


def _evaluate_forest_and_surrogate(
    forest: TreeModel, surrogate: TreeModel, predictions: DataFrame
) -> reports.Reports:
    forest_scored_df = predictions.withColumnRenamed("forest_prediction", "prediction")
    return {
        "accuracy": reports.accuracy_report(forest_scored_df, forest),
        "confusion_matrix": reports.confusion_report(forest_scored_df, forest),
        **_evaluate_surrogate(surrogate, predictions),
    }


def _evaluate_surrogate(
    surrogate: TreeModel, predictions: DataFrame
) -> reports.Reports:
    comparison_df = predictions.selectExpr(
        "forest_prediction AS indexed_label", "surrogate_prediction AS prediction"
    )
    return {
        "surrogate_accuracy": reports.accuracy_report(comparison_df, surrogate),
        "surrogate_confusion_matrix": reports.confusion_report(
            comparison_df, surrogate
        ),
        "fidelity": compute_fidelity(predictions),
    }


def _build_surrogate_reports(surrogate: TreeModel) -> reports.Reports:
    return {
        "surrogate_rules": rule_lines(surrogate.tables),
        "surrogate_importances": reports.importance_report(surrogate.tables),
    }
