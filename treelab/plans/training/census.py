"""Train models that predict the income band from census records.

The end-to-end jobs read a data directory or, given `train_csv` and `test_csv`, headerless CSV
files. They train on records with no missing values and score the test records that have no missing
values or unseen categories. In addition to `predictions`, they write:

- `quarantine` (and `malformed_lines`): rejected rows, with the reason
- `accuracy`, `confusion_matrix`, `wrong_predictions`: test set evaluation
- `rules`, `feature_importances`, `category_index`: details of the fitted model
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS, CENSUS_CORE
from treelab.functions.scores import expanded_scores
from treelab.model import ModelTables, TreeModel
from treelab.operators.classifier import FittedClassifier
from treelab.operators.dependence import category_dependence
from treelab.operators.encoding import feature_positions, vocabulary_to_df
from treelab.operators.scoring import score_record, find_unscorable_rows
from treelab.operators.structure import denormalize_nodes, rule_lines
from treelab.operators.training import fit
from treelab.plans.records import load_census_records
from treelab.plans.scoring.saved_models import score_requests
from treelab.plans.training import reports
from treelab.plans.training.census_data import CensusData
from treelab.sources.outputs import OutputFolder
from treelab.sources.shared_folder import generate_unique_path
from treelab.spec import TreeSettings

# Hyperparameters for the income models on the core features and on all 14 fields.
INCOME_TREE = TreeSettings(max_depth=5, max_bins=42)
INCOME_FOREST = TreeSettings(max_depth=10, max_bins=100, n_trees=50)
ALL_FIELDS_TREE = TreeSettings(max_depth=6, max_bins=50)
ALL_FIELDS_FOREST = TreeSettings(max_depth=5, max_bins=42, n_trees=20)

EXPLAINED_FIELDS = ("education", "marital_status")


def census_income_tree(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    train_csv: str | None = None,
    test_csv: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = INCOME_TREE,
) -> DataFrame:
    """Train an interpretable tree, predict each test record's income band and write reports.

    Also writes `partial_dependence`: the mean score for each education and marital status value,
    over all test records and over those classified correctly with that value. If `model_dir` is
    given, the model is saved there for downstream scoring and explanation jobs.
    """
    out = OutputFolder(spark, out_dir)
    data = CensusData.read(out, CENSUS_CORE, data_dir, train_csv, test_csv)

    def build_dependence_report(model: TreeModel) -> reports.Reports:
        curves = category_dependence(
            data.test, model, EXPLAINED_FIELDS, data.spec.label
        )
        return {"partial_dependence": curves}

    predictions = _train_and_evaluate(
        data, settings, out, model_dir, build_dependence_report
    )
    return predictions.select(
        "record_id", "label", "indexed_label", "predicted_label", "score1"
    )


def census_income_forest(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    train_csv: str | None = None,
    test_csv: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = INCOME_FOREST,
) -> DataFrame:
    """Train a random forest, predict each test record's income band and write reports.

    More accurate but less interpretable than the single tree, with the same inputs and reports.
    """
    return census_income_tree(
        spark, data_dir, out_dir, train_csv, test_csv, model_dir, settings
    )


def census_lines_tree(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    train_csv: str | None = None,
    test_csv: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = ALL_FIELDS_TREE,
    record: dict | None = None,
) -> DataFrame:
    """Train a tree on all 14 fields of the raw census lines and return class counts per test line.

    Predictions are written in ascending order of age, and `feature_positions` maps each feature
    index to its field. An optional unlabelled `record`, keyed by field name, is scored and written
    to `record_prediction`.
    """
    out = OutputFolder(spark, out_dir)
    data = CensusData.read(out, CENSUS, data_dir, train_csv, test_csv, as_lines=True)

    def build_extra_reports(model: TreeModel) -> reports.Reports:
        tables = {"feature_positions": feature_positions(spark, CENSUS)}
        if record is not None:
            scored = score_record(model, record)
            tables["record_prediction"] = scored.selectExpr("*", *expanded_scores())
        return tables

    sort_cols = ("age", "line_id")
    predictions = _train_and_evaluate(
        data, settings, out, model_dir, build_extra_reports, sort_cols
    )
    score_cols = ["raw_prediction0", "raw_prediction1", "score0", "score1"]
    return predictions.select("line_id", "age", "label", "predicted_label", *score_cols)


def census_lines_forest(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    train_csv: str | None = None,
    test_csv: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = ALL_FIELDS_FOREST,
) -> DataFrame:
    """Train a forest on all 14 fields of the raw census lines and predict each test line's label.

    The model is small, so this is the quickest way to try a forest on new files.
    """
    out = OutputFolder(spark, out_dir)
    data = CensusData.read(out, CENSUS, data_dir, train_csv, test_csv, as_lines=True)
    predictions = _train_and_evaluate(data, settings, out, model_dir)
    return predictions.select(
        "line_id", "label", "indexed_label", "prediction", "predicted_label"
    )


def census_tree_structure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the income tree and write its splits and leaves to the `nodes` table.

    Counts, impurities and gains can be verified by routing the training records through the tree.
    """
    tables = _fit_classifier(spark, data_dir, INCOME_TREE).tables("income_tree")
    nodes = denormalize_nodes(tables).selectExpr(
        "node_no",
        "left_no",
        "right_no",
        "field_name",
        "threshold",
        "left_categories",
        "bigint(training_weight) AS n_records",
        "impurity",
        "gain",
        "predicted_label",
    )
    return OutputFolder(spark, out_dir).write("nodes", nodes)


def census_forest_importances(
    spark: SparkSession, data_dir: str, settings: TreeSettings = INCOME_FOREST
) -> DataFrame:
    """Train an income forest and return its feature importances.

    One row per core feature, with its share of the forest's impurity gain and its rank.
    """
    tables = _fit_classifier(spark, data_dir, settings).tables("income_forest")
    importances = reports.importance_report(tables)
    return importances.select(
        "field_name", "feature_no", "importance", "importance_rank"
    )


def census_forest_dependence(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = INCOME_FOREST,
    fields: Sequence[str] = EXPLAINED_FIELDS,
) -> DataFrame:
    """Train a forest and compute its partial dependence on `fields` over the test records.

    One row per field and training category. `mean_score1_correct` is the mean score over only the
    `n_correct` records classified correctly when the field is set to that category.
    """
    model = _fit_classifier(spark, data_dir, settings).model(_model_name(settings))
    test = load_census_records(spark, data_dir, "test")
    return category_dependence(test, model, fields, CENSUS_CORE.label)


def census_forest_rule_text(
    spark: SparkSession, data_dir: str, settings: TreeSettings = INCOME_FOREST
) -> DataFrame:
    """Train an income forest and render each tree's decision rules, one row per line of text.

    `line_text` refers to categories and classes by index, and `named_text` by name.
    """
    tables = _fit_classifier(spark, data_dir, settings).tables("income_forest")
    return rule_lines(tables).select("tree_no", "line_no", "line_text", "named_text")


def save_income_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: TreeSettings = INCOME_TREE,
) -> DataFrame:
    """Train an income model and save it, with its category and label maps, to a new `model_dir`.

    Returns its catalog row. `score_requests` can score from that directory without retraining.
    """
    ModelTables.require_none_in(spark, model_dir)
    tables = _fit_classifier(spark, data_dir, settings).tables(_model_name(settings))
    tables.save(model_dir)
    return tables.catalog


def census_model_reload_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the income tree, then score the requests with the reloaded model.

    Training is skipped if `model_dir` already contains a model, for example after a restart.
    """
    model_dir = model_dir or generate_unique_path(spark, "model")
    if not ModelTables.is_saved_in(spark, model_dir):
        save_income_model(spark, data_dir, model_dir)
    return score_requests(spark, data_dir, model_dir, out_dir, "income_tree")


def census_spark_ml_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = INCOME_TREE,
) -> DataFrame:
    """Export the income tree as a Spark ML `PipelineModel` and use it to score the test records.

    The pipeline in `model_dir` includes indexing, vector assembly, classification and label
    decoding, so any Spark application can load it without this library. It skips unscorable
    records; these are written to `quarantine` with the reason.
    """
    model_dir = model_dir or generate_unique_path(spark, "model")
    fitted = _fit_classifier(spark, data_dir, settings)
    fitted.as_spark_ml(handle_invalid="skip").save(model_dir)
    test = load_census_records(spark, data_dir, "test", keep=["record_id"])
    unscorable = find_unscorable_rows(test, fitted.model(_model_name(settings)))
    OutputFolder(spark, out_dir).write("quarantine", unscorable)
    scored = PipelineModel.load(model_dir).transform(test)
    predictions = scored.withColumns(
        {
            "raw_prediction": vector_to_array(scored.rawPrediction),
            "probability": vector_to_array(scored.probability),
        }
    )
    return predictions.selectExpr(
        "record_id", "label", "predicted_label", *expanded_scores()
    )


def _model_name(settings: TreeSettings) -> str:
    return "income_tree" if settings.n_trees == 1 else "income_forest"


def _fit_classifier(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> FittedClassifier:
    training = load_census_records(spark, data_dir, "train", keep=["record_id"])
    return fit(training, CENSUS_CORE, settings, key="record_id")


def _train_and_evaluate(
    data: CensusData,
    settings: TreeSettings,
    out: OutputFolder,
    model_dir: str | None,
    build_extra_reports: Callable[[TreeModel], reports.Reports] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Train, score the test records, write all reports and return the stored predictions."""
    if model_dir:
        ModelTables.require_none_in(out.spark, model_dir)
    fitted = fit(data.training, data.spec, settings, key=data.training_key)
    model = fitted.model(_model_name(settings))
    if model_dir:
        model.tables.save(model_dir)
    model_reports = {
        **(build_extra_reports(model) if build_extra_reports else {}),
        "rules": rule_lines(model.tables),
        "feature_importances": reports.importance_report(model.tables),
        "category_index": vocabulary_to_df(out.spark, fitted.vocabulary),
        **data.left_out(model),
    }
    predictions = data.predictions(model)
    predictions = predictions.orderBy(*order_by) if order_by else predictions
    return reports.write_with_reports(
        out, predictions, partial(_build_evaluation_reports, model), model_reports
    )


def _build_evaluation_reports(
    model: TreeModel, predictions: DataFrame
) -> reports.Reports:
    return {
        "accuracy": reports.accuracy_report(predictions, model),
        "confusion_matrix": reports.confusion_report(predictions, model),
        "wrong_predictions": predictions.filter("label != predicted_label"),
    }
