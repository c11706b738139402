"""Evaluate models from their logged predictions. Duplicate log entries are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS_CORE
from treelab.functions.expressions import constant_text, aliased_columns
from treelab.functions.scores import expanded_scores, valid_probability
from treelab.operators import evaluation, ranking, recalibration
from treelab.plans.records import load_score_log
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder

CLASS_COLUMNS = ("indexed_label", "prediction")
SCORE1_EXPR = f"{valid_probability(1)} AS score1"


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy over the entries that have both a label and a prediction."""
    return evaluation.accuracy(_load_outcome_counts(spark, data_dir))


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix of entry counts by true and predicted class.

    Empty cells are included with a count of 0. Each class has its index and its catalog name.
    """
    matrix_df = evaluation.confusion_matrix(_load_outcome_counts(spark, data_dir))
    labelled_df = evaluation.with_class_names(
        matrix_df, read_input(spark, data_dir, "model_catalog")
    )
    return labelled_df.select(
        "model_name", *CLASS_COLUMNS, "label", "predicted_label", "n_entries"
    )


def score_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each model and class.

    These expose poor recall on a rare class, which overall accuracy can hide.
    """
    return evaluation.class_metrics(_load_outcome_counts(spark, data_dir))


def score_wrong_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return misclassified entries with their true label, predicted label and features.

    Writes `wrong_predictions`, partitioned by model, for error analysis.
    """
    log_df = load_score_log(spark, data_dir, *CLASS_COLUMNS, *CENSUS_CORE.features)
    catalog_df = read_input(spark, data_dir, "model_catalog")
    misclassified_df = evaluation.with_class_names(
        evaluation.wrong_predictions(log_df), catalog_df
    ).select(
        "model_name",
        "record_id",
        "label",
        "predicted_label",
        *CLASS_COLUMNS,
        *CENSUS_CORE.features,
    )
    return OutputFolder(spark, out_dir).write(
        "wrong_predictions", misclassified_df, ["model_name"]
    )


def score_correct_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correctly classified entries with one scalar column per class score.

    The logged arrays are flattened for charts and spreadsheets. The values are unchanged.
    """
    log_df = load_score_log(spark, data_dir, *CLASS_COLUMNS, *expanded_scores())
    return evaluation.correct_predictions(log_df).drop("indexed_label")


def surrogate_fidelity(
    spark: SparkSession,
    data_dir: str,
    surrogate_name: str = "old_surrogate",
    forest_name: str = "old_forest",
) -> DataFrame:
    """Return a one-row summary of how closely a surrogate's logged predictions match a forest's.

    A `fidelity` or `r_squared` of 1 means that they agree on every record that both scored.
    """
    log_df = read_input(spark, data_dir, "score_log")
    pairs_df = evaluation.pair_predictions(
        log_df, "record_id", surrogate_name, forest_name
    )
    return evaluation.compute_fidelity(pairs_df)


def score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean score and error rates by category.

    Unusually high false positive or false negative rates identify groups where it underperforms.
    """
    log_df = load_score_log(
        spark, data_dir, *CLASS_COLUMNS, SCORE1_EXPR, *CENSUS_CORE.categorical
    )
    return evaluation.errors_by_category(log_df, CENSUS_CORE.categorical)


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and Brier score, both of which are threshold-independent.

    `auc` is the exact probability that a class 1 record scores higher than a class 0 record.
    `brier` is the mean squared error between score and label.
    """
    return ranking.roc_auc(_load_labelled_scores(spark, data_dir))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positives at every threshold.

    Returns one row per distinct score, counting the entries at or above it. These are the points of
    the ROC and precision-recall curves.
    """
    return ranking.threshold_curve(_load_labelled_scores(spark, data_dir))


def score_calibration(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compare each model's mean score with the observed class 1 rate in each score band.

    The closer the two are, the better calibrated the model is.
    """
    return ranking.calibration(_load_labelled_scores(spark, data_dir), n_bands)


def score_recalibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fit_before: str = "2024-04-01",
    refit: bool = True,
) -> DataFrame:
    """Recalibrate each model's scores with isotonic regression fitted on its earlier outcomes.

    Writes the calibration `maps`, the calibrated `scores`, and `brier`: the Brier score before and
    after calibration, for labelled entries scored at or after `fit_before`. If `refit` is false,
    the existing maps in `out_dir` are applied.
    """
    output = OutputFolder(spark, out_dir)
    is_labelled = "indexed_label IN (0, 1)"
    is_before_cutoff = f"scored_at < to_timestamp_ntz({constant_text(fit_before)})"
    is_fitted = f"({is_labelled} AND {is_before_cutoff}) IS TRUE AS is_fitted"
    log_df = load_score_log(spark, data_dir, "indexed_label", is_fitted, SCORE1_EXPR)
    log_df = log_df.filter("score1 IS NOT NULL")
    if refit:
        output.write("maps", recalibration.fit_isotonic(log_df.filter("is_fitted")))
    scores_df = output.write(
        "scores", recalibration.apply_calibration(log_df, output.read("maps"))
    )
    brier_aggs = aliased_columns(
        n_entries="count(*)",
        brier_before="avg(pow(score1 - indexed_label, 2))",
        brier_after="avg(pow(calibrated_score1 - indexed_label, 2))",
    )
    holdout_df = scores_df.filter(f"{is_labelled} AND NOT is_fitted")
    output.write("brier", holdout_df.groupBy("model_name").agg(*brier_aggs))
    return scores_df.drop("indexed_label")


def score_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on their shared records using McNemar's test.

    Only records where exactly one model is correct contribute to the statistic. A `mcnemar` above
    3.84 means the difference is significant at the 5% level.
    """
    return evaluation.compare_models(
        read_input(spark, data_dir, "score_log"), "record_id"
    )


def area_worst_errors(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the `top` highest-confidence misclassifications for each model and area.

    These often indicate incorrect labels or local conditions that the model does not capture.
    """
    confidence_expr = f"{valid_probability('prediction')} AS confidence"
    log_df = load_score_log(spark, data_dir, "area_id", *CLASS_COLUMNS, confidence_expr)
    misclassified_df = evaluation.wrong_predictions(log_df).filter(
        "confidence IS NOT NULL"
    )
    top_errors_df = evaluation.top_errors_by_confidence(
        misclassified_df, ["model_name", "area_id"], "record_id", top
    )
    return top_errors_df.select(
        "model_name", "record_id", "area_id", "error_rank", *CLASS_COLUMNS, "confidence"
    )


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_outcomes(
        read_input(spark, data_dir, "score_log"), "record_id"
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = load_score_log(spark, data_dir, "indexed_label", SCORE1_EXPR)
    return log_df.filter("indexed_label IN (0, 1) AND score1 IS NOT NULL")
