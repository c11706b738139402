"""Evaluate binary classifier scores across all decision thresholds.

The operators take one row per `model_name` and record, with `score1` and an `indexed_label` of
0 or 1. Scores are compared exactly, without binning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from treelab.functions.expressions import aliased_columns
from treelab.operators.running import running_totals


def threshold_curve(scores: DataFrame) -> DataFrame:
    """Compute counts and rates per `threshold`, classifying scores at or above it as positive."""
    counts = _cumulative_score_counts(scores).selectExpr(
        "*",
        "positives_before + positives AS true_positives",
        "negatives_before + negatives AS false_positives",
    )
    return counts.selectExpr(
        "model_name",
        "score1 AS threshold",
        "true_positives",
        "false_positives",
        "true_positives / (true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, positives_total) AS recall_rate",
        "try_divide(false_positives, negatives_total) AS false_positive_rate",
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC, with ties weighted by 0.5, and its Brier score."""
    counts_by_model = _cumulative_score_counts(scores).groupBy("model_name")
    return counts_by_model.agg(
        *aliased_columns(
            n_positive="sum(positives)",
            n_negative="sum(negatives)",
            auc="""try_divide(sum(negatives * (positives_before + positives / 2)),
                              double(sum(positives)) * sum(negatives))""",
            brier="""sum(positives * pow(1 - score1, 2) + negatives * pow(score1, 2))
                     / sum(positives + negatives)""",
        )
    )


def calibration(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width score bins."""
    score_bin = aliased_columns(
        band=f"int(least(floor(score1 * {n_bins}), {n_bins - 1}))"
    )
    return scores.groupBy("model_name", *score_bin).agg(
        *aliased_columns(
            n_entries="count(*)",
            mean_score1="avg(score1)",
            observed_rate="avg(indexed_label)",
        )
    )


def _cumulative_score_counts(scores: DataFrame) -> DataFrame:
    """For each model and distinct score, return class counts at that score, above it and in total."""
    counts = scores.groupBy("model_name", "score1").agg(
        *aliased_columns(
            positives="count_if(indexed_label = 1)",
            negatives="count_if(indexed_label = 0)",
        )
    )
    return running_totals(
        counts, ["model_name"], ["-score1"], ["positives", "negatives"]
    )
