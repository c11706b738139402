"""Evaluation metrics for classification models.

The operators take predictions with one row per `model_name` and record, with the true class in
`indexed_label` and the predicted class in `prediction`. A row is evaluable if both are non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelab.functions import bitmaps
from treelab.functions.expressions import (
    column_list,
    constant_text,
    aliased_columns,
    quoted,
)
from treelab.operators.counting import aggregate_by_category
from treelab.operators.joins import skew_aware_join

EVALUABLE_FILTER = "indexed_label IS NOT NULL AND prediction IS NOT NULL"

_OUTCOME_COLUMNS = ("model_name", "indexed_label", "prediction")


def count_outcomes(predictions_df: DataFrame, key: str | None = None) -> DataFrame:
    """Count rows as `n_entries` by model, true class and predicted class, including nulls.

    If an integer `key` column is given, count distinct keys so that duplicate rows count once.
    """
    if key is None:
        return predictions_df.groupBy(*_OUTCOME_COLUMNS).agg(
            *aliased_columns(n_entries="count(*)")
        )
    bitmap_df = predictions_df.groupBy(
        *_OUTCOME_COLUMNS, *aliased_columns(word_no=bitmaps.word_index(key))
    ).agg(*aliased_columns(word=bitmaps.bitmap_word_agg(key)))
    return bitmap_df.groupBy(*_OUTCOME_COLUMNS).agg(
        *aliased_columns(n_entries="sum(bit_count(word))")
    )


def accuracy(outcomes_df: DataFrame) -> DataFrame:
    """Compute each model's `accuracy` and `test_error` from `count_outcomes` output.

    Both metrics are null for a model with no evaluable rows.
    """
    counts_df = outcomes_df.groupBy("model_name").agg(
        *aliased_columns(
            n_entries="sum(n_entries)",
            n_judged=f"sum(if({EVALUABLE_FILTER}, n_entries, 0))",
            n_correct="sum(if(indexed_label = prediction, n_entries, 0))",
        )
    )
    accuracy_expr = "try_divide(n_correct, n_judged)"
    return counts_df.selectExpr(
        "*", f"{accuracy_expr} AS accuracy", f"1 - {accuracy_expr} AS test_error"
    )


def confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Build each model's confusion matrix from `count_outcomes` output, including zero counts."""
    observed_df = outcomes_df.filter(EVALUABLE_FILTER)
    model_classes_df = observed_df.groupBy("model_name").agg(
        *aliased_columns(
            classes="array_union(collect_set(indexed_label), collect_set(prediction))",
            # Referencing the counts here lets both union branches share one predictions scan.
            zero="0 * max(n_entries)",
        )
    )
    zero_counts_df = model_classes_df.selectExpr(
        "*", "explode(classes) AS indexed_label"
    ).selectExpr(
        "model_name", "indexed_label", "explode(classes) AS prediction", "zero"
    )
    return (
        observed_df.union(zero_counts_df)
        .groupBy(*_OUTCOME_COLUMNS)
        .agg(*aliased_columns(n_entries="sum(n_entries)"))
    )


def class_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model and class from `count_outcomes` output.

    Covers every class that appears as a label or a prediction in the model's evaluable rows.
    """
    exploded_df = outcomes_df.filter(EVALUABLE_FILTER).selectExpr(
        "*", "explode(array_distinct(array(indexed_label, prediction))) AS class_index"
    )
    counts_df = exploded_df.groupBy("model_name", "class_index").agg(
        *aliased_columns(
            n_actual="sum(if(indexed_label = class_index, n_entries, 0))",
            n_predicted="sum(if(prediction = class_index, n_entries, 0))",
            n_correct="sum(if(indexed_label = prediction, n_entries, 0))",
        )
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS precision_rate",
        "try_divide(n_correct, n_actual) AS recall_rate",
        "2 * n_correct / (n_actual + n_predicted) AS f1",
    )


def wrong_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the evaluable rows whose prediction differs from the label."""
    return predictions_df.filter("indexed_label != prediction")


def correct_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the evaluable rows whose prediction matches the label."""
    return predictions_df.filter("indexed_label = prediction")


def with_class_names(predictions_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add `label` and `predicted_label`, null where the model or class is not in `catalog_df`."""
    return skew_aware_join(predictions_df, catalog_df, ["model_name"]).selectExpr(
        *map(quoted, predictions_df.columns),
        "get(class_names, indexed_label) AS label",
        "get(class_names, prediction) AS predicted_label",
    )


def errors_by_category(predictions_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute mean `score1` and error rates per model and category, with class 1 as positive."""
    return aggregate_by_category(
        predictions_df,
        fields,
        by=["model_name"],
        n_entries="count(*)",
        mean_score1="avg(score1)",
        error_rate="avg(int(indexed_label != prediction))",
        false_positive_rate="avg(int(prediction = 1)) FILTER (WHERE indexed_label != 1)",
        false_negative_rate="avg(int(prediction != 1)) FILTER (WHERE indexed_label = 1)",
    )


def top_errors_by_confidence(
    errors_df: DataFrame, group_cols: Sequence[str], key: str, top_n: int
) -> DataFrame:
    """Return the `top_n` rows per group by descending `confidence`, with their `error_rank`.

    Ties are broken by `key`. Spark applies the rank limit in each task before the shuffle, so
    skewed groups add no extra cost.
    """
    window_spec = f"PARTITION BY {column_list(group_cols)} ORDER BY confidence DESC, {quoted(key)}"
    ranked_df = errors_df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS error_rank"
    )
    return ranked_df.filter(f"error_rank <= {int(top_n)}")


def compare_models(predictions_df: DataFrame, key: str) -> DataFrame:
    """Compute agreement and McNemar's statistic per model pair, on records evaluable for both.

    Records are pre-aggregated by their pattern of predictions, so model pairs are generated per
    pattern rather than per record. Duplicate rows count once.
    """
    result_expr = (
        "struct(model_name, prediction, indexed_label = prediction AS is_right)"
    )
    by_record = predictions_df.filter(EVALUABLE_FILTER).groupBy(quoted(key))
    results_df = by_record.agg(
        *aliased_columns(answers=f"sort_array(collect_set({result_expr}))")
    )
    patterns_df = results_df.groupBy("answers").agg(*aliased_columns(n="count(*)"))
    pairs_df = patterns_df.selectExpr(
        "*", "posexplode(answers) AS (place, a)"
    ).selectExpr("n", "a", "explode(slice(answers, place + 2, size(answers))) AS b")
    model_cols = aliased_columns(model_a="a.model_name", model_b="b.model_name")
    counts_df = pairs_df.groupBy(*model_cols).agg(
        *aliased_columns(
            n_shared="sum(n)",
            n_agree="sum(if(a.prediction = b.prediction, n, 0))",
            n_both_right="sum(if(a.is_right AND b.is_right, n, 0))",
            n_only_a="sum(if(a.is_right AND NOT b.is_right, n, 0))",
            n_only_b="sum(if(b.is_right AND NOT a.is_right, n, 0))",
        )
    )
    mcnemar_expr = "try_divide(pow(n_only_a - n_only_b, 2), n_only_a + n_only_b)"
    return counts_df.selectExpr("*", f"{mcnemar_expr} AS mcnemar")


def pair_predictions(
    predictions_df: DataFrame, key: str, surrogate_name: str, forest_name: str
) -> DataFrame:
    """Pair each record's `surrogate_prediction` with its `forest_prediction` (null if missing).

    A single aggregation replaces both deduplication and a left join.
    """
    is_surrogate, is_forest = (
        f"model_name = {constant_text(name)}" for name in (surrogate_name, forest_name)
    )
    filtered_df = predictions_df.filter(
        f"({is_surrogate} OR {is_forest}) AND prediction IS NOT NULL"
    )
    pairs_df = filtered_df.groupBy(quoted(key)).agg(
        *aliased_columns(
            surrogate_prediction=f"max(prediction) FILTER (WHERE {is_surrogate})",
            forest_prediction=f"max(prediction) FILTER (WHERE {is_forest})",
        )
    )
    return pairs_df.filter("surrogate_prediction IS NOT NULL")


def compute_fidelity(pairs_df: DataFrame) -> DataFrame:
    """Return one row measuring how closely `surrogate_prediction` matches `forest_prediction`.

    `fidelity` is 1 - sse / sst, where sst is the surrogate's sum of squared deviations from the
    forest's mean. `r_squared` uses the standard definition, which divides by the forest's own
    total sum of squares.
    """
    counts_df = pairs_df.groupBy(
        *aliased_columns(
            s="decimal(surrogate_prediction)", f="decimal(forest_prediction)"
        )
    ).agg(*aliased_columns(n="count(*)"))
    # Integer-valued sums are exact, so zero variance is exactly zero and the division yields null.
    sums_df = counts_df.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE f IS NOT NULL), 0) AS n_paired",
        "double(sum(n * (s - f) * (s - f))) AS sse",
        "sum(n * s) AS sum_s",
        "sum(n * s * s) AS sum_ss",
        "sum(n * f) AS sum_f",
        "sum(n * f * f) AS sum_ff",
    )
    stats_df = sums_df.selectExpr(
        "*",
        "try_divide(double(sum_s), n_rows) AS mean_surrogate",
        "try_divide(double(sum_f), n_paired) AS mean_forest",
        "try_divide(double(n_rows * sum_ss - sum_s * sum_s), n_rows) AS surrogate_spread",
        "try_divide(double(n_paired * sum_ff - sum_f * sum_f), n_paired) AS forest_spread",
    ).selectExpr(
        "*", "surrogate_spread + n_rows * pow(mean_surrogate - mean_forest, 2) AS sst"
    )
    return stats_df.selectExpr(
        "n_rows",
        "n_paired",
        "mean_forest",
        "sse",
        "sst",
        "1 - try_divide(sse, sst) AS fidelity",
        "1 - try_divide(sse, forest_spread) AS r_squared",
    )
