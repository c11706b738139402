"""Reports that training jobs write alongside their predictions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import constant_text, aliased_columns, value_at
from treelab.model import ModelTables, TreeModel
from treelab.operators import evaluation, structure
from treelab.session import run_concurrently
from treelab.sources.outputs import OutputFolder

Reports = dict[str, DataFrame]

# Class index for labels unseen during training. These records always count as misclassified.
UNSEEN_CLASS = -1

_DOCUMENT_SCHEMA = (
    "model_name string, tree_no int, n_nodes int, tree_depth int, tree_json string"
)


def accuracy_report(
    predictions_df: DataFrame, model: TreeModel, weight_expr: str = "1"
) -> DataFrame:
    """Compute a model's accuracy and test error, counting each row as `weight_expr` records."""
    return evaluation.accuracy(_count_outcomes(predictions_df, model, weight_expr))


def confusion_report(predictions_df: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the confusion matrix from a model's predictions on labelled records."""
    return evaluation.confusion_matrix(
        _count_outcomes(predictions_df, model)
    ).selectExpr(
        "*",
        f"{value_at('indexed_label', model.class_names)} AS label",
        f"{value_at('prediction', model.class_names)} AS predicted_label",
    )


def importance_report(tables: ModelTables) -> DataFrame:
    """Return one row per feature with its index and field name, in descending order of importance."""
    importances_df = structure.feature_importances(tables)
    return importances_df.sortWithinPartitions("model_name", "importance_rank")


def write_documents(output: OutputFolder, tables: ModelTables) -> DataFrame:
    """Write `documents` as JSON Lines, one nested tree per line, and return the stored documents."""
    documents_df = structure.tree_documents(tables.nodes)
    prefix_expr = "trim(TRAILING '}' FROM to_json(struct(model_name, tree_no, n_nodes, tree_depth)))"
    lines_df = documents_df.selectExpr(
        f"""{prefix_expr} || ',"tree_json":' || tree_json || '}}' AS value"""
    )
    stored_df = output.table("documents", file_format="text").replace(lines_df)
    return stored_df.select(F.inline(F.array(F.from_json("value", _DOCUMENT_SCHEMA))))


def write_with_reports(
    output: OutputFolder,
    predictions_df: DataFrame,
    build_reports: Callable[[DataFrame], Reports],
    other_reports: Reports,
) -> DataFrame:
    """Write `predictions` and all reports, and return the stored predictions.

    `build_reports` receives the stored predictions so that each record is scored only once.
    """

    def write_predictions() -> DataFrame:
        stored_df = output.write("predictions", predictions_df)
        output.write_all(build_reports(stored_df))
        return stored_df

    return run_concurrently(
        output.spark, [write_predictions, partial(output.write_all, other_reports)]
    )[0]


def _count_outcomes(
    predictions_df: DataFrame, model: TreeModel, weight_expr: str = "1"
) -> DataFrame:
    group_columns = aliased_columns(
        model_name=constant_text(model.name),
        indexed_label=f"coalesce(indexed_label, {UNSEEN_CLASS})",
        prediction="prediction",
    )
    return predictions_df.groupBy(*group_columns).agg(
        *aliased_columns(n_entries=f"sum({weight_expr})")
    )
