"""Batch scoring with saved models.

Redelivered rows are deduplicated after scoring, when there are fewer columns to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CREDIT
from treelab.functions.expressions import aliased_columns
from treelab.functions.scores import expanded_scores
from treelab.model import load_model
from treelab.operators.scoring import score, find_unscorable_rows
from treelab.plans.records import load_census_records
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder


def saved_tree_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_tree",
) -> DataFrame:
    """Score requests with a saved tree, returning leaf, label, class counts and probabilities.

    Writes `scores`, which a rerun overwrites. Unscorable requests are retained with null outputs.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    requests = read_input(spark, data_dir, "census_requests")
    scored = score(
        requests, model, ["request_id"], ["leaf_no", "raw_prediction", "probability"]
    )
    scores = scored.selectExpr(
        "request_id", "leaf_no", "predicted_label", *expanded_scores()
    )
    return OutputFolder(spark, out_dir).write("scores", scores.distinct())


def score_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    model_name: str = "income_tree",
) -> DataFrame:
    """Score all requests with the tree or forest saved in `model_dir`.

    Writes `scores`, where `status` gives the reason if a request could not be scored.
    """
    model = load_model(spark, model_dir, model_name)
    requests = read_input(spark, data_dir, "census_requests")
    scores = score(requests, model, ["request_id"], ["probability"]).selectExpr(
        "request_id", "status", "predicted_label", "probability[1] AS score1"
    )
    return OutputFolder(spark, out_dir).write("scores", scores.distinct())


def saved_forest_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_forest",
) -> DataFrame:
    """Score the cleaned test records with a saved forest.

    Writes `scores`, where `n_votes1` counts the individual trees that vote for class 1, and
    `quarantine` with the records that the forest cannot score.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    records = load_census_records(
        spark, data_dir, "test", [*model.fields, "label"], keep=["record_id"]
    )
    output_cols = ["raw_prediction", "probability", "votes"]
    scored = score(records, model, ["record_id", "label"], output_cols)
    scores = scored.filter("status = 'scored'").selectExpr(
        "record_id",
        "label",
        "predicted_label",
        *expanded_scores(),
        "votes[1] AS n_votes1",
    )
    tables = {"scores": scores, "quarantine": find_unscorable_rows(records, model)}
    return OutputFolder(spark, out_dir).write_all(tables)["scores"]


def saved_shape_confusion(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "shape_tree",
) -> DataFrame:
    """Compute a saved shape tree's confusion matrix over all furniture records.

    Unscorable records are counted under a null `predicted_shape` rather than dropped.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    scored = score(
        read_input(spark, data_dir, "furniture"), model, ["shape"], ["probability"]
    )
    return scored.groupBy(
        "shape", *aliased_columns(predicted_shape="predicted_label")
    ).agg(
        *aliased_columns(
            n_records="count(*)", mean_confidence="avg(probability[prediction])"
        )
    )


def credit_risk_by_leaf(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "default_tree",
) -> DataFrame:
    """Group accounts into risk segments, one per leaf of a saved credit default tree.

    `captured_share` is the cumulative share of defaults in leaves at least as risky as this one,
    which indicates how many segments a watch list needs to cover.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    keep_cols = ["account_id", "limit_bal", CREDIT.label]
    accounts = read_input(spark, data_dir, "credit_accounts")
    scored = score(accounts, model, keep_cols, ["leaf_no", "probability"]).filter(
        "status = 'scored'"
    )
    deduplicated = scored.selectExpr(
        *keep_cols, "leaf_no", "probability[1] AS score1"
    ).distinct()
    leaf_stats = deduplicated.groupBy("leaf_no", "score1").agg(
        *aliased_columns(
            n_accounts="count(*)",
            total_limit="sum(limit_bal)",
            n_defaults=f"count_if({CREDIT.label} = 1)",
        )
    )
    # Unpartitioned windows are safe: there is one row per leaf, and model size is checked on load.
    share_expr = "try_divide(sum(n_defaults) OVER (ORDER BY score1 DESC), sum(n_defaults) OVER ())"
    return leaf_stats.selectExpr("*", f"{share_expr} AS captured_share")
