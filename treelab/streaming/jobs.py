"""Predefined streaming jobs over the input tables.

Each job processes any new files, updates its tables in `out_dir` and returns. Rerun it with the
same `out_dir` to resume from the checkpoint, or pass `every='1 minute'` to keep it running.
Results are independent of arrival order, batch sizes and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS
from treelab.functions.expressions import aliased_columns
from treelab.functions.scores import valid_probability
from treelab.model import load_model
from treelab.operators.evaluation import EVALUABLE_FILTER
from treelab.operators.parsing import rejected_lines, valid_lines
from treelab.operators.scoring import score
from treelab.sources.inputs import stream_input
from treelab.sources.outputs import OutputFolder
from treelab.streaming.arrivals import (
    deduplicate_stream,
    compute_prediction_pair_deltas,
)
from treelab.streaming.sinks import append_stream, write_running_totals, upsert_stream

_REQUEST_ORDER = ("requested_at", "request_id")


def stream_census_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route incoming census lines to the typed `accepted` table or to `quarantine`.

    Returns the accepted count, quarantined count and mean age for each file.
    """
    lines_df = stream_input(spark, data_dir, "census_lines")
    transforms = {
        "accepted": lambda batch: valid_lines(
            batch, CENSUS, ["line_id", "file_name", "file_role"]
        ),
        "quarantine": lambda batch: rejected_lines(batch, CENSUS),
    }
    output_dfs = append_stream(
        OutputFolder(spark, out_dir), lines_df, transforms, every
    )
    combined_df = output_dfs["accepted"].unionByName(
        output_dfs["quarantine"], allowMissingColumns=True
    )
    return combined_df.groupBy("file_name", "file_role").agg(
        *aliased_columns(
            n_accepted="count_if(reason IS NULL)",
            n_quarantined="count(reason)",
            mean_age="avg(age)",
        )
    )


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_forest",
) -> DataFrame:
    """Score incoming requests and append exactly one row per request to `answers`.

    If a request cannot be scored, its row records the reason in `status`.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    request_cols = ["request_id", "requested_at"]
    scored_df = score(
        stream_input(spark, data_dir, "census_requests"),
        model,
        request_cols,
        ["probability"],
    )
    results_df = scored_df.selectExpr(
        *request_cols, "status", "predicted_label", "probability[1] AS score1"
    )
    deduped_df = deduplicate_stream(results_df, ["request_id"])
    transforms = {"answers": lambda batch: batch}
    return append_stream(OutputFolder(spark, out_dir), deduped_df, transforms, every)[
        "answers"
    ]


def stream_latest_score_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_tree",
) -> DataFrame:
    """Upsert the prediction for each person's latest scorable request into `latest_scores`.

    Requests are ordered by event time (`requested_at`) and then `request_id`, so a late-arriving
    older request never overwrites a newer one.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    request_cols = ["person_id", "request_id", "requested_at"]
    requests_df = stream_input(spark, data_dir, "census_requests").dropna(
        subset=request_cols
    )
    scored_df = score(requests_df, model, request_cols, ["probability"]).filter(
        "status = 'scored'"
    )
    results_df = scored_df.selectExpr(
        *request_cols, "predicted_label", "probability[1] AS score1"
    )
    output = OutputFolder(spark, out_dir)
    return upsert_stream(
        output, "latest_scores", results_df, "person_id", _REQUEST_ORDER, every
    )


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each model's daily accuracy and mean score in `daily_accuracy`.

    Each log entry is counted once, under its event date, even if it is late or duplicated.
    """
    keys = ["model_name", "scored_on"]
    log_df = stream_input(spark, data_dir, "score_log").selectExpr(
        "model_name",
        "record_id",
        "date(scored_at) AS scored_on",
        "indexed_label",
        "prediction",
        f"{valid_probability(1)} AS score1",
    )
    deduped_df = deduplicate_stream(log_df, ["model_name", "record_id"])
    sum_exprs = {
        "n_entries": "count(*)",
        "n_judged": f"count_if({EVALUABLE_FILTER})",
        "n_correct": "count_if(indexed_label = prediction)",
        "n_scores": "count(score1)",
        "score_sum": "sum(score1)",
    }
    derived_exprs = {
        "accuracy": "try_divide(n_correct, n_judged)",
        "mean_score1": "try_divide(score_sum, n_scores)",
    }
    output = OutputFolder(spark, out_dir)
    daily_df = write_running_totals(
        output, "daily_accuracy", deduped_df, keys, sum_exprs, derived_exprs, every
    )
    return daily_df.drop("n_scores", "score_sum")


def stream_surrogate_agreement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    surrogate_name: str = "old_surrogate",
    forest_name: str = "old_forest",
) -> DataFrame:
    """Maintain daily record counts by surrogate and forest prediction in `daily_agreement`.

    A record's two log entries may arrive in either order and arbitrarily far apart. Until the
    forest entry arrives, the record is counted under a null `forest_prediction`. Rows whose count
    drops to 0 remain in the table but are not returned.
    """
    log_df = stream_input(spark, data_dir, "score_log")
    deltas_df = compute_prediction_pair_deltas(log_df, surrogate_name, forest_name)
    keys = ["scored_on", "surrogate_prediction", "forest_prediction"]
    output = OutputFolder(spark, out_dir)
    sum_exprs = {"n_records": "sum(change)"}
    counts_df = write_running_totals(
        output, "daily_agreement", deltas_df, keys, sum_exprs, every=every
    )
    return counts_df.filter("n_records > 0")
