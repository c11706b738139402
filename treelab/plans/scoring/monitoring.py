"""Monitor incoming scoring requests. Redelivered requests are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS
from treelab.functions.expressions import aliased_columns
from treelab.model import load_model
from treelab.operators.profiling import category_drift, find_unscorable_values
from treelab.plans.records import load_census_records
from treelab.sources.inputs import read_input


def request_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_tree",
) -> DataFrame:
    """List the values that prevent a saved model from scoring requests.

    One row per field and unseen `category` (null for a missing value), with the number of affected
    requests and persons and the time it was first received.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    requests = read_input(spark, data_dir, "census_requests")
    unscorable = find_unscorable_values(
        requests, model, ["request_id", "person_id", "received_at"]
    )
    by_value = unscorable.distinct().groupBy("field_name", "category")
    return by_value.agg(
        *aliased_columns(
            n_requests="count(*)",
            n_persons="count(DISTINCT person_id)",
            first_received_at="min(received_at)",
        )
    )


def request_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift between requests and training data for each categorical field.

    `distance` ranges from 0 (identical distributions) to 1 (no categories in common). An increasing
    distance suggests that the model needs retraining.
    """
    fields = CENSUS.categorical
    timestamped = read_input(spark, data_dir, "census_requests").filter(
        "requested_at IS NOT NULL"
    )
    month_expr = "trunc(date(requested_at), 'month') AS month_start"
    requests = timestamped.selectExpr("request_id", month_expr, *fields).distinct()
    training = load_census_records(spark, data_dir, "train", fields)
    drift = category_drift(training, requests, fields, "month_start")
    return drift.withColumnRenamed("n_rows", "n_requests")
