"""Explain how each feature affects a saved model's scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.model import TreeModel, load_model
from treelab.operators import attribution, dependence
from treelab.operators.counting import category_counts, aggregate_by_numeric_value
from treelab.plans.records import load_census_records
from treelab.sources.inputs import read_input


def partial_dependence_rows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_tree",
    field: str = "education",
) -> DataFrame:
    """Score each test record once for every training value of one categorical field.

    These are the individual conditional expectation (ICE) curves that partial dependence averages.
    `is_actual` marks the row with the record's original value.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    grid = _load_training_categories(spark, data_dir, model, [field])[field]
    test_df = load_census_records(
        spark, data_dir, "test", model.fields, keep=["record_id"]
    )
    return dependence.score_what_if(
        test_df, model, field, grid, ["record_id"]
    ).selectExpr(
        "record_id", field, "is_actual", "predicted_label", "probability[1] AS score1"
    )


def partial_dependence_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_names: Sequence[str] = ("income_tree", "income_forest"),
    fields: Sequence[str] = ("education", "marital_status"),
) -> DataFrame:
    """Compute each model's partial dependence on categorical fields over the test records.

    Returns one row per model, field and training value. `mean_score1_correct` restricts the mean
    score to records that are classified correctly with that value substituted.
    """

    def compute_curves(model_name: str) -> DataFrame:
        model = load_model(spark, model_dir or data_dir, model_name)
        test_df = load_census_records(spark, data_dir, "test", [*model.fields, "label"])
        curves_df = dependence.category_dependence(test_df, model, fields, "label")
        return curves_df.select(F.lit(model_name).alias("model_name"), "*")

    curves_df = reduce(DataFrame.union, map(compute_curves, model_names))
    train_categories_df = category_counts(
        load_census_records(spark, data_dir, "train", fields), fields
    )
    return curves_df.join(
        train_categories_df, ["field_name", "category"], "semi"
    ).select(*curves_df.columns)


def partial_dependence_numeric(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_deep_tree",
) -> DataFrame:
    """Compute a model's partial dependence on each numeric feature over the test records.

    Every training value is a grid point. Values between the same two thresholds share one result,
    so the grid size has little effect on cost.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    train_df = load_census_records(spark, data_dir, "train", model.continuous)
    counts_df = aggregate_by_numeric_value(
        train_df, model.continuous, n_train="count(*)"
    )
    grid_df = counts_df.selectExpr("field_name", "value AS grid_value")
    test_df = load_census_records(spark, data_dir, "test", model.fields)
    return dependence.numeric_dependence(test_df, model, grid_df)


def partial_dependence_pair(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_tree",
    first: str = "education",
    second: str = "marital_status",
) -> DataFrame:
    """Compute two-way partial dependence on a pair of categorical fields to reveal interactions.

    Returns one row per pair of training values, whether or not they occur together.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    train_categories = _load_training_categories(
        spark, data_dir, model, [first, second]
    )
    test_df = load_census_records(spark, data_dir, "test", model.fields)
    dependence_df = dependence.joint_dependence(test_df, model, first, second)
    return dependence_df.filter(
        F.col(first).isin(train_categories[first])
        & F.col(second).isin(train_categories[second])
    )


def partial_dependence_approx(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_forest",
) -> DataFrame:
    """Compute a saved forest's partial dependence on every categorical feature.

    Scoring each record for each category would be too expensive. Counting records per leaf costs
    about as much as scoring them once per feature, so no sampling is needed and the result is exact.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    test_df = load_census_records(spark, data_dir, "test", model.fields)
    return dependence.category_dependence(test_df, model, list(model.categories))


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_tree",
) -> DataFrame:
    """Compute the permutation importance of each feature of a saved model on the test records.

    `accuracy_drop` is the expected loss in accuracy if the feature's values were permuted.
    Unlike impurity gain, it does not reward splits that overfit the training data.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    test_df = load_census_records(spark, data_dir, "test", [*model.fields, "label"])
    return dependence.shuffled_accuracy(test_df, model)


def prediction_contributions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_tree",
) -> DataFrame:
    """Decompose each request's score into contributions from the fields on its decision path.

    Returns one row per request and split field. A request's `contribution` values sum to its
    `score1` minus `base_rate`, the class 1 rate in the training data.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    requests_df = read_input(spark, data_dir, "census_requests")
    return dependence.compute_contributions(requests_df, model, "request_id")


def forest_shapley_values(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "income_forest",
) -> DataFrame:
    """Compute the Shapley values of all features of a saved forest for each request.

    Returns one row per request and feature. A request's `shapley_value` entries sum to its `score1`
    minus `base_score`, the expected score when no features are known.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    requests_df = read_input(spark, data_dir, "census_requests")
    shapley_df = attribution.compute_shapley_values(requests_df, model, "request_id")
    return shapley_df.withColumnRenamed("score", "score1")


def credit_counterfactuals(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "default_tree",
    fixed: Sequence[str] = ("sex", "education", "marriage", "age"),
) -> DataFrame:
    """For each account predicted to default, find the fewest changes that flip the prediction.

    Each counterfactual sets `changed_fields` to `new_values`. Fields in `fixed` cannot change.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    accounts_df = read_input(spark, data_dir, "credit_accounts")
    counterfactuals_df = attribution.find_counterfactuals(
        accounts_df, model, ["account_id"], fixed
    )
    return counterfactuals_df.withColumnRenamed(
        "target_score", "target_score1"
    ).distinct()


def _load_training_categories(
    spark: SparkSession, data_dir: str, model: TreeModel, fields: Sequence[str]
) -> dict[str, list[str]]:
    train_df = load_census_records(spark, data_dir, "train", fields)
    return dependence.find_observed_categories(
        train_df, {name: model.categories[name] for name in fields}
    )
