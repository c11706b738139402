"""Data profiling and exploratory analysis before modelling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.datasets import CENSUS, CREDIT
from treelab.functions.expressions import aliased_columns
from treelab.operators import information, profiling
from treelab.operators.selection import find_best_thresholds
from treelab.plans.records import load_accounts, load_census_records
from treelab.sources.inputs import read_input
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import checkpointed

log = logging.getLogger(__name__)


def census_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each census field in the training and test sets.

    One row per `origin` and field. `n_null` counts nulls after cleaning, and `n_bad_number` counts
    those caused by unparseable text. Range and mean apply to numeric fields only.
    """

    def build_profile(origin: str) -> DataFrame:
        raw = read_input(spark, data_dir, f"census_{origin}")
        return profiling.profile_fields(raw, CENSUS).select(
            F.lit(origin).alias("origin"), "*"
        )

    return build_profile("train").union(build_profile("test"))


def census_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training records by age, in ascending order of age.

    Records with a missing or unparseable age are grouped under a null age, which sorts first.
    """
    ages = load_census_records(spark, data_dir, "train", ["age"])
    return (
        ages.groupBy("age").agg(*aliased_columns(n_records="count(*)")).orderBy("age")
    )


def census_label_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the income label distribution for each category of each categorical field.

    A `lift` above 1 means the label is more frequent in the category than in all labelled records.
    These observed rates are a baseline for comparison with a model's partial dependence curves.
    """
    records = load_census_records(
        spark, data_dir, "train", [*CENSUS.categorical, CENSUS.label]
    )
    return profiling.label_shares(records, CENSUS.categorical)


def census_field_redundancy(
    spark: SparkSession, data_dir: str, n_bins: int = 42
) -> DataFrame:
    """Compute pairwise mutual information between all census fields, including the label.

    A field whose `explained_share` is near 1 given another field is redundant and can be dropped.
    Numeric fields are discretised into `n_bins` approximately equal-frequency bins.
    """
    numeric_records = load_census_records(spark, data_dir, "train", CENSUS.continuous)
    bins = aliased_columns(
        **information.rank_bins(numeric_records, CENSUS.continuous, n_bins)
    )
    records = load_census_records(spark, data_dir, "train", CENSUS.columns)
    binned = records.select(*CENSUS.categorical, CENSUS.label, *bins)
    return information.mutual_information(binned, CENSUS.columns)


def census_bin_edges_approx(
    spark: SparkSession, data_dir: str, n_bins: int = 42
) -> DataFrame:
    """Compute the edges of `n_bins` approximate quantile bins for each numeric field.

    One row per field and interior edge. Each edge is an observed value with a relative rank error
    of at most 0.001, and can be used as a split threshold or a partial dependence grid point.
    """
    records = load_census_records(spark, data_dir, "train", CENSUS.continuous)
    return profiling.bin_edges(records, CENSUS.continuous, n_bins)


def census_cardinality_approx(
    spark: SparkSession, data_dir: str, max_bins: int = 42
) -> DataFrame:
    """Estimate the cardinality of each field to help choose bin counts.

    Logs a warning for categorical fields above `max_bins`, since a tree needs one bin per category.
    """
    records = load_census_records(spark, data_dir, "train", CENSUS.fields)
    estimates = profiling.estimate_cardinality(records, CENSUS)
    estimate_rows = estimates.collect()
    for name, field_type, _, n_distinct in estimate_rows:
        if field_type == "categorical" and n_distinct > max_bins:
            log.warning(
                "%s has about %d categories, more than %d bins",
                name,
                n_distinct,
                max_bins,
            )
    return create_literal_dataframe(spark, estimate_rows, estimates.schema)


def credit_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each credit default class by size, mean credit limit and latest bill total.

    One row per label, including null. `n_rows` includes duplicate account rows; all other metrics
    are computed on deduplicated accounts.
    """
    raw = read_input(spark, data_dir, "credit_accounts").withColumnRenamed(
        CREDIT.label, "label"
    )
    by_account = raw.groupBy("account_id", "label", "limit_bal", "bill_amt1")
    deduplicated = by_account.agg(*aliased_columns(n_copies="count(*)"))
    summary = checkpointed(
        deduplicated.groupBy("label").agg(
            *aliased_columns(
                n_rows="sum(n_copies)",
                n_accounts="count(*)",
                mean_limit="avg(limit_bal)",
                total_bill="sum(bill_amt1)",
            )
        )
    )
    share = summary.n_accounts / summary.select(F.sum("n_accounts")).scalar()
    return summary.select(
        "label",
        "n_rows",
        "n_accounts",
        share.alias("account_share"),
        "mean_limit",
        "total_bill",
    )


def credit_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each credit feature's best split threshold for predicting default.

    The Gini `gain` measures a feature's univariate predictive power without training a tree.
    """
    best_splits = find_best_thresholds(
        load_accounts(spark, data_dir, *CREDIT.columns), CREDIT.fields, CREDIT.label
    )
    return best_splits.withColumnRenamed("n_records", "n_accounts")
