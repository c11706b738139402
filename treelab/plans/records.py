"""Loaders that provide jobs with cleaned, deduplicated input tables.

Rows with the same key are exact duplicates, so it is enough to deduplicate on the columns a job
needs. This reduces shuffle size, and partial aggregation drops duplicates within each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS, CENSUS_CORE
from treelab.operators.parsing import clean_records
from treelab.sources.inputs import read_input


def load_census_records(
    spark: SparkSession,
    data_dir: str,
    origin: str,
    fields: Sequence[str] = CENSUS_CORE.columns,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load the cleaned 'train' or 'test' records, with the core features and label by default."""
    return clean_records(
        read_input(spark, data_dir, f"census_{origin}"), CENSUS, fields, keep
    )


def load_all_census_records(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Load the union of cleaned training and test records, keyed by `origin` and `record_id`."""
    train, test = (
        read_input(spark, data_dir, f"census_{origin}").selectExpr(
            f"'{origin}' AS origin", "*"
        )
        for origin in ("train", "test")
    )
    return clean_records(train.union(test), CENSUS, fields, ["origin", "record_id"])


def load_score_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load one score log row per model and record, with the given columns or expressions."""
    score_log = read_input(spark, data_dir, "score_log")
    return score_log.selectExpr("model_name", "record_id", *columns).distinct()


def load_accounts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load one row per credit account, with the given columns or expressions."""
    accounts = read_input(spark, data_dir, "credit_accounts")
    return accounts.selectExpr("account_id", *columns).distinct()
