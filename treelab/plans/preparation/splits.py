"""Split records into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS_CORE, CREDIT
from treelab.functions.expressions import aliased_columns
from treelab.operators.splitting import (
    keyed_split,
    quota_split,
    random_split,
    row_difference,
    stratified_split,
)
from treelab.plans.records import load_accounts, load_census_records
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder


def furniture_random_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.8,
    seed: int = 100,
) -> DataFrame:
    """Assign each furniture record to training with probability `fraction`, otherwise to test.

    Writes the `split` table, partitioned by `side`. The split is deterministic for a given seed.
    """
    furniture = read_input(spark, data_dir, "furniture").select(
        "rec_number", "height", "shape"
    )
    split = random_split(furniture, "rec_number", fraction, seed)
    return OutputFolder(spark, out_dir).write("split", split, partition_by=["side"])


def credit_stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fractions: dict[int, float] | None = None,
    seed: int = 100,
) -> DataFrame:
    """Split the credit accounts into training and test sets, stratified by label.

    `fractions` maps each label to its training sampling fraction (by default 0.8 for both 0 and 1).
    All remaining accounts go to the test set. Writes the `split` table, partitioned by `side`.
    """
    labelled = load_accounts(spark, data_dir, f"{CREDIT.label} AS label")
    fractions = {0: 0.8, 1: 0.8} if fractions is None else fractions
    split = stratified_split(labelled, "account_id", "label", fractions, seed)
    return OutputFolder(spark, out_dir).write("split", split, partition_by=["side"])


def furniture_quota_split(
    spark: SparkSession, data_dir: str, train_percent: int = 80, seed: int = 100
) -> DataFrame:
    """Split the furniture records using exact stratified sampling by shape.

    A random split can leave a rare shape out of either set. Here `train_percent` percent of each
    shape's records go to training, rounded down, with a minimum of one.
    """
    furniture = read_input(spark, data_dir, "furniture").select("rec_number", "shape")
    return quota_split(furniture, "rec_number", "shape", train_percent, seed)


def furniture_distinct_holdout(
    spark: SparkSession, data_dir: str, train_percent: int = 80
) -> DataFrame:
    """Report the holdout size per shape after excluding measurements seen in training.

    `n_test` counts the records held out by a keyed split. `n_unseen` counts those whose
    measurements are absent from training. `n_distinct_unseen` counts their distinct measurements,
    which is the size of the set difference between the full table and the training set.
    """
    split = keyed_split(
        read_input(spark, data_dir, "furniture"), "rec_number", train_percent
    )
    measurement_counts = split.groupBy("shape", "height", "hand_rest").agg(
        *aliased_columns(
            in_train="count_if(side = 'train')", in_test="count_if(side = 'test')"
        )
    )
    return measurement_counts.groupBy("shape").agg(
        *aliased_columns(
            n_train="sum(in_train)",
            n_test="sum(in_test)",
            n_unseen="sum(if(in_train = 0, in_test, 0))",
            n_distinct_unseen="count_if(in_train = 0)",
        )
    )


def census_keyed_split(
    spark: SparkSession, data_dir: str, train_percent: int = 80
) -> DataFrame:
    """Split records into training and test sets deterministically by record id.

    Assignments are stable when other records are added or removed. `bucket` is an arithmetic
    function of the id alone, so other systems can reproduce it.
    """
    records = load_census_records(
        spark, data_dir, "train", ["label"], keep=["record_id"]
    )
    return keyed_split(records, "record_id", train_percent)


def census_test_minus_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiset difference of the test records minus the training records.

    Compares the cleaned core features and label. `n_remaining` is a row's test count minus its
    training count, and `never_in_train` flags rows that are absent from the training set.
    """
    columns = [*CENSUS_CORE.features, CENSUS_CORE.label]
    test, train = (
        load_census_records(spark, data_dir, origin, columns)
        for origin in ("test", "train")
    )
    return row_difference(test, train, absent="never_in_train")
