"""Encode categories as indexes and records as feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS, CENSUS_REDUNDANT
from treelab.functions.expressions import any_null
from treelab.model import ModelTables
from treelab.operators.counting import category_counts
from treelab.operators.encoding import (
    CategoryIndex,
    feature_positions,
    feature_vector_sql,
    index_column,
    merge_index,
)
from treelab.operators.parsing import filter_complete_records
from treelab.plans.records import load_all_census_records, load_census_records
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder


def census_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training values of each categorical field and of the label.

    The most frequent value gets index 0. All values are listed, each with its `n_records`.
    """
    fields = [*CENSUS.categorical, CENSUS.label]
    return CategoryIndex.fit(
        load_census_records(spark, data_dir, "train", fields), fields
    ).table


def census_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop: Sequence[str] = CENSUS_REDUNDANT,
) -> DataFrame:
    """Encode training and test records as feature vectors, fitting the index on training data only.

    Excludes the fields in `drop`. Writes `vectors`, `feature_positions`, and `quarantine`, which
    holds incomplete records and those with a category unseen in training.
    """
    spec = CENSUS.without(*drop)
    train_df = filter_complete_records(
        load_census_records(spark, data_dir, "train", spec.columns), spec
    )
    index = CategoryIndex.fit(train_df, [*spec.categorical, spec.label])
    records_df = load_all_census_records(spark, data_dir, spec.columns)
    encoded_df = index.encode(records_df)

    has_missing = any_null(spec.columns)
    has_unseen = any_null(map(index_column, spec.categorical))
    vectors_df = encoded_df.filter(f"NOT ({has_missing} OR {has_unseen})").selectExpr(
        "origin",
        "record_id",
        f"{index_column(spec.label)} AS indexed_label",
        f"{feature_vector_sql(spec)} AS features",
    )
    quarantine_df = encoded_df.filter(f"{has_missing} OR {has_unseen}").selectExpr(
        *records_df.columns,
        f"if({has_missing}, 'missing_value', 'unseen_category') AS reason",
    )
    positions_df = feature_positions(spark, spec)
    tables = {
        "vectors": vectors_df,
        "quarantine": quarantine_df,
        "feature_positions": positions_df,
    }
    return OutputFolder(spark, out_dir).write_all(tables)["vectors"]


def furniture_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each furniture record's `hand_rest` as an index and a one-hot array.

    The least frequent category is dropped and encodes as all zeros. Null inputs produce nulls.
    """
    furniture_df = read_input(spark, data_dir, "furniture").select(
        "rec_number", "hand_rest"
    )
    index = CategoryIndex.fit(furniture_df, ["hand_rest"])
    return index.encode(furniture_df).selectExpr(
        "*", f"{index.one_hot('hand_rest')} AS one_hot"
    )


def census_sparse_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all categorical fields of each test record as one sparse one-hot vector.

    The layout comes from the training data. `hot_slots` lists the positions set to 1, and
    `n_unknown` counts the fields that set no position because their value is null or unseen.
    """
    fields = CENSUS.categorical
    index = CategoryIndex.fit(
        load_census_records(spark, data_dir, "train", fields), fields
    )
    test_df = load_census_records(spark, data_dir, "test", fields, keep=["record_id"])
    return index.sparse_one_hot(test_df, keep=["record_id"])


def category_index_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "income_tree",
) -> DataFrame:
    """Merge new categories from the training data into the stored `category_index` table.

    The table is seeded with a saved model's categories. Existing indexes never change, so it stays
    compatible with that model. The merge is idempotent, and a failed merge leaves the table
    unchanged.
    """
    table = OutputFolder(spark, out_dir).table("category_index")
    if table.folders():
        existing_df = table.read()
    else:
        features_df = (
            ModelTables.read(spark, model_dir or data_dir).only(model_name).features
        )
        categories_df = features_df.selectExpr(
            "*", "posexplode(categories) AS (category_index, category)"
        )
        existing_df = table.replace(
            categories_df.selectExpr(
                "field_name",
                "category",
                "category_index",
                "0L AS n_records",
                "false AS is_new",
            )
        )
    train_df = load_census_records(spark, data_dir, "train", CENSUS.categorical)
    counts_df = category_counts(train_df, CENSUS.categorical)
    indexed_fields_df = existing_df.select("field_name").distinct()
    return table.replace(
        merge_index(existing_df, counts_df.join(indexed_fields_df, "field_name"))
    )
