"""Champion/challenger promotion: replace the serving model only with a more accurate one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.datasets import CENSUS_CORE
from treelab.functions.expressions import constant_text
from treelab.model import ModelTables, TreeModel, load_model, put_in_service
from treelab.operators.parsing import filter_complete_records
from treelab.operators.scoring import score
from treelab.operators.training import train
from treelab.plans.records import load_census_records
from treelab.plans.training.census import INCOME_TREE
from treelab.sources.outputs import OutputFolder
from treelab.spec import TreeSettings


def income_model_promotion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    model_name: str = "income_tree",
    settings: TreeSettings = INCOME_TREE,
) -> DataFrame:
    """Retrain the income tree and promote it if its test accuracy beats the serving model's.

    `store_dir` (default `<out_dir>/models`) retains all versions and is initialized with the model
    in `data_dir`. Records that a model cannot score count as errors. Each run appends a row to
    `decisions` and writes `predictions` with the labels from the saved, new and served models.
    Promotion is atomic, so a failure at any point leaves a complete model serving.
    """
    output = OutputFolder(spark, out_dir)
    store_dir = store_dir or f"{output.path}/models"
    if not ModelTables.is_saved_in(spark, store_dir):
        ModelTables.read(spark, data_dir).only(model_name).save(store_dir)
    serving_tables = ModelTables.read(spark, store_dir)
    train_df, test_df = (
        load_census_records(spark, data_dir, split, keep=["record_id"])
        for split in ("train", "test")
    )
    champion = serving_tables.load(model_name)
    challenger = train(train_df, CENSUS_CORE, settings, model_name, key="record_id")
    version = serving_tables.replacing(model_name, challenger.tables).add_version(
        store_dir
    )

    test_df = filter_complete_records(test_df, CENSUS_CORE)
    comparison_df = _with_predicted_label(
        _with_predicted_label(test_df, champion, "saved_label"), challenger, "new_label"
    )
    champion_correct, challenger_correct = (
        f"count_if({column} = label)" for column in ("saved_label", "new_label")
    )
    decision = comparison_df.selectExpr(
        f"{constant_text(version)} AS new_version",
        "count(*) AS n_records",
        f"1 - try_divide({champion_correct}, count(*)) AS saved_test_error",
        f"1 - try_divide({challenger_correct}, count(*)) AS new_test_error",
        f"{challenger_correct} > {champion_correct} AS is_promoted",
    ).toArrow()
    output.table("decisions").append(spark.createDataFrame(decision))
    if is_promoted := decision["is_promoted"][0].as_py():
        put_in_service(spark, store_dir, version)

    predictions_df = _with_predicted_label(
        comparison_df, load_model(spark, store_dir, model_name), "served_label"
    )
    promoted_column = F.lit(is_promoted).alias("is_promoted")
    columns = (
        "record_id",
        "label",
        "saved_label",
        "new_label",
        promoted_column,
        "served_label",
    )
    return output.write("predictions", predictions_df.select(*columns))


def _with_predicted_label(
    records: DataFrame, model: TreeModel, output_column: str
) -> DataFrame:
    scored_df = score(records, model, outputs=[])
    return scored_df.select(
        *records.columns, F.col("predicted_label").alias(output_column)
    )
