"""Train models that predict which credit card accounts will default next month.

Both jobs deduplicate the accounts and use those with no missing features and a label of 0 or 1.
Invalid accounts are written to `quarantine`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CREDIT
from treelab.functions.cleaning import finite_or_null
from treelab.functions.expressions import any_null, aliased_columns
from treelab.model import ModelTables, TreeModel
from treelab.operators.parsing import with_row_ids
from treelab.operators.scoring import score
from treelab.operators.splitting import stratified_split
from treelab.operators.structure import rule_lines
from treelab.operators.training import fit
from treelab.plans.training import reports
from treelab.session import cached
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder
from treelab.sources.text_files import read_csv_with_header
from treelab.spec import TreeSettings

DEFAULT_TREE = TreeSettings(max_depth=5, max_bins=32)
BALANCED_FOREST = TreeSettings(
    max_depth=5, max_bins=32, n_trees=20, balance_classes=True
)


def credit_default_tree(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    csv_path: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREE,
    fraction: float = 0.8,
    seed: int = 100,
) -> DataFrame:
    """Train a tree on a stratified sample and predict default probability for held-out accounts.

    Reads a data directory or CSV files with a header. Writes `predictions`, `label_counts` (where
    the row with a null label is the grand total), `accuracy` and `rules`.
    """
    if bool(data_dir) == bool(csv_path):
        raise ValueError("give either a data folder or a CSV path")
    out = OutputFolder(spark, out_dir)
    rows = (
        _read_csv(out, csv_path)
        if csv_path
        else read_input(spark, data_dir, "credit_accounts")
    )

    def evaluate(saved_predictions: DataFrame) -> reports.Reports:
        count_cols = aliased_columns(
            n_all="count(*)",
            n_train="count_if(side = 'train')",
            n_test="count_if(side = 'test')",
        )
        holdout = saved_predictions.filter("side = 'test'").withColumnRenamed(
            "label", "indexed_label"
        )
        return {
            "label_counts": saved_predictions.rollup("label").agg(*count_cols),
            "accuracy": reports.accuracy_report(holdout, model),
        }

    with _validate_accounts(rows) as (valid, quarantine):
        split = stratified_split(
            valid, "account_id", "label", {0: fraction, 1: fraction}, seed
        )
        model = _train_model(
            split.filter("side = 'train'"), settings, "default_tree", model_dir
        )
        keep_cols = ["account_id", "label", "side"]
        score_expr = "if(side = 'test', probability[1], NULL)"
        predictions = score(split, model, keep_cols, ["probability"]).selectExpr(
            *keep_cols,
            f"int({score_expr} > 0.5) AS prediction",
            f"{score_expr} AS score1",
        )
        extra_reports = {"rules": rule_lines(model.tables), "quarantine": quarantine}
        return reports.write_with_reports(out, predictions, evaluate, extra_reports)


def credit_balanced_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = BALANCED_FOREST,
) -> DataFrame:
    """Train a forest with balanced class weights, since defaulters are the minority class.

    Accounts whose id is divisible by 5 are held out and scored; the rest form the training set.
    Writes `predictions` and `confusion_matrix`.
    """
    out = OutputFolder(spark, out_dir)
    keep_cols = ["account_id", "label"]
    is_holdout = "account_id % 5 = 0"

    def evaluate(saved_predictions: DataFrame) -> reports.Reports:
        holdout = saved_predictions.withColumnRenamed("label", "indexed_label")
        return {"confusion_matrix": reports.confusion_report(holdout, model)}

    with _validate_accounts(read_input(spark, data_dir, "credit_accounts")) as (
        valid,
        quarantine,
    ):
        model = _train_model(
            valid.filter(f"NOT {is_holdout}"), settings, "default_forest", model_dir
        )
        predictions = score(
            valid.filter(is_holdout), model, keep_cols, ["probability"]
        ).selectExpr(
            *keep_cols,
            "int(probability[1] > 0.5) AS prediction",
            "probability[1] AS score1",
        )
        return reports.write_with_reports(
            out, predictions, evaluate, {"quarantine": quarantine}
        )


def _read_csv(out: OutputFolder, path: str) -> DataFrame:
    """Read accounts from CSV. If `account_id` is absent, generate it and write `input_accounts`."""
    rows = read_csv_with_header(out.spark, path)
    rows = rows.toDF(*(name.lower() for name in rows.columns))
    if "account_id" not in rows.columns:
        rows = out.write("input_accounts", with_row_ids(rows, "account_id"))
    cast_exprs = {
        name: finite_or_null(f"try_cast({name} AS double)") for name in CREDIT.columns
    }
    return rows.select("account_id", *aliased_columns(**cast_exprs))


@contextmanager
def _validate_accounts(rows: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Deduplicate accounts and yield valid rows with a `label` and invalid rows with a `reason`."""
    accounts = rows.distinct().selectExpr(
        "*",
        f"""CASE WHEN {any_null(CREDIT.fields)} THEN 'missing_value'
                 WHEN {CREDIT.label} IN (0, 1) THEN NULL ELSE 'unusable_label' END AS reason""",
    )
    valid = accounts.filter("reason IS NULL").selectExpr(
        "account_id", *CREDIT.fields, f"int({CREDIT.label}) AS label"
    )
    with cached(accounts):
        yield valid, accounts.filter("reason IS NOT NULL")


def _train_model(
    training: DataFrame, settings: TreeSettings, name: str, model_dir: str | None
) -> TreeModel:
    """Train a model whose class index equals the label, regardless of label frequency."""
    if model_dir:
        ModelTables.require_none_in(training.sparkSession, model_dir)
    spec = replace(CREDIT, label="label")
    model = fit(
        training, spec, settings, {"label": ("0", "1")}, key="account_id"
    ).model(name)
    if model_dir:
        model.tables.save(model_dir)
    return model
