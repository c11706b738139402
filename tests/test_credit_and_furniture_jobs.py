"""End-to-end tests for the credit and furniture training jobs."""

from collections import Counter
from statistics import fmean

import pyarrow.csv
import pytest

from tests.plain_trees import ReferenceModel, assert_rules_match_model
from tests.support import (
    compute_accuracy,
    assert_train_fraction,
    assert_same_rows,
    sort_by_frequency,
    accuracy_over_baseline,
    collect_dicts,
    run_sql,
)
from treelab import OutputFolder
from treelab.datasets import CREDIT
from treelab.plans.training import credit, furniture

VALID_ACCOUNTS_SQL = f"""SELECT DISTINCT account_id, {CREDIT.label} FROM credit_accounts
                      WHERE COLUMNS(*) IS NOT NULL AND {CREDIT.label} IN (0, 1)"""


def load_valid_accounts(data_dir):
    return list(zip(*run_sql(data_dir, VALID_ACCOUNTS_SQL).to_pydict().values()))


def test_credit_default_tree_beats_baseline(spark, data_dir, out_dir):
    result = collect_dicts(
        credit.credit_default_tree(spark, data_dir, out_dir, model_dir=out_dir)
    )
    assert_same_rows(
        [(r["account_id"], r["label"]) for r in result], load_valid_accounts(data_dir)
    )
    for label in (0, 1):
        assert_train_fraction([row for row in result if row["label"] == label])
    assert all((row["score1"] is None) == (row["side"] == "train") for row in result)
    test_rows = [row for row in result if row["side"] == "test"]
    assert all(row["prediction"] == (row["score1"] > 0.5) for row in test_rows)
    assert len({row["score1"] for row in test_rows}) <= 32
    assert accuracy_over_baseline(test_rows, answer="prediction") >= 0.05

    out = OutputFolder(spark, out_dir)
    accuracy = compute_accuracy(test_rows, answer="prediction")
    assert out.read("accuracy").first().accuracy == pytest.approx(accuracy)
    total = out.read("label_counts").filter("label IS NULL").first()
    assert total[1:] == (len(result), len(result) - len(test_rows), len(test_rows))
    assert_rules_match_model(
        out.read("rules"), ReferenceModel.read(out_dir, "default_tree")
    )


def test_csv_without_ids_is_split_and_validated(spark, awkward_dir, tmp_path, out_dir):
    accounts = run_sql(awkward_dir, "SELECT DISTINCT * FROM credit_accounts").drop(
        "account_id"
    )
    path = str(tmp_path / "accounts.csv")
    pyarrow.csv.write_csv(
        accounts.rename_columns([c.upper() for c in accounts.column_names]), path
    )
    result = credit.credit_default_tree(spark, out_dir=out_dir, csv_path=path).collect()
    assert len(result) == len(load_valid_accounts(awkward_dir))
    assert len(result) == len({row.account_id for row in result})
    quarantine = OutputFolder(spark, out_dir).read("quarantine").collect()
    assert len(result) + len(quarantine) == len(accounts)
    assert {row.reason for row in quarantine} == {"missing_value", "unusable_label"}


def test_balanced_forest_meets_min_recall_for_both_classes(spark, data_dir, out_dir):
    result = collect_dicts(credit.credit_balanced_forest(spark, data_dir, out_dir))
    held_out = [
        account for account in load_valid_accounts(data_dir) if account[0] % 5 == 0
    ]
    assert_same_rows([(row["account_id"], row["label"]) for row in result], held_out)
    for label in (0, 1):
        assert (
            compute_accuracy(
                [r for r in result if r["label"] == label], answer="prediction"
            )
            >= 0.65
        )
    assert fmean(row["score1"] - row["label"] for row in result) >= 0.03
    cells = OutputFolder(spark, out_dir).read("confusion_matrix").collect()
    expected = Counter((row["label"], row["prediction"]) for row in result)
    assert {(c.indexed_label, c.prediction): c.n_entries for c in cells} == expected


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "job, field, least_accuracy",
    [
        (furniture.shape_tree_random_split, "height", 0.9),
        (furniture.shape_tree_stratified, "height", 0.9),
        (furniture.shape_tree_one_hot, "hand_rest", 0.83),
    ],
)
def test_shape_trees_fit_train_split_and_score_test_split(
    spark, request, out_dir, folder, job, field, least_accuracy
):
    data_dir = request.getfixturevalue(folder)
    result = collect_dicts(job(spark, data_dir, out_dir, model_dir=out_dir))
    shapes = sort_by_frequency(row["shape"] for row in result)
    valid_rows = run_sql(
        data_dir, f"SELECT rec_number, {field}, shape FROM furniture"
    ).drop_null()
    assert_same_rows(
        [list(row.values())[:4] for row in result],
        [(*row.values(), shapes.index(row["shape"])) for row in valid_rows.to_pylist()],
    )
    for shape in shapes:
        assert_train_fraction([row for row in result if row["shape"] == shape])

    train_values = {row[field] for row in result if row["side"] == "train"}
    for row in result:
        should_score = row["side"] == "test" and (
            field == "height" or row[field] in train_values
        )
        assert (row["predicted_shape"] is not None) == should_score
    scored = [row for row in result if row["predicted_shape"] is not None]
    predictions = {(row[field], row["predicted_shape"]) for row in scored}
    assert len(predictions) == len(dict(predictions))
    out = OutputFolder(spark, out_dir)
    accuracy = compute_accuracy(scored, "shape", "predicted_shape")
    assert out.read("accuracy").first().accuracy == pytest.approx(accuracy)
    assert_rules_match_model(
        out.read("rules"), ReferenceModel.read(out_dir, "shape_tree")
    )
    if folder == "data_dir":
        assert accuracy >= least_accuracy


def test_height_grid_predicts_dominant_shape_per_height(spark, data_dir, out_dir):
    grid = (
        furniture.shape_tree_height_grid(spark, data_dir, out_dir)
        .orderBy("height")
        .collect()
    )
    assert [row.height for row in grid] == list(range(40))
    assert all(0.25 <= row.probability <= 1 for row in grid)
    dominant_sql = """SELECT height, shape FROM furniture WHERE height < 40 AND shape IS NOT NULL
                GROUP BY height, shape
                QUALIFY count(*) >= 0.02 * sum(count(*)) OVER ()
                    AND count(*) >= 0.9 * sum(count(*)) OVER (PARTITION BY height)"""
    expected = run_sql(data_dir, dominant_sql).to_pylist()
    assert expected and all(
        grid[row["height"]].predicted_shape == row["shape"] for row in expected
    )
    assert OutputFolder(spark, out_dir).read("accuracy").first().test_error < 0.1
