"""Test jobs on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_data import VALID_CENSUS_RECORD
from tests.support import assert_same_rows, collect_tuples
from treelab import OutputFolder
from treelab.cli import all_jobs
from treelab.datasets import CENSUS, CREDIT
from treelab.operators.parsing import raw_columns
from treelab.sources.inputs import SCHEMAS

JOBS = all_jobs()
JANUARY, FEBRUARY, APRIL = (datetime(2024, month, 1) for month in (1, 2, 4))


def make_log_entry(
    model_name, record_id, indexed_label, prediction, score1, sex="F", area_id=1
):
    probability = None if score1 is None else [1 - score1, score1]
    return locals() | {"scored_at": JANUARY if record_id < 5 else APRIL}


def make_census_records(*rows):
    columns = [raw_columns(CENSUS)[name] for name in ("age", "sex", "race", "label")]
    return [
        VALID_CENSUS_RECORD | dict(zip(columns, row), record_id=i)
        for i, row in enumerate(rows)
    ]


def make_request(request_id, person_id, requested_at, age, sex):
    return locals() | {"received_at": requested_at or APRIL}


def make_account(account_id, label, limit_bal, bill_amt1):
    return locals() | {CREDIT.label: label}


def make_stump(
    model_name, tree_no, feature_no, split_value, left, right, n_categories=-1
):
    """Build the nodes of a decision stump from its left and right class counts."""
    leaf = {
        "left_no": -1,
        "right_no": -1,
        "feature_no": -1,
        "split_values": [],
        "n_categories": -1,
    }
    split = {
        "left_no": 1,
        "right_no": 2,
        "feature_no": feature_no,
        "n_categories": n_categories,
    }
    nodes = [
        {
            "model_name": model_name,
            "tree_no": tree_no,
            "node_no": node_no,
            "class_counts": counts,
        }
        | {
            "prediction": counts.index(max(counts)),
            "impurity": 0.5,
            "gain": 0.1,
            **leaf,
        }
        for node_no, counts in enumerate(
            [[a + b for a, b in zip(left, right)], left, right]
        )
    ]
    return [nodes[0] | split | {"split_values": [split_value]}, *nodes[1:]]


FEATURES = {
    "income_tree": {"sex": ["F", "M"], "age": []},
    "income_forest": {"sex": ["F", "M"], "age": []},
    "income_surrogate": {"sex": ["F", "M"], "age": []},
    "default_tree": {"limit_bal": []},
    "shape_tree": {"height": []},
}
TABLES = {
    "score_log": [
        *[make_log_entry("old_forest", 1, 1, 1, 0.9)] * 2,
        make_log_entry("old_forest", 2, 0, 1, 0.6),
        make_log_entry("old_forest", 3, 1, 1, 0.6, "M"),
        make_log_entry("old_forest", 4, 1, 0, 0.4, "M"),
        make_log_entry("old_forest", 5, 0, 0, 0.0, None),
        make_log_entry("old_forest", 6, None, 1, 0.75, None),
        make_log_entry("old_forest", 7, 1, None, None, None),
        make_log_entry("old_surrogate", 1, 1, 1, 1.0),
        make_log_entry("old_surrogate", 2, 0, 0, 0.25),
        *[make_log_entry("old_surrogate", 3, 1, 0, 0.25, area_id=None)] * 3,
        make_log_entry("old_surrogate", 4, 1, 1, 1.0),
        make_log_entry("old_surrogate", 7, 1, 1, 1.5),
    ],
    "census_train": make_census_records(
        (" 20", "F", "A", "low"),
        ("2e1", " F", "A", "low."),
        ("50", "F", "B", "high"),
        ("4O", "M", "C", "high"),
        (" ", "", "A", "low"),
        ("30", "M", "A", None),
    ),
    "census_test": make_census_records(
        ("20", "F", "A", "low"),
        ("20", "M", "B", "low"),
        ("35", "F", "C", "low"),
        ("35", "M", "new", "high"),
        ("60", "F", None, None),
        ("60", "X", "A", "high"),
    ),
    "census_requests": [
        make_request(1, 10, JANUARY, 20, "F"),
        *[make_request(2, 10, JANUARY, 20, "X")] * 3,
        make_request(3, 10, FEBRUARY, None, "X"),
        make_request(4, None, FEBRUARY, 20, None),
        make_request(5, 11, FEBRUARY, 20, "M"),
        make_request(6, 11, None, 20, "X"),
    ],
    "credit_accounts": [
        *[make_account(1, 1, 10, 5)] * 2,
        make_account(2, 1, 20, -5),
        make_account(3, 0, 20, 5),
        make_account(4, 0, 40, None),
        make_account(5, 0, 50, 5),
        make_account(6, None, 60, 7),
        make_account(7, 1, None, None),
    ],
    "furniture": [
        {"rec_number": i, "height": height, "hand_rest": "none", "shape": shape}
        for i, (height, shape) in enumerate(
            [(5, "low")] * 40
            + [(10, "low"), (11, "low"), (30, "high"), (None, "high"), (30, None)]
        )
    ],
    "model_catalog": [
        {"model_name": name, "class_names": ["low", "high"]} for name in FEATURES
    ],
    "model_features": [
        {
            "model_name": name,
            "feature_no": i,
            "field_name": field,
            "categories": categories,
        }
        for name, fields in FEATURES.items()
        for i, (field, categories) in enumerate(fields.items())
    ],
    "tree_nodes": [
        *make_stump("income_tree", 0, 1, 30, [3, 1], [1, 3]),
        *make_stump("income_forest", 0, 1, 30, [3, 1], [1, 3]),
        *make_stump("income_forest", 1, 0, 0, [3, 1], [0, 4], n_categories=2),
        *make_stump("income_surrogate", 0, 1, 99, [3, 1], [1, 3]),
        *make_stump("default_tree", 0, 0, 15, [1, 3], [4, 1]),
        *make_stump("shape_tree", 0, 0, 10, [3, 1], [1, 4]),
    ],
}

# Job name -> (row filter, space-separated columns to drop, expected rows).
EXAMPLES = {
    "score_roc_auc": (
        "true",
        "",
        [
            ("old_forest", 3, 2, 4.5 / 6, 0.89 / 5),
            ("old_surrogate", 3, 1, 2.5 / 3, 0.625 / 4),
        ],
    ),
    "score_threshold_curve": (
        "model_name = 'old_forest'",
        "model_name",
        [
            (0.9, 1, 0, 1.0, 1 / 3, 0.0),
            (0.6, 2, 1, 2 / 3, 2 / 3, 0.5),
            (0.4, 3, 1, 0.75, 1.0, 0.5),
            (0.0, 3, 2, 0.6, 1.0, 1.0),
        ],
    ),
    "score_calibration": (
        "model_name = 'old_surrogate'",
        "model_name",
        [(2, 2, 0.25, 0.5), (9, 2, 1.0, 1.0)],
    ),
    "score_recalibration": (
        "model_name = 'old_forest'",
        "model_name",
        [
            (1, True, 0.9, 1.0),
            (2, True, 0.6, 2 / 3),
            (3, True, 0.6, 2 / 3),
            (4, True, 0.4, 2 / 3),
            (5, False, 0.0, 2 / 3),
            (6, False, 0.75, 5 / 6),
        ],
    ),
    "score_class_metrics": (
        "model_name = 'old_surrogate'",
        "model_name",
        [(0, 1, 2, 1, 0.5, 1.0, 2 / 3), (1, 4, 3, 3, 1.0, 0.75, 6 / 7)],
    ),
    "score_model_comparison": (
        "true",
        "",
        [("old_forest", "old_surrogate", 4, 1, 1, 1, 2, 1 / 3)],
    ),
    "score_by_category": (
        "model_name = 'old_forest' AND field_name = 'sex'",
        "model_name field_name",
        [
            ("F", 2, 0.75, 0.5, 1.0, 0.0),
            ("M", 2, 0.5, 0.5, None, 0.5),
            (None, 3, 0.375, 0.0, 0.0, None),
        ],
    ),
    "area_worst_errors": (
        "true",
        "",
        [
            ("old_forest", 2, 1, 1, 0, 1, 0.6),
            ("old_forest", 4, 1, 2, 1, 0, 0.6),
            ("old_surrogate", 3, None, 1, 1, 0, 0.75),
        ],
    ),
    "surrogate_fidelity": ("true", "", [(5, 4, 0.75, 3.0, 21 / 16, 1 - 48 / 21, -3.0)]),
    "request_category_drift": (
        "field_name = 'sex'",
        "field_name",
        [(date(2024, 1, 1), 2, 1, 0.5), (date(2024, 2, 1), 3, 1, 0.5)],
    ),
    "request_unseen_categories": (
        "true",
        "",
        [
            ("sex", "X", 3, 2, JANUARY),
            ("sex", None, 1, 0, FEBRUARY),
            ("age", None, 1, 1, FEBRUARY),
        ],
    ),
    "credit_best_splits": (
        "true",
        "",
        [
            ("limit_bal", 5, 30.0, 3, 12 / 25 - 4 / 15),
            ("bill_amt1", 4, 0.0, 1, 1 / 2 - 1 / 3),
        ],
    ),
    "credit_risk_by_leaf": (
        "true",
        "",
        [(1, 0.75, 1, 10, 1, 0.5), (2, 0.2, 5, 190, 1, 1.0)],
    ),
    "credit_counterfactuals": ("true", "", [(1, 1, 2, 0.2, ["limit_bal"], [16])]),
    "credit_class_summary": (
        "true",
        "",
        [
            (1, 4, 3, 3 / 7, 15.0, 0),
            (0, 3, 3, 3 / 7, 110 / 3, 10),
            (None, 1, 1, 1 / 7, 60.0, 7),
        ],
    ),
    "census_field_profile": (
        "origin = 'train' AND field_name IN ('age', 'sex')",
        "origin",
        [("age", 6, 2, 1, 3, 20.0, 50.0, 30.0), ("sex", 6, 1, 0, 2, None, None, None)],
    ),
    "census_label_share_by_category": (
        "field_name = 'sex'",
        "field_name",
        [
            ("F", "low", 2, 2 / 3, 10 / 9),
            ("F", "high", 1, 1 / 3, 5 / 6),
            ("M", "high", 1, 1.0, 2.5),
            (None, "low", 1, 1.0, 5 / 3),
        ],
    ),
    "census_sparse_one_hot": (
        "true",
        "",
        [
            (0, 3, [0, 2], 0),
            (1, 3, [1], 0),
            (2, 3, [2], 0),
            (3, 3, [], 1),
            (4, 3, [2], 1),
            (5, 3, [0], 1),
        ],
    ),
    "saved_shape_confusion": (
        "true",
        "",
        [
            ("low", "low", 41, 0.75),
            ("low", "high", 1, 0.8),
            ("high", "high", 1, 0.8),
            ("high", None, 1, None),
            (None, "high", 1, 0.8),
        ],
    ),
    "furniture_distinct_holdout": (
        "true",
        "",
        [("low", 34, 8, 0, 0), ("high", 1, 1, 1, 1), (None, 1, 0, 0, 0)],
    ),
    "surrogate_leaf_agreement": (
        "true",
        "",
        [(1, 0, 5, 3, 0.6, 0.55), (2, 1, 0, 0, None, None)],
    ),
    "forest_size_error_curve": ("true", "", [(1, 4, 1, 2, 0.25), (2, 4, 1, 0, 0.25)]),
    "forest_shapley_values": (
        "true",
        "",
        [
            (1, "sex", -3 / 16, 9 / 16, 1 / 4),
            (1, "age", -1 / 8, 9 / 16, 1 / 4),
            (5, "sex", 3 / 16, 9 / 16, 5 / 8),
            (5, "age", -1 / 8, 9 / 16, 5 / 8),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tiny_dir, name):
    row_filter, drop_columns, expected = EXAMPLES[name]
    result_df = JOBS[name](spark, tiny_dir).where(row_filter)
    assert_same_rows(
        collect_tuples(result_df.drop("", *drop_columns.split())), expected
    )


def test_misclassified_rows_are_partitioned_by_model(spark, tiny_dir, out_dir):
    JOBS["score_wrong_rows"](spark, tiny_dir, out_dir)
    (folder,) = OutputFolder(spark, out_dir).table("wrong_predictions").folders()
    ids_by_partition = {
        partition.name: sorted(pq.read_table(partition)["record_id"].to_pylist())
        for partition in Path(folder).glob("model_name=*")
    }
    assert ids_by_partition == {
        "model_name=old_forest": [2, 4],
        "model_name=old_surrogate": [3],
    }


def test_saved_calibration_is_applied_without_refitting(spark, tiny_dir, out_dir):
    job = JOBS["score_recalibration"]
    output = OutputFolder(spark, out_dir)
    fitted_rows = collect_tuples(job(spark, tiny_dir, out_dir).drop("is_fitted"))
    assert_same_rows(
        collect_tuples(output.read("brier")), [("old_forest", 1, 0.0, 4 / 9)]
    )
    rerun_df = job(spark, tiny_dir, out_dir, fit_before="2000-01-01", refit=False)
    assert_same_rows(collect_tuples(rerun_df.drop("is_fitted")), fitted_rows)
    unfitted_df = job(spark, tiny_dir, out_dir, fit_before="2000-01-01")
    assert [row.calibrated_score1 for row in unfitted_df.collect()] == [None] * len(
        fitted_rows
    )
