"""Test that every job with a SQL definition returns the same result as that SQL."""

import inspect
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, collect_dicts
from treelab.cli import all_jobs
from treelab.definitions import sql_definition

JOBS = all_jobs()
JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
]


@pytest.fixture(scope="module", params=JOBS_WITH_SQL)
def defined(request):
    """Return a job name. Each job's tests run consecutively, so they reuse its generated code."""
    return request.param


def test_job_matches_sql_on_sample_tables(spark, data_dir, defined):
    assert_matches_sql(
        JOBS[defined](spark, data_dir), data_dir, sql_definition(defined)
    )


def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, many_tasks, defined):
    assert_matches_sql(
        JOBS[defined](spark, awkward_dir), awkward_dir, sql_definition(defined)
    )


@pytest.mark.parametrize(
    "name",
    [
        "census_rejected_lines",
        "credit_best_splits",
        "credit_class_summary",
        "furniture_one_hot",
        "partial_dependence_curves",
        "request_category_drift",
        "saved_forest_scores",
        "score_roc_auc",
        "score_wrong_rows",
        "stream_daily_accuracy",
        "surrogate_fidelity",
        "surrogate_leaf_agreement",
        "tree_depth_error_curve",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, sql_definition(name))


def test_profile_includes_all_fields_for_empty_input(spark, empty_dir):
    profile = collect_dicts(
        JOBS["census_field_profile"](spark, empty_dir).filter("origin = 'test'")
    )
    stats = [(row["n_rows"], row["n_distinct"], row["mean_value"]) for row in profile]
    assert stats == [(0, 0, None)] * 15


def test_error_curve_includes_all_forest_sizes_for_empty_input(spark, empty_dir):
    curve = (
        JOBS["forest_size_error_curve"](spark, empty_dir).orderBy("n_trees").collect()
    )
    assert curve == [(n_trees, 0, 0, 0, None) for n_trees in range(1, 21)]


def test_sql_definition_rejects_unknown_name():
    with pytest.raises(LookupError, match="no SQL definition"):
        sql_definition("nothing_of_this_name")
