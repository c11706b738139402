"""Tests for the physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest

from tests.plain_trees import ReferenceModel
from treelab.cli import all_jobs
from treelab.datasets import CENSUS, CENSUS_CORE
from treelab.operators.parsing import rejected_lines, valid_lines
from treelab.operators.scoring import MAX_EXPRESSION_NODES, score
from treelab.sources.inputs import read_input

JOBS = all_jobs()

# JVM methods larger than this many bytes are interpreted and never JIT-compiled.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explained(capsys, setting):
    def explain(df, mode="simple"):
        capsys.readouterr()
        with (
            setting("spark.sql.adaptive.enabled", "false"),
            setting("spark.sql.debug.maxToStringFields", "1000"),
        ):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def max_method_size(generated_code):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize(
    "name", ["census_format", "census_sparse_one_hot", "partial_dependence_rows"]
)
def test_row_wise_jobs_fit_jit_limit_and_do_not_shuffle(
    spark, data_dir, explained, name
):
    result_df = JOBS[name](spark, data_dir)
    assert not re.search("Exchange|Python|Arrow", explained(result_df))
    assert max_method_size(explained(result_df, "codegen")) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("parse", [valid_lines, rejected_lines])
def test_line_parsing_fits_jit_limit(spark, data_dir, explained, parse):
    parsed_df = parse(read_input(spark, data_dir, "census_lines"), CENSUS)
    assert max_method_size(explained(parsed_df, "codegen")) <= JIT_METHOD_SIZE_LIMIT


def test_filter_does_not_duplicate_cleaning_expressions(spark, data_dir, explained):
    valid_df = valid_lines(read_input(spark, data_dir, "census_lines"), CENSUS)
    assert explained(valid_df).count("RLIKE") == len(CENSUS.continuous)


def test_scan_prunes_unused_columns(spark, data_dir, explained):
    assert "ReadSchema: struct<c0:string>" in explained(
        JOBS["census_age_counts"](spark, data_dir)
    )


def test_model_filter_is_pushed_down_to_scan(spark, data_dir, explained):
    plan = explained(JOBS["surrogate_fidelity"](spark, data_dir), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(model_name,old_surrogate\)", plan)
    assert "Join" not in plan


def test_worst_errors_applies_window_group_limit_before_shuffle(
    spark, data_dir, explained
):
    plan = explained(JOBS["area_worst_errors"](spark, data_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_set_difference_shuffles_once_with_strings_in_one_column(
    spark, data_dir, explained
):
    result_df = JOBS["census_test_minus_train"](spark, data_dir)
    plan = explained(result_df)
    (shuffle_keys,) = re.findall(r"Exchange (.*)\n.*partial_sum", plan)
    assert shuffle_keys.count("#") == 1 + len(CENSUS_CORE.continuous)
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 2
    assert max_method_size(explained(result_df, "codegen")) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "name, table",
    [
        ("partial_dependence_approx", "census_test"),
        ("permutation_importance", "census_test"),
        ("tree_depth_error_curve", "census_test"),
        ("score_confusion_matrix", "score_log"),
        ("score_model_comparison", "score_log"),
    ],
)
def test_large_table_is_scanned_once_without_cross_join(
    spark, data_dir, explained, name, table
):
    plan = explained(JOBS[name](spark, data_dir), "formatted")
    assert plan.count(f"{table}.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_largest_sql_scored_tree_fits_jit_limit(spark, explained):
    depth = MAX_EXPRESSION_NODES.bit_length() - 1
    reference = ReferenceModel.random(1, n_trees=1, depth=depth, split_chance=1)
    assert len(reference.trees[0]) == MAX_EXPRESSION_NODES
    df = reference.frame_of(spark, reference.random_records(2, 10))
    scored_df = score(df, reference.tables(spark).load("random"))
    assert "Arrow" not in explained(scored_df)
    assert max_method_size(explained(scored_df, "codegen")) <= JIT_METHOD_SIZE_LIMIT
