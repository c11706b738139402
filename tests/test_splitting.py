from collections import Counter
from itertools import product

import pytest

from tests.support import (
    assert_train_fraction,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from treelab import OutputFolder
from treelab.operators import splitting
from treelab.plans.preparation import splits
from treelab.sources.inputs import read_input
from treelab.sources.literal_rows import create_literal_dataframe


def assert_stratified_split(records, group_col, key_col):
    """Assert a train fraction of about 80% in each group and in its lower and upper half by key."""
    for value in {record[group_col] for record in records}:
        stratum = sorted(
            (r for r in records if r[group_col] == value), key=lambda r: r[key_col]
        )
        for subset in (
            stratum,
            stratum[: len(stratum) // 2],
            stratum[len(stratum) // 2 :],
        ):
            assert_train_fraction(subset)


def test_random_split_is_unbiased_and_preserves_rows(spark, data_dir, out_dir):
    split_df = splits.furniture_random_split(spark, data_dir, out_dir)
    furniture_df = read_input(spark, data_dir, "furniture").drop("hand_rest")
    assert_same_rows(
        collect_tuples(split_df.drop("side")), collect_tuples(furniture_df)
    )
    assert_train_fraction(collect_dicts(split_df))
    assert_stratified_split(collect_dicts(split_df), "shape", "rec_number")
    assert_same_rows(
        collect_tuples(OutputFolder(spark, out_dir).read("split")),
        collect_tuples(split_df),
    )


def test_stratified_split_applies_train_fraction_per_label(spark, data_dir):
    split_rows = collect_dicts(splits.credit_stratified_split(spark, data_dir))
    assert_stratified_split(
        [r for r in split_rows if r["label"] in (0, 1)], "label", "account_id"
    )


def test_stratified_split_deduplicates_and_assigns_unlisted_labels_to_test(
    spark, awkward_dir
):
    split_rows = splits.credit_stratified_split(
        spark, awkward_dir, fractions={0: 1.0, 1: 0.0}
    ).collect()
    assert {row.label for row in split_rows if row.side == "train"} == {0}
    assert {row.label for row in split_rows if row.side == "test"} == {1, 2, -1, None}
    assert (
        len(split_rows)
        == read_input(spark, awkward_dir, "credit_accounts").distinct().count()
    )


@pytest.mark.parametrize("lot_bits", [2, splitting.LOT_BITS])
def test_quotas_are_exact_for_any_class_size(spark, many_tasks, monkeypatch, lot_bits):
    monkeypatch.setattr(splitting, "LOT_BITS", lot_bits)
    sizes = {"one": 1, "two": 2, "five": 5, None: 9, "": 11, "most": 1003}
    labels_df = create_literal_dataframe(
        spark, enumerate(Counter(sizes).elements()), "id bigint, label string"
    )
    split_rows = splitting.quota_split(
        labels_df.repartition(4), "id", "label", 80, seed=3
    ).collect()
    assert Counter(row.label for row in split_rows) == sizes
    quotas = {label: max(1, 4 * size // 5) for label, size in sizes.items()}
    assert Counter(row.label for row in split_rows if row.side == "train") == quotas


def test_quota_split_is_unbiased(spark, data_dir):
    split_rows = collect_dicts(splits.furniture_quota_split(spark, data_dir))
    assert_stratified_split(split_rows, "shape", "rec_number")


@pytest.mark.parametrize(
    "split",
    [
        lambda df, seed: splitting.random_split(df, "id", 0.5, seed),
        lambda df, seed: splitting.stratified_split(
            df, "id", "label", {0: 0.5, 1: 0.2}, seed
        ),
        lambda df, seed: splitting.quota_split(df, "id", "label", 50, seed),
    ],
    ids=["random", "stratified", "quota"],
)
def test_split_depends_on_seed_but_not_partitioning(spark, split):
    df = spark.range(300, numPartitions=2).selectExpr("id", "id % 2 AS label")
    baseline = set(collect_tuples(split(df, 1)))
    assert set(collect_tuples(split(df.repartition(7), 1))) == baseline
    assert set(collect_tuples(split(df, 2))) != baseline


def test_row_difference_matches_except_all_and_subtract(spark):
    left_df = create_literal_dataframe(
        spark, [[x] for x in (1, 1, 1, 2, 3, 3, None, None)], "x int"
    )
    right_df = create_literal_dataframe(
        spark, [[x] for x in (1, 2, 2, 4, None)], "x int"
    )
    diff_rows = splitting.row_difference(
        left_df, right_df, absent="is_absent"
    ).collect()
    expected_counts = Counter(row.x for row in left_df.exceptAll(right_df).collect())
    assert {row.x: row.n_remaining for row in diff_rows} == expected_counts
    assert [(row.x,) for row in diff_rows if row.is_absent] == collect_tuples(
        left_df.subtract(right_df)
    )


def test_row_difference_distinguishes_and_preserves_edge_case_strings(
    spark, many_tasks
):
    # Synthetic values; the last two are deliberately invalid UTF-8.
    values = [
        None,
        b"",
        b" ",
        b"a",
        b"A",
        b",",
        b"a,",
        b",a",
        b"%",
        b"%25",
        b"%2C",
        b"%252C",
    ]
    values += [b"\0", "é".encode(), b"x" * 3000, b"\xc3", b"\xff"]
    pairs = list(product(values, repeat=2))
    left_counts = Counter(pairs + pairs[::2])
    right_counts = Counter(pairs[::3] + pairs[::5])
    left_df, right_df = (
        spark.createDataFrame(list(counts.elements()), "a binary, b binary").selectExpr(
            "string(a) AS `a.1`", "7 AS number", "string(b) AS b"
        )
        for counts in (left_counts, right_counts)
    )
    diff_df = splitting.row_difference(
        left_df, right_df.select("b", "number", "`a.1`"), "is new"
    )
    assert diff_df.dtypes == [
        *left_df.dtypes,
        ("n_remaining", "bigint"),
        ("is new", "boolean"),
    ]
    actual_df = diff_df.selectExpr(
        "binary(`a.1`)", "binary(b)", "n_remaining", "`is new`"
    )
    expected = [
        (*pair, count, pair not in right_counts)
        for pair, count in (left_counts - right_counts).items()
    ]
    assert_same_rows(collect_tuples(actual_df), expected)


def test_row_difference_handles_empty_tables_null_rows_and_signed_zeros(spark):
    schema = "a string, b string, x double"
    df = create_literal_dataframe(
        spark, [("a", "b", 0.0), ("a", "b", -0.0), (None, None, None)], schema
    )
    empty_df = create_literal_dataframe(spark, [], schema)
    expected = [("a", "b", 0.0, 2, True), (None, None, None, 1, True)]
    assert_same_rows(
        collect_tuples(splitting.row_difference(df, empty_df, "is_absent")), expected
    )
    assert collect_tuples(splitting.row_difference(empty_df, df, "is_absent")) == []
    assert collect_tuples(splitting.row_difference(df, df, "is_absent")) == []


def test_random_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="within 0 and 1"):
        splitting.random_split(spark.range(1), "id", 80, seed=1)
