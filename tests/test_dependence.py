"""Compare the single-pass what-if operators with brute-force scoring of each record and value."""

import tracemalloc
from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from tests.plain_trees import ReferenceModel
from tests.support import assert_same_rows, cleaned_census, collect_tuples
from treelab.functions import leaf_sets, what_if
from treelab.operators import dependence
from treelab.plans.explanation import effects
from treelab.sources.literal_rows import create_literal_dataframe


@pytest.fixture(
    scope="module",
    params=[(1, 0, 2), (1, 7, 2), (4, 4, 3)],
    ids=["lone leaf", "tree", "forest"],
)
def case(spark, request):
    reference = ReferenceModel.random(5, *request.param)
    records = reference.random_records(6, 120)
    return (
        reference,
        records,
        reference.tables(spark).load("random"),
        reference.frame_of(spark, records),
    )


def override_features(reference, records, overrides):
    """Apply the feature overrides and return the records that can be scored."""
    return list(filter(reference.can_score, (record | overrides for record in records)))


def count_and_mean_score(reference, records):
    return len(records), fmean(map(reference.score1, records)) if records else None


def filter_correct_predictions(reference, records):
    return [
        record
        for record in records
        if reference.predicted_label(record) == record["label"]
    ]


def expected_accuracy_drops(reference, records):
    records = [r for r in records if reference.can_score(r) and r["label"] is not None]
    accuracy = len(filter_correct_predictions(reference, records)) / len(records)
    for field in reference.categories:
        n_correct = sum(
            n
            * len(
                filter_correct_predictions(
                    reference, override_features(reference, records, {field: value})
                )
            )
            for value, n in Counter(record[field] for record in records).items()
        )
        yield field, len(records), accuracy, accuracy - n_correct / len(records) ** 2


@pytest.mark.parametrize("block_elements", [what_if.BLOCK_ELEMENTS, 1000])
def test_categorical_partial_dependence(case, monkeypatch, block_elements):
    monkeypatch.setattr(what_if, "BLOCK_ELEMENTS", block_elements)
    reference, records, model, df = case
    expected = []
    for field in ("colour", "town"):
        for category in reference.categories[field]:
            modified = override_features(reference, records, {field: category})
            correct_stats = count_and_mean_score(
                reference, filter_correct_predictions(reference, modified)
            )
            expected.append(
                (
                    field,
                    category,
                    *count_and_mean_score(reference, modified),
                    *correct_stats,
                )
            )
    curves_df = dependence.category_dependence(df, model, ["colour", "town"], "label")
    assert_same_rows(collect_tuples(curves_df), expected)
    unlabelled_df = dependence.category_dependence(
        df.drop("label"), model, ["colour", "town"]
    )
    assert_same_rows(collect_tuples(unlabelled_df), [row[:4] for row in expected])


def test_numeric_partial_dependence(spark, case):
    reference, records, model, df = case
    grid = list(
        product(["width", "net-weight"], [-1e9, *(i / 4 for i in range(-14, 15)), 1e9])
    )
    expected = [
        (
            field,
            value,
            *count_and_mean_score(
                reference, override_features(reference, records, {field: value})
            ),
        )
        for field, value in grid
    ]
    grid = create_literal_dataframe(spark, grid, "field_name string, grid_value double")
    assert_same_rows(
        collect_tuples(dependence.numeric_dependence(df, model, grid)), expected
    )


def test_joint_partial_dependence(case):
    reference, records, model, df = case
    expected = []
    for town, colour in product(
        reference.categories["town"], reference.categories["colour"]
    ):
        modified = override_features(
            reference, records, {"town": town, "colour": colour}
        )
        n_predicted1 = sum(
            reference.predicted_label(record) == "class1" for record in modified
        )
        expected.append(
            (town, colour, *count_and_mean_score(reference, modified), n_predicted1)
        )
    assert_same_rows(
        collect_tuples(dependence.joint_dependence(df, model, "town", "colour")),
        expected,
    )


def test_what_if_scores_for_continuous_feature(case):
    reference, records, model, df = case
    expected = [
        (
            record["id"],
            width,
            width == records[record["id"]]["width"],
            reference.score1(record),
        )
        for width in (-1.0, 2.5)
        for record in override_features(reference, records, {"width": width})
    ]
    what_if_df = dependence.score_what_if(df, model, "width", [-1.0, 2.5], ["id"])
    scores_df = what_if_df.selectExpr("id", "width", "is_actual", "probability[1]")
    assert_same_rows(collect_tuples(scores_df), expected)


def test_expected_accuracy_drop_from_permutation(case):
    reference, records, model, df = case
    drops_df = dependence.shuffled_accuracy(df, model)
    assert_same_rows(
        collect_tuples(drops_df), expected_accuracy_drops(reference, records)
    )


def test_census_permutation_importance(spark, awkward_dir):
    reference = ReferenceModel.read(awkward_dir, "income_tree")
    drops = effects.permutation_importance(spark, awkward_dir).collect()
    assert_same_rows(
        drops, expected_accuracy_drops(reference, cleaned_census(awkward_dir, "test"))
    )
    split_features = {node["feature_no"] for node in reference.trees[0]}
    unused_fields = [
        field for i, field in enumerate(reference.categories) if i not in split_features
    ]
    assert {row.accuracy_drop for row in drops if row.field_name in unused_fields} == {
        0.0
    }


def test_permutation_importance_is_null_for_empty_input(spark, empty_dir):
    drops = collect_tuples(effects.permutation_importance(spark, empty_dir))
    assert [row[1:] for row in drops] == [(0, None, None)] * 11


def test_census_partial_dependence_covers_all_categories(spark, awkward_dir):
    reference = ReferenceModel.read(awkward_dir, "income_forest")
    records = cleaned_census(awkward_dir, "test")
    expected = [
        (
            field,
            category,
            *count_and_mean_score(
                reference, override_features(reference, records, {field: category})
            ),
        )
        for field, categories in reference.categories.items()
        for category in categories
    ]
    assert_same_rows(
        collect_tuples(effects.partial_dependence_approx(spark, awkward_dir)), expected
    )


def test_census_partial_dependence_covers_all_numeric_training_values(
    spark, awkward_dir
):
    reference = ReferenceModel.read(awkward_dir, "income_deep_tree")
    train_records, test_records = (
        cleaned_census(awkward_dir, origin) for origin in ("train", "test")
    )
    expected = [
        (
            field,
            value,
            *count_and_mean_score(
                reference, override_features(reference, test_records, {field: value})
            ),
        )
        for field, categories in reference.categories.items()
        if not categories
        for value in {record[field] for record in train_records} - {None}
    ]
    assert_same_rows(
        collect_tuples(effects.partial_dependence_numeric(spark, awkward_dir)), expected
    )


def test_prediction_contributions_require_single_tree(spark, awkward_dir):
    with pytest.raises(ValueError, match="is a forest"):
        effects.prediction_contributions(spark, awkward_dir, model_name="income_forest")


@pytest.mark.parametrize("tally_type", [what_if.LeafAggregator, what_if.RowAggregator])
def test_aggregator_does_not_allocate_dense_cell_by_node_matrix(
    spark, monkeypatch, tally_type
):
    monkeypatch.setattr(what_if, "BLOCK_ELEMENTS", 2**16)
    router = (
        ReferenceModel.random(7, n_trees=20, depth=8)
        .tables(spark)
        .load("random")
        .router
    )
    traversal = router.descend(np.zeros((4, 3), dtype=np.intp))
    tracemalloc.start()
    aggregator = tally_type(router, changed=[0, 1, 2])
    aggregator.add(traversal, labels=np.zeros(3, dtype=np.intp))
    aggregator.columns()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < aggregator.n_cells * router.n_nodes / 4


@pytest.mark.parametrize("free", [[], [1], [0, 2], [0, 1, 2, 3]])
def test_bitsets_find_same_leaves_as_tree_traversal(spark, monkeypatch, free):
    monkeypatch.setattr(leaf_sets, "MAX_BYTES", 2**14)
    monkeypatch.setattr(leaf_sets, "_PIECE_BYTES", 2**10)
    router = (
        ReferenceModel.random(7, n_trees=6, depth=7).tables(spark).load("random").router
    )
    codes = np.random.default_rng(1).integers(router.n_codes, size=(90, 4)).T
    expected = router.reachable(router.descend(codes), free)
    bitsets = leaf_sets.LeafBitsets(router)
    assert list(zip(*bitsets.reachable(codes, free))) == sorted(zip(*expected))
    assert list(zip(*bitsets.reachable(codes[:, :0], free))) == []


def test_forest_falls_back_to_traversal_only_when_bitsets_are_too_large(
    spark, monkeypatch
):
    reference = ReferenceModel.random(5, 4, 4, 3)
    model = reference.tables(spark).load("random")
    df = reference.frame_of(spark, reference.random_records(6, 120))
    with monkeypatch.context() as patch:
        patch.setitem(vars(model.router), "descend", None)
        bitset_rows = collect_tuples(
            dependence.category_dependence(df, model, ["town"], "label")
        )
    monkeypatch.setattr(leaf_sets, "MAX_BYTES", 0)
    assert not leaf_sets.LeafBitsets.suit(model.router)
    traversal_df = dependence.category_dependence(df, model, ["town"], "label")
    assert_same_rows(bitset_rows, collect_tuples(traversal_df))
