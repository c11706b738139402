"""Tests for jobs that save a newly trained model and then use the saved copy."""

import json
from collections import Counter
from unittest.mock import Mock

import pytest

from tests.plain_trees import ReferenceModel
from tests.support import (
    assert_same_rows,
    sort_by_frequency,
    cleaned_census,
    gini,
    collect_dicts,
    collect_tuples,
    run_sql,
)
from treelab import ModelTables, OutputFolder, TreeSettings
from treelab.datasets import CENSUS_CORE
from treelab.plans.training import census, furniture, promotion, surrogates

SINGLE_LEAF_SETTINGS = TreeSettings(max_depth=0)


def test_new_forest_scores_partners_and_graduates_higher(spark, data_dir):
    rows = census.census_forest_dependence(spark, data_dir).collect()
    curves = {row.category: row for row in rows}
    for higher, lower in (
        ("Partnered", "Always-single"),
        ("First-degree", "Leaving-cert"),
    ):
        higher, lower = curves[higher], curves[lower]
        assert higher.mean_score1 >= lower.mean_score1 + 0.2
        assert higher.mean_score1_correct >= lower.mean_score1_correct + 0.2
        assert min(higher.n_correct, lower.n_correct) > 0.6 * lower.n_records


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_published_shape_tree_node_counts_cover_all_records(
    spark, request, out_dir, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    nodes = (
        furniture.shape_tree_publish(spark, data_dir, out_dir)
        .orderBy("node_no")
        .collect()
    )
    records = (
        run_sql(data_dir, "SELECT height, shape FROM furniture").drop_null().to_pylist()
    )
    shapes = sort_by_frequency(record["shape"] for record in records)
    reference = ReferenceModel.read(f"{out_dir}/model", "shape_tree")
    node_counts = Counter(
        (node["node_no"], r["shape"]) for r in records for node in reference.path(r)
    )
    for node, saved_node in zip(nodes, reference.trees[0], strict=True):
        totals = [
            n_train + n_test
            for n_train, n_test in zip(node.train_counts, node.test_counts)
        ]
        assert totals == [node_counts[node.node_no, shape] for shape in shapes]
        assert node.threshold == next(iter(saved_node["split_values"]), None)
        train_labels = list(Counter(dict(zip(shapes, node.train_counts))).elements())
        assert node.impurity == pytest.approx(gini(train_labels))
        assert train_labels.count(node.predicted_shape) == max(node.train_counts)
    out = OutputFolder(spark, out_dir)
    leaves = [node for node in nodes if node.left_no is None]
    n_correct = sum(
        leaf.test_counts[shapes.index(leaf.predicted_shape)] for leaf in leaves
    )
    assert out.read("accuracy").first().n_correct == n_correct
    assert json.loads(out.read("documents").first().value)["n_nodes"] == len(nodes)

    monkeypatch.setattr(
        furniture, "fit", Mock(side_effect=AssertionError("trained again"))
    )
    assert (
        sorted(furniture.shape_tree_publish(spark, data_dir, out_dir).collect())
        == nodes
    )


def test_published_surrogate_matches_recomputed_metrics(
    spark, awkward_dir, out_dir, monkeypatch
):
    (published,) = surrogates.surrogate_tree_publish(
        spark, awkward_dir, out_dir
    ).collect()
    forest = ReferenceModel.read(awkward_dir, "income_forest")
    records = [
        record | {"answer": forest.class_names.index(forest.predicted_label(record))}
        for record in filter(forest.can_score, cleaned_census(awkward_dir, "train"))
    ]

    def verify_and_count_matches(node, node_records):
        forest_predictions = [record["answer"] for record in node_records]
        assert node["impurity"] == pytest.approx(gini(forest_predictions))
        assert forest_predictions.count(node["prediction"]) == max(
            Counter(forest_predictions).values()
        )
        if node["nodeType"] == "leaf":
            return forest_predictions.count(node["prediction"])
        field, categories = list(forest.categories.items())[node["featureIndex"]]
        child_records = {"leftChild": [], "rightChild": []}
        for record in node_records:
            if categories:
                goes_left = categories.index(record[field]) in node["leftCategories"]
            else:
                goes_left = record[field] <= node["threshold"]
            child_records["leftChild" if goes_left else "rightChild"].append(record)
        return sum(
            verify_and_count_matches(node[child], child_records[child])
            for child in child_records
        )

    assert published[:2] == (
        len(records),
        verify_and_count_matches(json.loads(published.tree_json), records),
    )
    importances_df = OutputFolder(spark, out_dir).read("surrogate_importances")
    expected = ReferenceModel.read(f"{out_dir}/model", "income_surrogate").importances()
    assert_same_rows(
        collect_tuples(importances_df.select("field_name", "importance")),
        expected.items(),
    )
    monkeypatch.setattr(surrogates, "fit_surrogate", Mock(side_effect=AssertionError))
    assert surrogates.surrogate_tree_publish(spark, awkward_dir, out_dir).collect() == [
        published
    ]


def test_promotes_only_better_model_and_keeps_current_model_on_failure(
    spark, data_dir, out_dir, monkeypatch
):
    store_dir = f"{out_dir}/store"
    test_records = cleaned_census(data_dir, "test", CENSUS_CORE)

    def promote(**options):
        return collect_dicts(
            promotion.income_model_promotion(
                spark, data_dir, out_dir, store_dir, **options
            )
        )

    def assert_predictions_match(model, rows, column):
        labels = [
            model.predicted_label(r) if model.can_score(r) else None
            for r in test_records
        ]
        expected = zip((record["record_id"] for record in test_records), labels)
        assert_same_rows([(row["record_id"], row[column]) for row in rows], expected)

    census.save_income_model(spark, data_dir, store_dir, SINGLE_LEAF_SETTINGS)
    weak_model = ReferenceModel.read(store_dir, "income_tree")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(
            promotion, "put_in_service", Mock(side_effect=OSError("a made-up stop"))
        )
        promote()
    assert len(ModelTables.read(spark, store_dir).load("income_tree").nodes) == 1

    promoted_run = promote()
    strong_model = ReferenceModel.read(store_dir, "income_tree")
    rejected_run = promote(settings=SINGLE_LEAF_SETTINGS)
    assert ReferenceModel.read(store_dir, "income_tree") == strong_model != weak_model
    for rows, saved, candidate in (
        (promoted_run, weak_model, strong_model),
        (rejected_run, strong_model, weak_model),
    ):
        assert {row["is_promoted"] for row in rows} == {candidate is strong_model}
        assert_predictions_match(saved, rows, "saved_label")
        assert_predictions_match(candidate, rows, "new_label")
        assert_predictions_match(strong_model, rows, "served_label")
    decisions = OutputFolder(spark, out_dir).read("decisions").collect()
    assert all(
        d.is_promoted == (d.new_test_error < d.saved_test_error) for d in decisions
    )


def test_new_model_store_is_seeded_from_data_dir(spark, empty_dir, out_dir):
    assert promotion.income_model_promotion(spark, empty_dir, out_dir).count() == 0
    served_model = ReferenceModel.read(f"{out_dir}/models", "income_tree")
    assert served_model == ReferenceModel.read(empty_dir, "income_tree")
