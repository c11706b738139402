"""Test tree export and pruning against recursive reference implementations."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.plain_trees import ReferenceModel
from tests.support import assert_same_rows, cleaned_census, collect_tuples
from treelab import OutputFolder, score
from treelab.operators import structure, traffic
from treelab.plans.explanation import diagnostics, exports


def to_nested_tree(nodes, node_no=0):
    node = nodes[node_no]
    document = {
        "nodeType": "leaf",
        "impurity": node["impurity"],
        "prediction": node["prediction"],
    }
    if node["left_no"] < 0:
        return document
    document |= {
        "nodeType": "internal",
        "featureIndex": node["feature_no"],
        "gain": node["gain"],
    }
    document["leftChild"] = to_nested_tree(nodes, node["left_no"])
    document["rightChild"] = to_nested_tree(nodes, node["right_no"])
    split_values = node["split_values"]
    if node["n_categories"] < 0:
        return document | {"splitType": "continuous", "threshold": split_values[0]}
    right_categories = [
        index for index in range(node["n_categories"]) if index not in split_values
    ]
    document["splitType"] = "categorical"
    return document | {
        "leftCategories": split_values,
        "rightCategories": right_categories,
    }


def get_tree_depth(document):
    children = [
        document[side] for side in ("leftChild", "rightChild") if side in document
    ]
    return max((1 + get_tree_depth(child) for child in children), default=0)


def reference_pruned_nodes(reference, records):
    """Return the pruned tree in preorder as (node_no, is_leaf, prediction, n_records, n_errors)."""
    record_counts, error_counts = Counter(), Counter()
    for record in records:
        if reference.can_score(record) and record["label"] is not None:
            for node in reference.path(record):
                record_counts[node["node_no"]] += 1
                error_counts[node["node_no"]] += (
                    reference.class_names[node["prediction"]] != record["label"]
                )

    def prune_subtree(node_no):
        node = reference.trees[0][node_no]
        if node["left_no"] >= 0:
            left = prune_subtree(node["left_no"])
            right = prune_subtree(node["right_no"])
            if (subtree_errors := left[0][-1] + right[0][-1]) < error_counts[node_no]:
                return [
                    (
                        node_no,
                        False,
                        node["prediction"],
                        record_counts[node_no],
                        subtree_errors,
                    ),
                    *left,
                    *right,
                ]
        return [
            (
                node_no,
                True,
                node["prediction"],
                record_counts[node_no],
                error_counts[node_no],
            )
        ]

    return prune_subtree(0)


def test_json_export_matches_saved_trees(spark, data_dir, out_dir):
    documents = exports.tree_json_export(spark, data_dir, out_dir).collect()
    models = {
        name: ReferenceModel.read(data_dir, name)
        for name in {d.model_name for d in documents}
    }
    assert len(documents) == sum(len(model.trees) for model in models.values())
    for name, tree_no, n_nodes, depth, tree_json in documents:
        nodes = models[name].trees[tree_no]
        assert json.loads(tree_json) == to_nested_tree(nodes)
        assert (n_nodes, depth) == (len(nodes), get_tree_depth(to_nested_tree(nodes)))

    (folder,) = OutputFolder(spark, out_dir).table("documents").folders()
    lines = [
        line
        for path in Path(folder).glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == len(documents)
    for line in map(json.loads, lines):
        assert line["tree_json"] == to_nested_tree(
            models[line["model_name"]].trees[line["tree_no"]]
        )


@pytest.mark.parametrize("depth", [1, 2, 16, 17, 70])
def test_paths_are_complete_in_maximally_unbalanced_tree(spark, depth):
    nodes_df = spark.range(2 * depth + 1).selectExpr(
        "'chain' AS model_name",
        "0 AS tree_no",
        "int(id) AS node_no",
        f"int(if(id % 2 = 0 AND id < {2 * depth}, id + 1, -1)) AS left_no",
        "if(left_no < 0, -1, left_no + 1) AS right_no",
    )
    deepest_node = (
        structure.with_paths(nodes_df).filter(f"node_no = {2 * depth}").first()
    )
    assert deepest_node.path == [2 * node_no + 1 for node_no in range(0, 2 * depth, 2)]


def test_each_record_satisfies_only_its_own_leaf_conditions(spark):
    reference = ReferenceModel.random(7, n_trees=1, depth=6)
    conditions = structure.leaf_conditions(reference.tables(spark)).collect()

    def is_satisfied(condition, value):
        if condition.categories is not None:
            return value in condition.categories
        above_lower_bound = (
            condition.greater_than is None or value > condition.greater_than
        )
        return above_lower_bound and (
            condition.at_most is None or value <= condition.at_most
        )

    for record in filter(reference.can_score, reference.random_records(8, 200)):
        unmatched = {
            c.leaf_no for c in conditions if not is_satisfied(c, record[c.field_name])
        }
        assert {c.leaf_no for c in conditions} - unmatched == {
            reference.path(record)[-1]["node_no"]
        }


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_pruning_saved_tree_matches_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    reference = ReferenceModel.read(folder, "income_deep_tree")
    expected = reference_pruned_nodes(reference, cleaned_census(folder, "test"))
    assert_same_rows(collect_tuples(diagnostics.tree_pruning(spark, folder)), expected)


def test_pruned_tree_error_count_matches_reference(spark):
    reference = ReferenceModel.random(9, n_trees=1, depth=7, n_classes=3)
    records = reference.random_records(10, 500)
    tables = reference.tables(spark)
    df = reference.frame_of(spark, records)
    nodes_df = traffic.prune(traffic.node_traffic(df, tables.load("random")))
    pruned_model = replace(tables, nodes=nodes_df).load("random")
    expected = reference_pruned_nodes(reference, records)
    assert 1 < len(pruned_model.nodes) == len(expected) < len(reference.trees[0])
    assert (
        score(df, pruned_model).filter("predicted_label != label").count()
        == expected[0][-1]
    )
