"""Tests for depth tuning, feature elimination and per-group tree training."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from tests.support import (
    cleaned_census,
    gini,
    accuracy_over_baseline,
    collect_dicts,
    collect_tuples,
    run_sql,
)
from treelab import FeatureSpec, TreeSettings, score, train
from treelab.datasets import CENSUS, CENSUS_CORE
from treelab.operators import joins, selection
from treelab.operators.grouped_trees import train_per_group
from treelab.operators.selection import cross_validate_depths
from treelab.plans.training import tuning
from treelab.sources.literal_rows import create_literal_dataframe

SPEC = FeatureSpec(("size", "kind"), categorical=("kind",))
SCHEMA = "id bigint, shop string, size double, kind string, label string"


def make_noisy_rows(shops):
    """Generate rows with noisy labels that depend on both features, differently for each shop."""
    rng, rows = random.Random(1), []
    for row_id, shop in enumerate(shops, -50):
        size = float(rng.randint(-9, 9))
        kind = rng.choice("abcde")
        probability = (
            0.15 + 0.35 * (size > len(shop or "") - 3) + 0.35 * (kind in (shop or ""))
        )
        rows.append(
            (row_id, shop, size, kind, "yes" if rng.random() < probability else "no")
        )
    return rows


def group_records(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[record[key]].append(record)
    return groups


def majority_class_fraction(records):
    return max(Counter(record["label"] for record in records).values()) / len(records)


def total_impurity(leaves):
    return sum(
        len(leaf) * gini([record["label"] for record in leaf])
        for leaf in leaves
        if leaf
    )


def min_split_impurity(records):
    """Find the lowest split impurity by brute force over all thresholds and category subsets."""
    masks = [[r["size"] <= threshold for r in records] for threshold in range(-9, 10)]
    subsets = [kinds for n in (1, 2) for kinds in combinations("abcde", n)]
    masks += [[r["kind"] in kinds for r in records] for kinds in subsets]
    return min(
        total_impurity(
            [r for r, left in zip(records, mask) if left == side] for side in (0, 1)
        )
        for mask in masks
    )


def test_truncated_tree_matches_training_at_each_depth(spark):
    rows = [
        *make_noisy_rows(["cab"] * 300),
        (900, "cab", 1.0, "in one fold only", "yes"),
    ]
    df = create_literal_dataframe(spark, [*rows, (901, "cab", None, "a", "no")], SCHEMA)
    result = cross_validate_depths(df, "id", SPEC, TreeSettings(), [1, 3], 2).collect()
    assert len(result) == 4
    for row in result:
        in_fold = f"pmod(id, 2) = {row.fold}"
        model = train(
            df.filter(f"NOT {in_fold}"), SPEC, TreeSettings(max_depth=row.max_depth)
        )
        scored = score(df.dropna().filter(in_fold), model).collect()
        assert (row.n_train, row.n_test) == (len(rows) - len(scored), len(scored))
        assert row.n_correct == sum(
            record.label == record.predicted_label for record in scored
        )


def test_single_populated_fold_has_no_training_rows(spark):
    df = create_literal_dataframe(
        spark, [(3, "a", 1.0, "a", "yes"), (6, "a", 2.0, "b", "no")], SCHEMA
    )
    result = cross_validate_depths(df, "id", SPEC, TreeSettings(), [2, 1], 3)
    assert collect_tuples(result) == [
        (2, 0, 0, 2, 0, 0.0, False),
        (1, 0, 0, 2, 0, 0.0, True),
    ]


def test_census_cross_validation(spark, data_dir):
    result = collect_dicts(tuning.census_tree_cross_validation(spark, data_dir))
    records = cleaned_census(data_dir, "train", CENSUS_CORE)
    mean_accuracies = {
        depth: fmean(row["n_correct"] / row["n_test"] for row in rows)
        for depth, rows in sorted(group_records(result, "max_depth").items())
    }
    assert len(result) == 9 and list(mean_accuracies) == [5, 6, 10]
    for row in result:
        fold = [record for record in records if record["record_id"] % 3 == row["fold"]]
        assert (row["n_train"], row["n_test"]) == (len(records) - len(fold), len(fold))
        assert row["n_correct"] / row["n_test"] >= majority_class_fraction(fold) + 0.08
        assert row["mean_accuracy"] == pytest.approx(mean_accuracies[row["max_depth"]])
        assert row["is_best"] == (
            row["max_depth"] == max(mean_accuracies, key=mean_accuracies.get)
        )


def test_census_elimination_drops_least_important_field_each_round(spark, data_dir):
    rounds = group_records(
        collect_dicts(tuning.census_field_elimination(spark, data_dir)), "round_no"
    )
    train_rows, test_rows = (
        cleaned_census(data_dir, split, CENSUS) for split in ("train", "test")
    )
    seen = {
        name: {record[name] for record in train_rows} for name in CENSUS.categorical
    }
    test_rows = [
        record
        for record in test_rows
        if all(record[name] in seen[name] for name in seen)
    ]
    fields = set(CENSUS.fields)
    assert sorted(rounds) == [0, 1, 2, 3]
    for round_no, rows in sorted(rounds.items()):
        assert sorted(row["field_name"] for row in rows) == sorted(fields)
        assert sum(row["importance"] for row in rows) == pytest.approx(1)
        assert rows[0]["n_test"] == len(test_rows)
        assert rows[0]["accuracy"] >= majority_class_fraction(test_rows) + 0.08
        weakest = min(rows, key=lambda row: (row["importance"], row["field_name"]))
        assert [row for row in rows if row["is_dropped"]] == (
            [weakest] if round_no < 3 else []
        )
        fields.remove(weakest["field_name"])


def test_elimination_rounds_train_on_same_records(spark, monkeypatch):
    rows = make_noisy_rows(["cab"] * 300)
    spec = FeatureSpec(("size", "kind", "shop"), ("kind", "shop"))
    df = create_literal_dataframe(spark, rows, SCHEMA)
    train_sizes = []

    def fit_spy(*args, fit=selection.fit, **kwargs):
        fitted = fit(*args, **kwargs)
        train_sizes.append(sum(fitted.model("step").nodes["class_counts"][0].as_py()))
        return fitted

    expected = collect_tuples(
        selection.eliminate_fields(df, df, spec, TreeSettings(), 2)
    )
    assert (0, "shop", 0.0, True) in [row[:4] for row in expected]
    monkeypatch.setattr(selection, "fit", fit_spy)
    with_null_df = create_literal_dataframe(
        spark, [*rows, (900, None, 1.0, "a new kind", "yes")], SCHEMA
    )
    assert (
        collect_tuples(
            selection.eliminate_fields(with_null_df, df, spec, TreeSettings(), 2)
        )
        == expected
    )
    assert train_sizes == [300] * 3


def test_group_trees_support_high_cardinality_features(spark):
    df = spark.range(120_000).selectExpr(
        "id % 300 AS shop",
        "0D AS size",
        "string(id % 60000) AS kind",
        "string(hash(kind) > 0) AS label",
    )
    scored_df = train_per_group(df, "shop", SPEC, max_depth=1).score(df, ["label"])
    assert scored_df.filter("predicted_label = label").count() == 120_000


def test_group_trees_find_best_splits_per_group(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    group_sizes = {
        "cab": 900,
        "bead": 120,
        "deed": 60,
        "a": 20,
        "too small": 19,
        None: 50,
    }
    single_class_rows = [(5000 + i, "pure", float(i % 9), "a", "no") for i in range(25)]
    rows = make_noisy_rows(Counter(group_sizes).elements()) + single_class_rows
    df = create_literal_dataframe(spark, rows, SCHEMA).repartition(6)
    trees = train_per_group(df, "shop", SPEC, max_depth=2, min_records=20)
    shops = group_records(collect_dicts(trees.score(df, SPEC.columns)), "shop")

    assert set(shops) == {"cab", "bead", "deed", "a", "pure"}
    for shop_rows in shops.values():
        leaves = group_records(shop_rows, "leaf_no")
        root_children = [leaves[4] + leaves[5], leaves[6] + leaves[7]]
        assert total_impurity(root_children) == pytest.approx(
            min_split_impurity(shop_rows)
        )
        min_impurity = sum(min_split_impurity(child) for child in root_children)
        assert total_impurity(leaves.values()) == pytest.approx(min_impurity)
        for record in shop_rows:
            label_counts = Counter(
                other["label"] for other in leaves[record["leaf_no"]]
            )
            assert (record["n_train"], record["n_leaf"]) == (
                len(shop_rows),
                label_counts.total(),
            )
            assert label_counts[record["predicted_label"]] == max(label_counts.values())

    unseen_rows = [
        (0, shop, size, "new", None) for shop in shops for size in (-1e300, 1e300)
    ]
    predictions = trees.score(
        create_literal_dataframe(spark, unseen_rows, SCHEMA), []
    ).collect()
    assert len(predictions) == len(unseen_rows) and all(
        row.n_leaf > 0 for row in predictions
    )


def test_area_trees_outperform_baseline(spark, data_dir):
    result = collect_dicts(tuning.area_income_trees(spark, data_dir))

    def load_areas(split):
        area_table = run_sql(
            data_dir, f"SELECT record_id, area_id FROM census_{split}"
        ).drop_null()
        valid_ids = {
            record["record_id"]
            for record in cleaned_census(data_dir, split, CENSUS_CORE)
        }
        return {
            key: area
            for key, area in zip(*area_table.to_pydict().values())
            if key in valid_ids
        }

    sizes = Counter(load_areas("train").values())
    expected = [
        (key, sizes[area])
        for key, area in load_areas("test").items()
        if sizes[area] >= 100
    ]
    assert sorted((row["record_id"], row["n_train"]) for row in result) == sorted(
        expected
    )
    assert accuracy_over_baseline(result) >= 0.03
    for area_id, rows in group_records(result, "area_id").items():
        leaves = {
            (row["leaf_no"], row["n_leaf"], row["predicted_label"]) for row in rows
        }
        assert len(leaves) == len({leaf[0] for leaf in leaves}) <= 8
        assert sum(leaf[1] for leaf in leaves) <= sizes[area_id]
