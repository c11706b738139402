"""Brute-force checks of Shapley values, counterfactuals, isotonic fits and mutual information."""

import math
import random
from bisect import bisect_left
from collections import Counter
from itertools import combinations, permutations, product
from statistics import fmean

import numpy as np
import pytest

from tests.plain_trees import ReferenceModel
from tests.support import (
    assert_same_rows,
    cleaned_census,
    collect_dicts,
    collect_tuples,
    run_sql,
)
from treelab.datasets import CENSUS, CREDIT
from treelab.operators import attribution, recalibration
from treelab.operators.information import mutual_information
from treelab.plans.evaluation import score_log
from treelab.plans.explanation import effects
from treelab.plans.preparation import profiles
from treelab.sources.literal_rows import create_literal_dataframe


def reference_shapley(model, record):
    fields = list(model.categories)

    def compute_expected_score(nodes, node, coalition):
        if node["left_no"] < 0:
            return node["class_counts"][1] / sum(node["class_counts"])
        children = nodes[node["left_no"]], nodes[node["right_no"]]
        if fields[node["feature_no"]] in coalition:
            return compute_expected_score(
                nodes, children[not model.goes_left(record, node)], coalition
            )
        weights = [sum(child["class_counts"]) for child in children]
        return fmean(
            [compute_expected_score(nodes, child, coalition) for child in children],
            weights,
        )

    coalitions = [
        frozenset(subset)
        for n in range(len(fields) + 1)
        for subset in combinations(fields, n)
    ]
    scores = {
        coalition: fmean(
            compute_expected_score(tree, tree[0], coalition) for tree in model.trees
        )
        for coalition in coalitions
    }
    for field in fields:
        contributions = (
            (scores[coalition | {field}] - scores[coalition])
            / math.comb(len(fields) - 1, len(coalition))
            for coalition in coalitions
            if field not in coalition
        )
        yield field, sum(contributions) / len(fields), scores[coalitions[0]], scores[
            coalitions[-1]
        ]


def reference_counterfactual(model, record, fixed):
    """Find a minimal counterfactual by brute force.

    Try the integers on both sides of each threshold, over feature subsets of increasing size.
    """
    fields, candidates = list(model.categories), {}
    for node in sorted(model.trees[0], key=lambda node: node["feature_no"]):
        if node["left_no"] >= 0 and fields[node["feature_no"]] not in fixed:
            lower = math.floor(node["split_values"][0])
            candidates.setdefault(fields[node["feature_no"]], set()).update(
                (lower, lower + 1)
            )
    for n_changed in range(1, len(candidates) + 1):
        counterfactuals = []
        for names in combinations(candidates, n_changed):
            for values in product(*map(candidates.get, names)):
                perturbed = record | dict(zip(names, values))
                leaf = model.path(perturbed)[-1]
                l1_distance = sum(abs(perturbed[name] - record[name]) for name in names)
                if leaf["prediction"] == 0:
                    counterfactuals.append(
                        (
                            model.score1(perturbed),
                            leaf["node_no"],
                            l1_distance,
                            names,
                            values,
                        )
                    )
        if counterfactuals:
            score1, leaf_no, _, names, values = min(counterfactuals)
            return leaf_no, score1, names, values
    return None, None, None, None


def reference_isotonic(points):
    """Fit isotonic regression using the max-min formula over interval means."""
    scores = sorted({score for score, _ in points})

    def compute_positive_rate(low, high):
        return fmean(label for score, label in points if low <= score <= high)

    rates = {
        (low, high): compute_positive_rate(low, high)
        for low in scores
        for high in scores
        if low <= high
    }
    return scores, [
        max(min(rates[low, high] for high in scores[i:]) for low in scores[: i + 1])
        for i in range(len(scores))
    ]


def entropy(values):
    return -sum(
        n / len(values) * math.log2(n / len(values)) for n in Counter(values).values()
    )


@pytest.mark.parametrize("n_trees, depth, n_rows", [(3, 6, 200), (2, 5, 8), (1, 0, 8)])
def test_shapley_values_match_brute_force(spark, n_trees, depth, n_rows):
    reference = ReferenceModel.random(21, n_trees, depth, n_classes=3)
    records = reference.random_records(22, n_rows)
    df = reference.frame_of(spark, records + records[:5])
    model = reference.tables(spark).load("random")
    scorable = filter(reference.can_score, records)
    expected = [
        (r["id"], *values)
        for r in scorable
        for values in reference_shapley(reference, r)
    ]
    assert_same_rows(
        collect_tuples(attribution.compute_shapley_values(df, model, "id")), expected
    )


def test_saved_forest_shapley_values_and_base_score_sum_to_prediction(
    spark, awkward_dir
):
    reference = ReferenceModel.read(awkward_dir, "income_forest")
    requests = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM census_requests"
    ).to_pylist()
    shapley_df = effects.forest_shapley_values(spark, awkward_dir)
    totals = (
        shapley_df.groupBy("request_id", "score1", "base_score")
        .sum("shapley_value")
        .collect()
    )
    assert_same_rows(
        [
            (request_id, score1, base + shapley_sum)
            for request_id, score1, base, shapley_sum in totals
        ],
        [
            (r["request_id"], *[reference.score1(r)] * 2)
            for r in filter(reference.can_score, requests)
        ],
    )


@pytest.mark.parametrize(
    "fixed",
    [
        ("sex", "education", "marriage", "age"),
        CREDIT.without("pay_2", "limit_bal").fields,
    ],
)
def test_counterfactuals_are_minimal(spark, awkward_dir, fixed):
    reference = ReferenceModel.read(awkward_dir, "default_tree")
    accounts = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM credit_accounts"
    ).to_pylist()
    leaves = ((r, reference.path(r)[-1]) for r in filter(reference.can_score, accounts))
    expected = [
        (
            r["account_id"],
            leaf["node_no"],
            *reference_counterfactual(reference, r, fixed),
        )
        for r, leaf in leaves
        if leaf["prediction"] == 1
    ]
    assert expected
    counterfactuals_df = effects.credit_counterfactuals(spark, awkward_dir, fixed=fixed)
    assert_same_rows(collect_tuples(counterfactuals_df), expected)


def test_distributed_isotonic_fit_matches_least_squares_solution(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(recalibration, "SLICES_PER_MERGE", 2)
    rng, points = random.Random(23), {}
    for name, slope in {"good": 1, "backwards": -1, "": 0}.items():
        scores = [rng.randrange(5, 46) / 50 for _ in range(300)]
        points[name] = [
            (s, int(rng.random() < 0.5 + slope * (s - 0.5))) for s in scores
        ]
    rows = [(name, *point) for name in points for point in points[name]]
    schema = "model_name string, score1 double, indexed_label int"
    calibration_maps = recalibration.fit_isotonic(
        create_literal_dataframe(spark, rows, schema).repartition(4)
    )
    grid = [i / 200 for i in range(201)]
    grid_df = create_literal_dataframe(
        spark, product([*points, "no map"], grid, [0]), schema
    )
    expected = [("no map", score, None) for score in grid]
    for name in points:
        values = np.interp(grid, *reference_isotonic(points[name])).tolist()
        expected += zip([name] * len(grid), grid, values)
    assert_same_rows(
        collect_tuples(
            recalibration.apply_calibration(
                grid_df.drop("indexed_label"), calibration_maps
            )
        ),
        expected,
    )


def test_mean_calibrated_score_matches_mean_label(spark, data_dir, out_dir):
    scores = collect_dicts(score_log.score_recalibration(spark, data_dir, out_dir))
    sql = "SELECT DISTINCT * FROM score_log WHERE probability[2] BETWEEN 0 AND 1"
    entries = {
        (e["model_name"], e["record_id"]): e for e in run_sql(data_dir, sql).to_pylist()
    }
    residual_sums = Counter()
    for row in scores:
        label = entries.pop((row["model_name"], row["record_id"]))["indexed_label"]
        residual_sums[row["model_name"]] += (
            row["calibrated_score1"] - label if row["is_fitted"] else 0
        )
    assert not entries and list(residual_sums.values()) == pytest.approx(
        [0, 0, 0], abs=1e-6
    )


def test_field_redundancy_matches_reference(spark, awkward_dir):
    records = cleaned_census(awkward_dir, "train")
    columns = {}
    for name in CENSUS.columns:
        columns[name] = values = [record[name] for record in records]
        if name in CENSUS.continuous:
            ranked = sorted(value for value in values if value is not None)
            bins = {
                value: 42 * bisect_left(ranked, value) // len(ranked)
                for value in ranked
            }
            columns[name] = list(map(bins.get, values))
    expected = []
    for name, other in permutations(columns, 2):
        pairs = [
            pair for pair in zip(columns[name], columns[other]) if None not in pair
        ]
        field_entropy, other_entropy = map(entropy, zip(*pairs))
        mutual_info = field_entropy + other_entropy - entropy(pairs)
        expected.append(
            (name, other, len(pairs), mutual_info, mutual_info / field_entropy)
        )
    assert_same_rows(
        collect_tuples(profiles.census_field_redundancy(spark, awkward_dir)), expected
    )


def test_mutual_information_handles_constant_and_all_null_columns(spark):
    df = create_literal_dataframe(
        spark, [(1, 7, None), (2, 7, None)], "a int, b int, c int"
    )
    actual_df = mutual_information(df, ["a", "b", "c"]).filter(
        "'a' IN (field_name, other_field)"
    )
    constant_rows = [("a", "b", 2, 0.0, 0.0), ("b", "a", 2, 0.0, None)]
    null_metrics = (0, None, None)
    assert_same_rows(
        collect_tuples(actual_df),
        [*constant_rows, ("a", "c", *null_metrics), ("c", "a", *null_metrics)],
    )
