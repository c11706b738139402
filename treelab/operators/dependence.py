"""Partial dependence and related what-if analyses of how field values affect predictions.

A record is included if it is scorable after the varied fields are replaced, so its original values
for those fields may be missing. Only `score_what_if` produces a row per record and value. The other
operators are also exact over all records, but scan them once and sum per-task partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import (
    constant_array,
    index_of,
    aliased_columns,
    quoted,
    value_at,
)
from treelab.functions.leaf_sets import LeafBitsets
from treelab.functions.what_if import LeafAggregator, RowAggregator
from treelab.model import TreeModel
from treelab.operators.counting import sum_partial_aggregates
from treelab.operators.scoring import encode_evaluable, encode_labelled, score
from treelab.operators.structure import leaf_contributions


def find_observed_categories(
    df: DataFrame, vocabulary: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Return, for each field, the categories in `vocabulary` that occur in `df`."""
    observed_exprs = [
        f"collect_set({index_of(name, categories)})"
        for name, categories in vocabulary.items()
    ]
    return {
        name: [categories[index] for index in sorted(indexes)]
        for (name, categories), indexes in zip(
            vocabulary.items(), df.selectExpr(*observed_exprs).first()
        )
    }


def score_what_if(
    df: DataFrame,
    model: TreeModel,
    field: str,
    values: Sequence[str | float],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score every row with `field` set to each of `values`; `is_actual` flags the original value."""
    grid = constant_array(values, "string" if field in model.categories else "double")
    exploded = (
        df.withColumnRenamed(field, "_actual")
        .selectExpr("*", f"explode({grid}) AS {quoted(field)}")
        .selectExpr("*", f"{quoted(field)} <=> _actual AS is_actual")
    )
    scored = score(exploded, model, [*keep_cols, field, "is_actual"], ["probability"])
    return scored.filter("status = 'scored'").drop("status")


def category_dependence(
    df: DataFrame, model: TreeModel, fields: Sequence[str], label: str | None = None
) -> DataFrame:
    """Return `n_records` and `mean_score1` for each category of `fields` known to the model.

    If `label` is given, also return `n_correct`, the number of records predicted correctly after
    the substitution, and `mean_score1_correct`, the mean score of those records.
    """
    encoded = encode_labelled(df, model, label)
    cells = _aggregate_scenarios(
        encoded, model, [[name] for name in fields], predictions=bool(label)
    )
    categories = value_at(
        "scenario_no", (model.categories[name] for name in fields), "array<string>"
    )
    return cells.selectExpr(
        f"{value_at('scenario_no', fields)} AS field_name",
        f"{categories}[cell_no] AS category",
        "n_records",
        "mean_score1",
        *(["n_correct", "mean_score1_correct"] if label else []),
    )


def numeric_dependence(df: DataFrame, model: TreeModel, grid: DataFrame) -> DataFrame:
    """Add `n_records` and `mean_score1` to a `grid` of `field_name` and `grid_value` pairs.

    The grid can be any size, but its fields must be continuous features of the model.
    """
    fields = model.continuous
    cells = _aggregate_scenarios(
        encode_labelled(df, model, None), model, [[name] for name in fields]
    )
    thresholds = value_at("scenario_no", map(model.thresholds, fields), "array<double>")
    binned_grid = grid.selectExpr(
        "*", f"{index_of('field_name', fields)} AS scenario_no"
    ).selectExpr(
        "*",
        f"size(filter({thresholds}, threshold -> threshold < grid_value)) AS cell_no",
    )
    # Safe to broadcast: one row per threshold interval, and the model size was checked on load.
    joined = binned_grid.join(F.broadcast(cells), ["scenario_no", "cell_no"], "left")
    return joined.select(*grid.columns, "n_records", "mean_score1")


def joint_dependence(
    df: DataFrame, model: TreeModel, first_field: str, second_field: str
) -> DataFrame:
    """Return `n_records`, `mean_score1` and `n_predicted1` for each category pair of two fields."""
    encoded = encode_labelled(df, model, None)
    grid_width = len(model.categories[second_field])
    return _aggregate_scenarios(
        encoded, model, [[first_field, second_field]], predictions=True
    ).selectExpr(
        f"{value_at(f'int(cell_no DIV {grid_width})', model.categories[first_field])} AS {quoted(first_field)}",
        f"{value_at(f'cell_no % {grid_width}', model.categories[second_field])} AS {quoted(second_field)}",
        "n_records",
        "mean_score1",
        "n_predicted1",
    )


def shuffled_accuracy(
    df: DataFrame, model: TreeModel, label: str = "label"
) -> DataFrame:
    """Compute permutation importance: the accuracy drop when a feature is permuted across records.

    No data is actually permuted. The exact expected drop is derived from the accuracy with the
    feature set to each value, weighted by that value's record count. The weighted sums are
    integers, so a feature that the model never splits on has a drop of exactly zero.
    """
    scenarios = [[], *([name] for name in model.fields)]
    encoded = encode_evaluable(df, model, label)
    cells = _aggregate_scenarios(encoded, model, scenarios, predictions=True)
    weighted_sums = cells.groupBy("scenario_no", "n_records").agg(
        *aliased_columns(hits="sum(cast(n_actual AS decimal(18)) * n_correct)")
    )
    with_baseline = weighted_sums.groupBy("n_records").agg(
        *aliased_columns(
            hits_unchanged="max(hits) FILTER (WHERE scenario_no = 0)",
            shuffles="collect_list(struct(scenario_no, hits)) FILTER (WHERE scenario_no > 0)",
        )
    )
    return with_baseline.selectExpr("*", "inline(shuffles)").selectExpr(
        f"{value_at('scenario_no - 1', model.fields)} AS field_name",
        "n_records",
        "try_divide(hits_unchanged DIV nullif(n_records, 0), n_records) AS accuracy",
        "try_divide(double(hits_unchanged - hits), pow(n_records, 2)) AS accuracy_drop",
    )


def compute_contributions(df: DataFrame, model: TreeModel, key: str) -> DataFrame:
    """Return the contribution to `score1` of each field on each scorable row's decision path.

    Contributions are computed once per leaf. Rows are deduplicated by key and leaf.
    """
    if model.n_trees > 1:
        raise ValueError(
            f"{model.name!r} is a forest; contributions follow one path of one tree"
        )
    scored = score(df, model, [key], ["leaf_no"]).filter("status = 'scored'")
    leaves = scored.select(quoted(key), "leaf_no").distinct()
    # Safe to broadcast: at most one row per leaf and field, and the model size was checked on load.
    contributions = F.broadcast(leaf_contributions(model.tables))
    return leaves.join(contributions, "leaf_no").selectExpr(
        quoted(key),
        "field_name",
        "n_tests",
        "contribution",
        "base_rate",
        "rate AS score1",
    )


def _aggregate_scenarios(
    encoded: DataFrame,
    model: TreeModel,
    scenarios: Sequence[Sequence[str]],
    predictions: bool = False,
) -> DataFrame:
    """Return one row per scenario (a set of fields varied together) and cell of its value grid.

    The prediction count columns are valid only if `predictions` is set.
    """
    router = model.router
    scenario_features = [
        [model.fields.index(name) for name in names] for names in scenarios
    ]
    aggregator_cls = (
        RowAggregator if predictions and model.n_trees > 1 else LeafAggregator
    )
    if aggregator_cls is RowAggregator:
        # Aggregating a row costs far more than shuffling it, so rebalancing partitions pays off.
        n_partitions = int(
            encoded.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        encoded = encoded.repartition(n_partitions)
    bitsets = (
        LeafBitsets(router)
        if aggregator_cls is RowAggregator and LeafBitsets.suit(router)
        else None
    )

    def aggregate_batches(batches: Iterable[pa.RecordBatch]) -> pa.Table:
        aggregators = [
            aggregator_cls(router, feature_indices)
            for feature_indices in scenario_features
        ]
        for codes in router.chunks(batch.columns for batch in batches):
            if bitsets:
                for aggregator in aggregators:
                    aggregator.add_unrouted(bitsets, codes, labels=codes[-1])
            else:
                traversal = router.descend(codes)
                for aggregator in aggregators:
                    aggregator.add(traversal, labels=codes[-1])
        return pa.concat_tables(
            pa.table(
                {
                    "scenario_no": np.full(aggregator.n_cells, scenario_no, np.int32),
                    **aggregator.columns(),
                }
            )
            for scenario_no, aggregator in enumerate(aggregators)
        )

    return sum_partial_aggregates(
        encoded, aggregate_batches, ["scenario_no", "cell_no"]
    ).selectExpr(
        "scenario_no",
        "cell_no",
        "n_records",
        "n_actual",
        "bigint(n_predicted1) AS n_predicted1",
        "bigint(n_correct) AS n_correct",
        "try_divide(least(score_sum, n_records), n_records) AS mean_score1",
        "try_divide(score_sum_correct, n_correct) AS mean_score1_correct",
    )
