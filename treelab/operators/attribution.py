"""Per-prediction explanations: feature attributions and counterfactuals."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import constant_array, quoted, select_once, value_at
from treelab.functions.shapley import LeafGame, shapley_values
from treelab.model import TreeModel
from treelab.operators.scoring import encode, feature_columns, score

_LONG_RANGE = range(-(2**63), 2**63)

_LEAF_BOUNDS_SCHEMA = (
    "struct<leaf_no int, score double, "
    "sides array<struct<feature_no int, field string, low bigint, high bigint, is_fixed boolean>>>"
)


def compute_shapley_values(
    df: DataFrame, model: TreeModel, key: str, class_index: int = 1
) -> DataFrame:
    """Return the exact `shapley_value` for each scorable row and feature.

    A feature outside the coalition follows both branches, weighted by their training proportions.
    A row's values sum to its `score` minus `base_score`, the expected class score with no features
    known. Duplicate rows are counted once.
    """
    router = model.router
    features = feature_columns(model)
    games = [
        LeafGame.of(path, class_index, model.n_trees) for path in model.leaf_paths()
    ]
    base_score = math.fsum(game.worth * game.shares.prod() for game in games)

    @F.arrow_udf("values array<double>, score double")
    def explain(*columns: pa.Array) -> pa.Array:
        codes = router.codes(columns)
        values = pa.array(
            list(shapley_values(router, games, codes).T), pa.list_(pa.float64())
        )
        scores = (
            router.class_shares[class_index].take(router.leaves(codes)).mean(axis=0)
        )
        return pa.StructArray.from_arrays([values, scores], ["values", "score"])

    # Rows are small but expensive to process, so Spark must not coalesce these partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scorable = encode(df, model, [key]).filter("status = 'scored'")
    deduplicated = scorable.repartition(n_partitions, quoted(key)).distinct()
    attributions = deduplicated.withColumn("_all", explain(*features)).selectExpr(
        quoted(key),
        "_all.score",
        "posexplode(_all.values) AS (feature_no, shapley_value)",
    )
    field_name = F.expr(value_at("feature_no", model.fields)).alias("field_name")
    base_score_col = F.lit(base_score).alias("base_score")
    return attributions.select(
        quoted(key), field_name, "shapley_value", base_score_col, "score"
    )


def find_counterfactuals(
    df: DataFrame,
    model: TreeModel,
    keep_cols: Sequence[str],
    fixed_fields: Sequence[str] = (),
    source_class: int = 1,
    target_class: int = 0,
) -> DataFrame:
    """Find the smallest change to `target_class` for each row a tree predicts as `source_class`.

    All features must be integers, and `fixed_fields` never change. Candidates are ranked by fewest
    changed features, then lowest `target_score` (the target leaf's score for `source_class`), then
    lowest leaf number. `new_values` holds the nearest values within the target leaf's bounds. The
    result columns are null if no counterfactual exists.
    """
    if model.n_trees > 1 or model.categories:
        raise ValueError(f"{model.name!r} is not a single tree on numbers")
    leaf_bounds = constant_array(
        _iter_leaf_bounds(model, fixed_fields, source_class, target_class),
        _LEAF_BOUNDS_SCHEMA,
    )
    actual_value = "_own[side.feature_no]"
    clamped_value = f"greatest(side.low, least(side.high, {actual_value}))"
    violated_bounds = (
        f"filter(box.sides, side -> {actual_value} NOT BETWEEN side.low AND side.high)"
    )
    candidates = f"transform({leaf_bounds}, box -> struct(box.score, box.leaf_no, {violated_bounds} AS sides))"
    feasible = f"filter({candidates}, change -> NOT array_contains(change.sides.is_fixed, true))"
    best = f"array_min(transform({feasible}, change -> struct(size(change.sides), change AS it))).it"

    feature_array = f"array({', '.join(f'bigint({quoted(name)})' for name in model.fields)}) AS _own"
    scored = score(
        df.selectExpr("*", feature_array), model, [*keep_cols, "_own"], ["leaf_no"]
    )
    source_class_df = scored.filter(f"prediction = {int(source_class)}")
    return select_once(
        source_class_df, [*keep_cols, "leaf_no", "_own"], {"_best": best}
    ).selectExpr(
        *map(quoted, keep_cols),
        "leaf_no",
        "_best.leaf_no AS target_leaf_no",
        "_best.score AS target_score",
        "_best.sides.field AS changed_fields",
        f"transform(_best.sides, side -> {clamped_value}) AS new_values",
    )


def _iter_leaf_bounds(
    model: TreeModel, fixed_fields: Sequence[str], source_class: int, target_class: int
) -> Iterator[dict]:
    """Yield each `target_class` leaf reachable with integer inputs, with its per-feature bounds."""
    for path in model.leaf_paths():
        bounds, leaf = {}, path[-1]
        for split, child in pairwise(path):
            low, high = bounds.get(
                split["feature_no"], (_LONG_RANGE[0], _LONG_RANGE[-1])
            )
            left_max = math.floor(split["split_values"][0])
            if child["node_no"] == split["left_no"]:
                bounds[split["feature_no"]] = low, min(high, left_max)
            else:
                bounds[split["feature_no"]] = max(low, left_max + 1), high
        if leaf["prediction"] == target_class and all(
            low <= high for low, high in bounds.values()
        ):
            feature_bounds = [
                {
                    "feature_no": feature_no,
                    "field": model.fields[feature_no],
                    "low": low,
                    "high": high,
                }
                | {"is_fixed": model.fields[feature_no] in fixed_fields}
                for feature_no, (low, high) in sorted(bounds.items())
            ]
            probability = leaf["class_counts"][source_class] / sum(leaf["class_counts"])
            yield {
                "leaf_no": leaf["node_no"],
                "score": probability,
                "sides": feature_bounds,
            }
