"""Batch and streaming inference for tree models. Scoring never triggers a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import (
    any_null,
    index_of,
    quoted,
    select_once,
    value_at,
)
from treelab.functions.routing import Router, argmax_class
from treelab.model import TreeModel
from treelab.sources.literal_rows import create_literal_dataframe

# Node count of a full tree of depth 5. One more level can exceed the JVM's compilable method size.
MAX_EXPRESSION_NODES = 63

# The SQL expression inlines a branch direction for every category of every split, so cap the total.
MAX_EXPRESSION_CATEGORIES = 20_000

# Available output columns. `leaf_no` is the leaf in the first tree; `votes` counts trees per class.
OUTPUT_TYPES = {
    "leaf_no": "int",
    "prediction": "int",
    "raw_prediction": "array<double>",
    "probability": "array<double>",
    "votes": "array<int>",
}


def feature_columns(model: TreeModel) -> list[str]:
    """Return the names of the feature columns added by `encode`, in feature order."""
    return [f"_feature{feature_no}" for feature_no in range(len(model.fields))]


def encode(df: DataFrame, model: TreeModel, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns, the numerically encoded features and a `status` column.

    The status is 'missing_value' if a feature is null, else 'unseen_category' if a value is not in
    the model's vocabulary, else 'scored'. Missing and unseen values are encoded as null.
    """
    index_exprs = {
        name: index_of(name, values) for name, values in model.categories.items()
    }
    features = {
        column: index_exprs.get(name, f"double({quoted(name)})")
        for column, name in zip(feature_columns(model), model.fields)
    }
    encoded = select_once(df, keep, {**features, "_missing": any_null(model.fields)})
    return encoded.selectExpr(
        *map(quoted, keep),
        *features,
        f"""CASE WHEN _missing THEN 'missing_value'
                 WHEN {any_null(features)} THEN 'unseen_category' ELSE 'scored' END AS status""",
    )


def encode_labelled(df: DataFrame, model: TreeModel, label: str | None) -> DataFrame:
    """Return the encoded features followed by `_label`, the class index (null if unknown)."""
    class_index = index_of(label, model.class_names) if label else "int(NULL)"
    encoded = encode(df, model, [label] if label else [])
    return encoded.selectExpr(*feature_columns(model), f"{class_index} AS _label")


def encode_evaluable(df: DataFrame, model: TreeModel, label: str) -> DataFrame:
    """Apply `encode_labelled`, keeping only rows that have a label and can be scored."""
    encoded = encode_labelled(df.filter(f"{quoted(label)} IS NOT NULL"), model, label)
    return encoded.dropna(subset=feature_columns(model))


def find_unscorable_rows(df: DataFrame, model: TreeModel) -> DataFrame:
    """Return the rows that the model cannot score, with their status as `reason`."""
    rejected = encode(df, model, df.columns).filter("status != 'scored'")
    return rejected.selectExpr(*map(quoted, df.columns), "status AS reason")


def score(
    df: DataFrame,
    model: TreeModel,
    keep: Sequence[str] | None = None,
    outputs: Sequence[str] = ("raw_prediction", "probability"),
) -> DataFrame:
    """Score every row. No label column is required.

    Returns the `keep` columns (all by default), `status`, `prediction`, `predicted_label` and the
    requested `outputs` from `OUTPUT_TYPES`. Unscorable rows are retained with null results.
    """
    keep = df.columns if keep is None else keep
    outputs = list(dict.fromkeys(["prediction", *outputs]))
    conflicts = sorted({"status", "predicted_label", *outputs}.intersection(keep))
    if conflicts:
        raise ValueError(
            f"scoring adds the columns {conflicts}; rename them or leave them out"
        )
    scored = score_encoded(encode(df, model, keep), model, [*keep, "status"], outputs)
    return scored.selectExpr(
        "*", f"{value_at('prediction', model.class_names)} AS predicted_label"
    )


def score_encoded(
    encoded: DataFrame, model: TreeModel, keep: Sequence[str], outputs: Sequence[str]
) -> DataFrame:
    """Score rows produced by `encode`, returning the `keep` columns and requested `outputs`."""
    n_categories = model.nodes["n_categories"].to_numpy().clip(0).sum()
    is_small = (
        len(model.nodes) <= MAX_EXPRESSION_NODES
        and n_categories <= MAX_EXPRESSION_CATEGORIES
    )
    scorer = (
        _apply_as_expression if model.n_trees == 1 and is_small else _apply_in_batches
    )
    return scorer(encoded, model, keep, outputs)


def score_record(
    model: TreeModel, record: Mapping[str, str | float | None]
) -> DataFrame:
    """Score a single record, given as a mapping of field name to value."""
    missing_fields = [name for name in model.fields if name not in record]
    if missing_fields:
        raise ValueError(f"the record lacks the fields {missing_fields}")
    schema = ", ".join(
        f"{quoted(name)} {'string' if name in model.categories else 'double'}"
        for name in model.fields
    )
    row = [record[name] for name in model.fields]
    return score(
        create_literal_dataframe(model.tables.nodes.sparkSession, [row], schema), model
    )


def _build_outputs(
    router: Router, leaves: np.ndarray, outputs: Sequence[str]
) -> pa.StructArray:
    """Build the requested outputs from each row's leaf assignments."""
    raw_scores = router.raw_scores(leaves)

    def to_list_array(by_class: np.ndarray) -> pa.ListArray:
        offsets = np.arange(0, by_class.size + 1, len(by_class), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, by_class.T.ravel())

    def count_votes() -> np.ndarray:
        classes = np.arange(len(raw_scores))[:, None, None]
        return (router.prediction.take(leaves) == classes).sum(axis=1, dtype=np.int32)

    builders = {
        "leaf_no": lambda: pa.array(router.node_no[leaves[0]]),
        "prediction": lambda: pa.array(argmax_class(raw_scores)),
        "raw_prediction": lambda: to_list_array(raw_scores),
        "probability": lambda: to_list_array(raw_scores / raw_scores.sum(axis=0)),
        "votes": lambda: to_list_array(count_votes()),
    }
    return pa.StructArray.from_arrays([builders[name]() for name in outputs], outputs)


def _apply_as_expression(
    encoded: DataFrame, model: TreeModel, keep: Sequence[str], outputs: Sequence[str]
) -> DataFrame:
    """Find each row's leaf with nested SQL conditions and look up its outputs in literal arrays."""
    nodes = model.nodes.to_pylist()
    features = feature_columns(model)

    def subtree_sql(node: dict) -> str:
        if node["left_no"] < 0:
            return str(node["node_no"])
        left = subtree_sql(nodes[node["left_no"]])
        right = subtree_sql(nodes[node["right_no"]])
        return f"if({_split_condition_sql(node, features[node['feature_no']])}, {left}, {right})"

    leaf_sql = f"if({any_null(features)}, NULL, {subtree_sql(nodes[0])})"
    node_outputs = _build_outputs(model.router, np.arange(len(nodes))[None, :], outputs)
    lookups = [
        f"{value_at('_leaf', node_outputs.field(name).to_pylist(), OUTPUT_TYPES[name])} AS {name}"
        for name in outputs
    ]
    return select_once(encoded, keep, {"_leaf": leaf_sql}).selectExpr(
        *map(quoted, keep), *lookups
    )


def _split_condition_sql(split: dict, feature: str) -> str:
    """Build a split's SQL predicate. Generated code size is independent of the category count."""
    if split["n_categories"] < 0:
        return f"{feature} <= double('{split['split_values'][0]!r}')"
    left = set(map(int, split["split_values"]))
    if split["n_categories"] < 64:
        return f"(shiftright({sum(1 << index for index in left)}L, {feature}) & 1) = 1"
    return value_at(
        feature, (index in left for index in range(split["n_categories"])), "boolean"
    )


def _apply_in_batches(
    encoded: DataFrame, model: TreeModel, keep: Sequence[str], outputs: Sequence[str]
) -> DataFrame:
    """Evaluate all trees in an Arrow UDF. Only the encoded features are sent to Python."""
    router = model.router

    @F.arrow_udf(", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs))
    def route(*features: pa.Array) -> pa.Array:
        leaves = map(router.leaves, router.chunks([features]))
        return pa.concat_arrays(
            [_build_outputs(router, chunk, outputs) for chunk in leaves]
        )

    scored = encoded.withColumn("_results", route(*feature_columns(model)))
    results_sql = "inline(array(if(status = 'scored', _results, NULL)))"
    return scored.selectExpr(*map(quoted, keep), results_sql)
