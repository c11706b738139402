"""Profile data before training or scoring. Each column is scanned once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from treelab.functions.cleaning import clean_number, is_not_blank
from treelab.functions.expressions import (
    constant_array,
    constant_text,
    aliased_columns,
    quoted,
)
from treelab.model import TreeModel
from treelab.operators.counting import category_counts, aggregate_by_value
from treelab.operators.joins import null_safe_join
from treelab.operators.parsing import clean_field, raw_columns
from treelab.operators.scoring import encode, feature_columns
from treelab.session import run_concurrently
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import checkpointed
from treelab.spec import FeatureSpec

# Sketch sizes that give a rank error near 0.03% and a distinct-count error near 0.8%.
QUANTILE_SKETCH_SIZE = 12_000
DISTINCT_SKETCH_BITS = 14

# Number of intermediate merge groups, so that no single task merges a sketch from every input split.
SKETCH_GROUPS = 256


def profile_fields(raw: DataFrame, layout: FeatureSpec) -> DataFrame:
    """Compute each raw field's null, invalid-number and distinct counts, plus its range and mean."""
    text_exprs, numeric_exprs = {}, {}
    for name, column in raw_columns(layout).items():
        if name in layout.continuous:
            invalid_marker = f"if({is_not_blank(column)}, double('nan'), NULL)"
            numeric_exprs[name] = f"coalesce({clean_number(column)}, {invalid_marker})"
        else:
            text_exprs[name] = clean_field(layout, name, column)

    text_counts = aggregate_by_value(raw, text_exprs, n="count(*)").selectExpr(
        "field_name",
        "n",
        "value IS NOT NULL AS is_value",
        "false AS is_bad",
        "NULL AS number",
    )
    numeric_counts = aggregate_by_value(raw, numeric_exprs, n="count(*)").selectExpr(
        "field_name",
        "n",
        "nanvl(value, NULL) IS NOT NULL",
        "isnan(value)",
        "nanvl(value, NULL)",
    )
    counts = text_counts.union(numeric_counts)
    zero_count_rows = [(name, 0, False, False, None) for name in layout.columns]
    padded_counts = counts.union(
        create_literal_dataframe(raw.sparkSession, zero_count_rows, counts.schema)
    )
    return padded_counts.groupBy("field_name").agg(
        *aliased_columns(
            n_rows="sum(n)",
            n_null="sum(if(is_value, 0, n))",
            n_bad_number="sum(if(is_bad, n, 0))",
            n_distinct="count_if(is_value)",
            min_value="min(number)",
            max_value="max(number)",
            mean_value="sum(number * n) / sum(n) FILTER (WHERE is_value)",
        )
    )


def schema_report(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null count and, for integers, range."""
    column_stats = []
    for position, field in enumerate(table.schema):
        column = quoted(field.name)
        integer_expr = (
            f"bigint({column if isinstance(field.dataType, IntegralType) else 'NULL'})"
        )
        column_stats.append(
            f"""struct({constant_text(field.name)} AS column_name, {position} AS column_no,
                {constant_text(field.dataType.simpleString())} AS inferred_type,
                count(*) AS n_rows, count(*) - count({column}) AS n_null,
                min({integer_expr}) AS min_value, max({integer_expr}) AS max_value)"""
        )
    return table.selectExpr(f"inline(array({', '.join(column_stats)}))")


def bin_edges(records: DataFrame, fields: Sequence[str], n_bins: int) -> DataFrame:
    """Estimate the edges of `n_bins` quantile bins per numeric field. Edges are observed values."""
    sketches = _build_merged_sketches(
        records,
        {name: f"double({quoted(name)})" for name in fields},
        build=f"kll_sketch_agg_double({{}}, {QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_double({{}}, {QUANTILE_SKETCH_SIZE})",
    )
    ranks = constant_array((i / n_bins for i in range(1, n_bins)), "double")
    edges = sketches.filter("n_values > 0").selectExpr(
        "*",
        f"posexplode(kll_sketch_get_quantile_double(sketch, {ranks})) AS (place, edge)",
    )
    return edges.selectExpr("field_name", "place + 1 AS edge_no", "n_values", "edge")


def estimate_cardinality(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each field."""
    sketches = _build_merged_sketches(
        records,
        {
            name: f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)"
            for name in spec.fields
        },
        build=f"hll_sketch_agg({{}}, {DISTINCT_SKETCH_BITS})",
        merge="hll_union_agg({})",
    )
    is_numeric = f"array_contains({constant_array(spec.continuous)}, field_name)"
    return sketches.selectExpr(
        "field_name",
        f"if({is_numeric}, 'continuous', 'categorical') AS field_kind",
        "n_values",
        "if(n_values > 0, hll_sketch_estimate(sketch), 0) AS approx_distinct",
    )


def label_shares(
    records: DataFrame, fields: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute each label's share within each category and its `lift` over the overall share."""
    labelled = records.selectExpr(*map(quoted, fields), f"{quoted(label)} AS label")
    counts = checkpointed(
        category_counts(labelled.filter("label IS NOT NULL"), fields, ["label"])
    )
    label_counts = counts.groupBy("field_name", "label").agg(
        *aliased_columns(n="sum(n_records)")
    )
    overall_shares = label_counts.selectExpr(
        "field_name",
        "label",
        "n / sum(n) OVER (PARTITION BY field_name) AS overall_share",
    )
    shares = counts.selectExpr(
        "*",
        "n_records / sum(n_records) OVER (PARTITION BY field_name, category) AS label_share",
    )
    return shares.join(overall_shares, ["field_name", "label"]).selectExpr(
        "field_name",
        "category",
        "label",
        "n_records",
        "label_share",
        "label_share / overall_share AS lift",
    )


def category_drift(
    baseline: DataFrame, recent: DataFrame, fields: Sequence[str], period: str
) -> DataFrame:
    """Measure each field's distribution drift from `baseline` for each `period` of `recent`.

    `distance` is the total variation distance, `n_rows` is the period's row count and `n_unseen`
    counts its rows whose category is absent from the baseline. Null is treated as a category.
    Baseline categories absent from a period are combined into one remainder term, which avoids
    replicating the baseline for every period.
    """
    counts = category_counts(baseline, fields), category_counts(
        recent, fields, [period]
    )
    baseline_counts, recent_counts = run_concurrently(
        recent.sparkSession, [partial(checkpointed, c) for c in counts]
    )
    baseline_counts = baseline_counts.withColumnRenamed("n_records", "n_before")

    baseline_totals = baseline_counts.groupBy("field_name").agg(
        *aliased_columns(n_baseline="sum(n_before)")
    )
    period_totals = recent_counts.groupBy(period, "field_name").agg(
        *aliased_columns(n_rows="sum(n_records)")
    )
    totals = period_totals.join(baseline_totals, "field_name", "left")
    joined = null_safe_join(
        recent_counts, baseline_counts, ["field_name", "category"]
    ).join(totals, [period, "field_name"])

    abs_diff_sum = "sum(abs(n_records / n_rows - coalesce(n_before / n_baseline, 0)))"
    remainder = "coalesce(1 - coalesce(sum(n_before), 0) / max(n_baseline), 0)"
    return joined.groupBy(period, "field_name", "n_rows").agg(
        *aliased_columns(
            n_unseen="sum(if(n_before IS NULL, n_records, 0))",
            distance=f"least(1, ({abs_diff_sum} + {remainder}) / 2)",
        )
    )


def find_unscorable_values(
    rows: DataFrame, model: TreeModel, keep: Sequence[str]
) -> DataFrame:
    """Return one row per value that `model` cannot score. `category` is null for missing values."""
    rejected = encode(rows, model, [*keep, *model.categories]).filter(
        "status != 'scored'"
    )
    checks = [
        f"""struct({column} IS NULL AS offends, {constant_text(name)} AS field_name,
            string({quoted(name) if name in model.categories else "NULL"}) AS category)"""
        for name, column in zip(model.fields, feature_columns(model))
    ]
    check_results = rejected.selectExpr(
        *map(quoted, keep), f"inline(array({', '.join(checks)}))"
    )
    return check_results.filter("offends").drop("offends")


def _build_merged_sketches(
    records: DataFrame, field_exprs: Mapping[str, str], build: str, merge: str
) -> DataFrame:
    """Return one row per field with `n_values` and a `sketch`, using a two-stage aggregation."""
    projected = records.selectExpr(
        f"spark_partition_id() % {SKETCH_GROUPS} AS sketch_group",
        *(f"{expr} AS value{i}" for i, expr in enumerate(field_exprs.values())),
    )
    partial_sketches = projected.groupBy("sketch_group").agg(
        *aliased_columns(
            **{f"n{i}": f"count(value{i})" for i in range(len(field_exprs))}
        ),
        *aliased_columns(
            **{f"sketch{i}": build.format(f"value{i}") for i in range(len(field_exprs))}
        ),
    )
    field_structs = [
        f"""struct({constant_text(name)} AS field_name, coalesce(sum(n{i}), 0) AS n_values,
            {merge.format(f"sketch{i}")} AS sketch)"""
        for i, name in enumerate(field_exprs)
    ]
    return partial_sketches.selectExpr(f"inline(array({', '.join(field_structs)}))")
