"""Rank-based binning and pairwise mutual information between fields."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import aliased_columns, quoted, select_once, value_at
from treelab.operators.counting import aggregate_by_numeric_value
from treelab.operators.running import running_totals
from treelab.sources.literal_rows import create_literal_dataframe


def rank_bins(records: DataFrame, fields: Sequence[str], n_bins: int) -> dict[str, str]:
    """Return SQL for each numeric field that assigns values to `n_bins` bins by exact rank."""
    counts = aggregate_by_numeric_value(records, fields, n="count(*)")
    ranked = running_totals(counts, ["field_name"], ["value"], ["n"])
    bins = ranked.groupBy(
        "field_name", *aliased_columns(bin=f"{int(n_bins)} * n_before DIV n_total")
    )
    lower_edges = sorted(bins.agg(*aliased_columns(lowest="min(value)")).collect())

    def build_binary_search(name: str, edges: Sequence) -> str:
        if len(edges) <= 1:
            return str(edges[0].bin) if edges else "NULL"
        mid = len(edges) // 2
        condition = f"{quoted(name)} < double('{edges[mid].lowest!r}')"
        return f"if({condition}, {build_binary_search(name, edges[:mid])}, {build_binary_search(name, edges[mid:])})"

    edges_by_field = {
        name: [edge for edge in lower_edges if edge.field_name == name]
        for name in fields
    }
    return {
        name: f"nvl2({quoted(name)}, int({build_binary_search(name, edges_by_field[name])}), NULL)"
        for name in fields
    }


def mutual_information(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute mutual information for every ordered (`field_name`, `other_field`) pair.

    Each pair uses the `n_records` records where both fields are non-null. `mutual_information` is
    in bits, and `explained_share` is its ratio to the first field's entropy, or null if that field
    is constant. All pairs are counted in a single pass over hashed values.
    """
    pairs = list(combinations(range(len(fields)), 2))
    hashes = (f"nvl2({name}, xxhash64({name}), NULL)" for name in map(quoted, fields))
    encoded = select_once(records, [], {"codes": f"array({', '.join(hashes)})"})
    pair_structs = ", ".join(
        f"struct({first} AS first, {second} AS second)" for first, second in pairs
    )
    value_pairs = encoded.selectExpr(
        "codes", f"inline(array({pair_structs}))"
    ).selectExpr("first", "second", "codes[first] AS x", "codes[second] AS y")
    joint_counts = (
        value_pairs.dropna()
        .groupBy("first", "second", "x", "y")
        .agg(*aliased_columns(n="count(*)"))
    )
    grouping_sets = [
        ["first", "second", *value_cols] for value_cols in (["x", "y"], ["x"], ["y"])
    ]
    counts = joint_counts.groupingSets(grouping_sets, "first", "second", "x", "y").agg(
        *aliased_columns(n="sum(n)")
    )

    agg_exprs = {"n_records": "sum(n) FILTER (WHERE y IS NULL)"}
    distribution_filters = {
        "x": "y IS NULL",
        "y": "x IS NULL",
        "xy": "x IS NOT NULL AND y IS NOT NULL",
    }
    for suffix, condition in distribution_filters.items():
        agg_exprs[f"n_{suffix}"] = f"count_if({condition})"
        agg_exprs[f"sum_{suffix}"] = f"sum(n * log2(n)) FILTER (WHERE {condition})"
    pair_stats = counts.groupBy("first", "second").agg(*aliased_columns(**agg_exprs))
    h_x, h_y, h_xy = (
        f"(log2(n_records) - sum_{suffix} / n_records)" for suffix in ("x", "y", "xy")
    )
    # Detect constant and functionally dependent fields from distinct counts, so that results of
    # exactly 0 or 1 are not affected by floating-point error.
    mutual_info = f"if(n_x = 1 OR n_y = 1, 0, greatest({h_x} + {h_y} - {h_xy}, 0))"

    def build_result_struct(
        field_index: str,
        other_index: str,
        entropy: str,
        n_distinct: str,
        n_distinct_other: str,
    ) -> str:
        return f"""struct(
            {value_at(field_index, fields)} AS field_name,
            {value_at(other_index, fields)} AS other_field,
            CASE WHEN {n_distinct} = 1 THEN NULL WHEN n_xy = {n_distinct_other} THEN 1
                 ELSE least({mutual_info} / {entropy}, 1) END AS explained_share)"""

    forward = build_result_struct("first", "second", h_x, "n_x", "n_y")
    reverse = build_result_struct("second", "first", h_y, "n_y", "n_x")
    results = pair_stats.selectExpr(
        "n_records", f"{mutual_info} AS shared", f"inline(array({forward}, {reverse}))"
    )
    join_keys = ["field_name", "other_field"]
    schema = "field_name string, other_field string"
    all_pairs = create_literal_dataframe(
        records.sparkSession, permutations(fields, 2), schema
    )
    return all_pairs.join(results, join_keys, "left").select(
        *join_keys,
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.col("shared").alias("mutual_information"),
        "explained_share",
    )
