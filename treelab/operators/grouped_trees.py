"""Train a shallow Gini decision tree per group, for any number of groups of any size.

Fitting groups sequentially would launch a job per group, and `applyInPandas` would put the largest
group into one task. Instead, all trees are trained together, one level per pass. Records are
shuffled once, by group, with large groups salted. Each pass counts records by group, node, feature
and value, and only these histograms are shuffled for the split search. Categories are encoded as
64-bit hashes of their text, so no category vocabulary is collected.

Nodes use binary heap indexing: the root is 1, and node n has children 2n and 2n + 1. A node that no
split improves routes all its records to the left child, so every leaf is at the maximum depth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import (
    index_of,
    aliased_columns,
    quoted,
    select_once,
    value_at,
)
from treelab.functions.scores import gini_gain
from treelab.operators.joins import Salting, skew_aware_join
from treelab.operators.parsing import filter_complete_records
from treelab.operators.training import fit_vocabulary
from treelab.session import cached
from treelab.sources.shared_folder import checkpointed
from treelab.spec import FeatureSpec

# Numeric features are binned on a log scale in steps of 1%. This gives each integer up to 100 its
# own bin and bounds the histogram size without scanning the data.
BINS_PER_LOG_UNIT = 100

# Depth is capped because each tree is stored in a single row.
MAX_DEPTH = 8

MIN_GAIN = 1e-12

# Histograms are small but expensive to compute, so tasks are sized by record count, not bytes.
MAX_RECORDS_PER_TASK = 2_000_000

_CODE_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class GroupedTrees:
    """Per-group decision trees.

    `trees` has one row per group, with `n_train` and `splits` and `leaves` maps keyed by node number.
    """

    group: str
    spec: FeatureSpec
    class_names: tuple[str, ...]
    depth: int
    trees: DataFrame

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score the rows that have all features and whose group has a tree.

        Returns the `keep` columns, the group, `n_train`, `leaf_no`, `n_leaf` and `predicted_label`.
        Categories not seen at a split during training are routed to the right child.
        """
        keep = [*keep, self.group]
        labels = self.class_names
        complete_rows = rows.dropna(
            subset=list(map(quoted, [self.group, *self.spec.fields]))
        )
        encoded = select_once(
            complete_rows, keep, {"codes": _feature_codes_sql(self.spec)}
        )
        routed = _route_to_nodes(
            skew_aware_join(encoded, self.trees, [self.group], "inner"), self.depth
        )
        majority_class = "int(array_position(counts, array_max(counts))) - 1"
        return routed.selectExpr("*", "leaves[node_no] AS counts").selectExpr(
            *map(quoted, keep),
            "n_train",
            "node_no AS leaf_no",
            " + ".join(f"counts[{i}]" for i in range(len(labels))) + " AS n_leaf",
            f"{value_at(majority_class, labels)} AS predicted_label",
        )


def train_per_group(
    records: DataFrame,
    group: str,
    spec: FeatureSpec,
    max_depth: int,
    min_records: int = 1,
) -> GroupedTrees:
    """Train a tree for every non-null group that has at least `min_records` complete records."""
    if not 1 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"the depth of a group's tree must lie within 1 and {MAX_DEPTH}"
        )
    records = filter_complete_records(records, spec).where(
        f"{quoted(group)} IS NOT NULL"
    )
    encoded = records.selectExpr(
        quoted(group),
        f"{quoted(spec.label)} AS _label",
        f"{_feature_codes_sql(spec)} AS codes",
    )
    with ExitStack() as cache_stack:
        with cached(encoded):
            class_counts = fit_vocabulary(encoded, FeatureSpec((), label="_label"))[
                "_label"
            ]
            parallelism = records.sparkSession.sparkContext.defaultParallelism
            n_tasks = max(
                parallelism,
                math.ceil(sum(class_counts.values()) / MAX_RECORDS_PER_TASK),
            )
            salting = Salting.measure(encoded, [group], n_tasks)
            class_index = f"{index_of('_label', class_counts)} AS class_no"
            points = salting.deal(
                encoded.selectExpr(quoted(group), class_index, "codes")
            )
            points = points.repartition(n_tasks, quoted(group), "_salt")
            cache_stack.enter_context(cached(points))

        def find_level_splits(level_points: DataFrame, depth: int) -> DataFrame:
            histograms = _build_histograms(
                _route_to_nodes(level_points, depth), group, len(class_counts), n_tasks
            )
            return _find_best_splits(
                histograms, group, len(spec.categorical), len(class_counts)
            )

        roots = find_level_splits(points, 0).where(f"n_records >= {int(min_records)}")
        trees = checkpointed(_aggregate_tree_level(roots, group))
        for depth in range(1, max_depth):
            previous_splits = trees.select(quoted(group), "splits")
            # Avoid reshuffling the points: each task receives only the trees for its own groups.
            level_points = points.join(
                salting.repeat(previous_splits).hint("shuffle_hash"), [group, "_salt"]
            )
            level = _aggregate_tree_level(find_level_splits(level_points, depth), group)
            trees = checkpointed(_merge_tree_levels(previous_splits, level, group))
    return GroupedTrees(group, spec, tuple(class_counts), max_depth, trees)


def _feature_codes_sql(spec: FeatureSpec) -> str:
    """Return SQL that encodes features as an integer array: category hashes, then bin indices."""
    codes = [f"xxhash64(string({quoted(name)}))" for name in spec.categorical]
    for name in map(quoted, spec.continuous):
        codes.append(f"floor(sign({name}) * log1p(abs({name})) * {BINS_PER_LOG_UNIT})")
    return f"array({', '.join(codes)})"


def _route_to_nodes(points: DataFrame, depth: int) -> DataFrame:
    """Add the `node_no` reached by traversing `depth` levels of `splits` with each point's `codes`."""
    code = "codes[_split.feature_no]"
    goes_left = (
        f"{code} <= _split.last_code OR array_contains(_split.left_codes, {code})"
    )
    routed = points.withColumn("node_no", F.lit(1))
    for _ in range(depth):
        routed = routed.withColumn("_split", F.expr("splits[node_no]"))
        routed = routed.withColumn(
            "node_no", F.expr(f"2 * node_no + if({goes_left}, 0, 1)")
        )
    return routed


def _build_histograms(
    points: DataFrame, group: str, n_classes: int, n_tasks: int
) -> DataFrame:
    """Compute class counts `n0`, `n1`, ... per node, feature and code, partitioned by group.

    Partial aggregation by salt needs no shuffle, so a single shuffle covers both the final
    aggregation and the split search.
    """
    bin_keys = [quoted(group), "node_no", "feature_no", "code"]
    exploded = points.selectExpr("*", "posexplode(codes) AS (feature_no, code)")
    count_exprs = {f"n{i}": f"count_if(class_no = {i})" for i in range(n_classes)}
    partials = (
        exploded.groupBy(*bin_keys, "_salt")
        .agg(*aliased_columns(**count_exprs))
        .repartition(n_tasks, quoted(group))
    )
    return partials.groupBy(*bin_keys).agg(
        *aliased_columns(**{name: f"sum({name})" for name in count_exprs})
    )


def _find_best_splits(
    histograms: DataFrame, group: str, n_categorical: int, n_classes: int
) -> DataFrame:
    """Return each node's `n_records`, best `split`, and left and right class counts.

    `histograms` is the output of `_build_histograms`. Categories are sorted by their proportion of
    class 0 and split like an ordered feature. For binary classification, this finds the optimal
    category subset (Breiman et al., 1984).
    """
    node_keys = [quoted(group), "node_no"]
    is_categorical = f"feature_no < {n_categorical}"
    count_cols, left_cols, total_cols = (
        [f"{prefix}{i}" for i in range(n_classes)] for prefix in ("n", "left", "all")
    )

    window_prefix = f"""PARTITION BY {", ".join(node_keys)}, feature_no
        ORDER BY if({is_categorical}, n0 / ({" + ".join(count_cols)}), 0), code
        ROWS BETWEEN UNBOUNDED PRECEDING AND"""
    candidates = histograms.selectExpr(
        "*",
        f"row_number() OVER ({window_prefix} CURRENT ROW) AS place",
        *(
            f"sum({n}) OVER ({window_prefix} CURRENT ROW) AS {name}"
            for n, name in zip(count_cols, left_cols)
        ),
        *(
            f"sum({n}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}"
            for n, name in zip(count_cols, total_cols)
        ),
    )

    # A feature's last candidate routes all records left. It is selected unless another beats MIN_GAIN.
    loss = f"-coalesce({gini_gain(left_cols, total_cols)}, {MIN_GAIN})"
    nodes = candidates.groupBy(*node_keys, *total_cols).agg(
        *aliased_columns(
            best=f"min(struct({loss}, feature_no, place, code, {', '.join(left_cols)}))",
            lined_up=f"collect_list(if({is_categorical}, struct(feature_no, place, code), NULL))",
        )
    )
    routes_all_left = f"{' + '.join(left_cols)} = {' + '.join(total_cols)}"
    return nodes.select("*", "best.*").selectExpr(
        *node_keys,
        f"{' + '.join(total_cols)} AS n_records",
        f"array({', '.join(left_cols)}) AS left_counts",
        f"array({', '.join(f'{n} - {n_left}' for n, n_left in zip(total_cols, left_cols))}) AS right_counts",
        f"""struct(
            feature_no,
            CASE WHEN {routes_all_left} THEN {_CODE_SENTINEL}
                 WHEN {is_categorical} THEN -{_CODE_SENTINEL} ELSE code END AS last_code,
            filter(lined_up, c -> c.feature_no = feature_no AND c.place <= place).code AS left_codes
        ) AS split""",
    )


def _aggregate_tree_level(nodes: DataFrame, group: str) -> DataFrame:
    """Aggregate one tree level per group into its `splits` and the class counts of their `leaves`."""
    children = """array(struct(2 * node_no AS key, left_counts AS value),
                        struct(2 * node_no + 1 AS key, right_counts AS value))"""
    return nodes.groupBy(quoted(group)).agg(
        *aliased_columns(
            n_train="sum(n_records)",
            splits="map_from_entries(collect_list(struct(node_no, split)))",
            leaves=f"map_from_entries(flatten(collect_list({children})))",
        )
    )


def _merge_tree_levels(
    previous_splits: DataFrame, level: DataFrame, group: str
) -> DataFrame:
    """Merge each tree's `previous_splits` into its newest `level`."""
    joined = level.join(
        previous_splits.withColumnRenamed("splits", "_upper").hint("shuffle_hash"),
        group,
    )
    return joined.withColumn("splits", F.map_concat("_upper", "splits")).drop("_upper")
