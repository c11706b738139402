"""Tree structure inspection: node tables, decision rules, JSON export and feature importances.

These operators rely on each node's `path`, the branch IDs from the root to that node. Node n has
left branch 2n and right branch 2n + 1, so sorting by path gives a depth-first traversal.
The unit of work is one tree, whose size is bounded by its depth rather than by the training data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from treelab.functions.expressions import aliased_columns
from treelab.functions.scores import array_sum
from treelab.model import ModelTables

TREE_KEY = ["model_name", "tree_no"]
FEATURE_KEY = ["model_name", "feature_no"]
TREE_WINDOW = "PARTITION BY model_name, tree_no"

NODE_WEIGHT = array_sum("class_counts")
_LEFT_INDEXES = "cast(split_values AS array<int>)"
_RIGHT_INDEXES = f"array_except(sequence(0, n_categories - 1), {_LEFT_INDEXES})"
_SPLIT_TYPE = "if(left_no < 0, NULL, if(n_categories < 0, 'continuous', 'categorical'))"
_THRESHOLD = "if(n_categories < 0, get(split_values, 0), NULL)"

# Text fragment sort key: `place` 0 precedes the left subtree, 1 precedes the right, 2 follows both.
_TRAVERSAL_ORDER = "array_append(path, 2 * node_no + place)"


def aggregate_trees(nodes: DataFrame) -> DataFrame:
    """Aggregate to one row per tree, with `nodes` and `paths` arrays indexed by node number.

    Paths are built by pointer doubling, so any depth needs only one shuffle and no joins.
    """
    children_sql = """array(struct(node.left_no AS child, array(2 * node_no) AS path),
                        struct(node.right_no AS child, array(2 * node_no + 1) AS path))"""
    node_structs = nodes.selectExpr(*TREE_KEY, "node_no", "struct(*) AS node")
    trees = node_structs.groupBy(*TREE_KEY).agg(
        *aliased_columns(
            nodes="sort_array(collect_list(struct(node_no, node))).node",
            last_steps=f"""sort_array(flatten(
                collect_list({children_sql}) FILTER (WHERE node.left_no >= 0))).path""",
        )
    )
    paths_sql = """aggregate(
        sequence(1, greatest(ceil(log2(size(nodes) / 2)), 1)),
        concat(array(cast(array() AS array<int>)), last_steps),
        (known, pass) -> transform(known, path ->
            if(size(path) = 0, path, concat(known[shiftright(path[0], 1)], path))))"""
    return trees.selectExpr(*TREE_KEY, "nodes", f"{paths_sql} AS paths")


def with_paths(nodes: DataFrame) -> DataFrame:
    """Add a `path` column to the node table. Its length is the node's depth."""
    zipped = aggregate_trees(nodes).selectExpr("inline(arrays_zip(nodes, paths))")
    return zipped.selectExpr("nodes.*", "paths AS path")


def denormalize_nodes(tables: ModelTables) -> DataFrame:
    """Return every node with its parent and depth, resolving indexes to names.

    Columns that don't apply to a node are null.
    """
    return _enrich_nodes(tables).selectExpr(
        *TREE_KEY,
        "node_no",
        "shiftright(try_element_at(path, -1), 1) AS parent_no",
        "size(path) AS node_depth",
        "if(left_no < 0, 'leaf', 'internal') AS node_type",
        "get(class_names, prediction) AS predicted_label",
        "impurity",
        "if(left_no < 0, NULL, gain) AS gain",
        "field_name",
        f"{_SPLIT_TYPE} AS split_type",
        f"{_THRESHOLD} AS threshold",
        f"{_category_names_sql(_LEFT_INDEXES)} AS left_categories",
        f"{_category_names_sql(_RIGHT_INDEXES)} AS right_categories",
        "nullif(left_no, -1) AS left_no",
        "nullif(right_no, -1) AS right_no",
        f"{NODE_WEIGHT} AS training_weight",
    )


def tree_documents(nodes: DataFrame) -> DataFrame:
    """Serialize each tree as a nested JSON document.

    Each split emits three fragments: before, between and after its subtrees. Sorting all fragments
    by path produces the correct nesting.
    """
    node_json_sql = f"""to_json(struct(
        if(left_no < 0, 'leaf', 'internal') AS nodeType, impurity, prediction,
        nullif(feature_no, -1) AS featureIndex, if(left_no < 0, NULL, gain) AS gain,
        {_SPLIT_TYPE} AS splitType, {_THRESHOLD} AS threshold,
        if(n_categories < 0, NULL, split_values) AS leftCategories,
        if(n_categories < 0, NULL, cast({_RIGHT_INDEXES} AS array<double>)) AS rightCategories
    ), map('ignoreNullFields', 'true'))"""
    serialized = with_paths(nodes).selectExpr("*", f"{node_json_sql} AS members")
    fragments = serialized.selectExpr(
        "*",
        """posexplode(if(left_no < 0, array(members), array(
            left(members, length(members) - 1) || ',"leftChild":', ',"rightChild":', '}'
        ))) AS (place, piece)""",
    )
    sorted_fragments_sql = (
        f"sort_array(collect_list(struct({_TRAVERSAL_ORDER}, piece))).piece"
    )
    return fragments.groupBy(*TREE_KEY).agg(
        *aliased_columns(
            n_nodes="int(count_if(place = 0))",
            tree_depth="max(size(path))",
            tree_json=f"array_join({sorted_fragments_sql}, '')",
        )
    )


def rule_lines(tables: ModelTables) -> DataFrame:
    """Render each tree as indented If, Else and Predict lines, using field names.

    `line_text` and `operands` identify categories and classes by index; `named_text` uses names.
    """
    keywords = "if(left_no < 0, array('Predict'), array('If', 'Else'))"
    lines = _enrich_nodes(tables).selectExpr(
        "*", f"posexplode({keywords}) AS (place, keyword)"
    )
    line_parts = lines.selectExpr(
        *TREE_KEY,
        f"row_number() OVER ({TREE_WINDOW} ORDER BY {_TRAVERSAL_ORDER}) AS line_no",
        "size(path) AS node_depth",
        "keyword",
        "field_name",
        """CASE WHEN n_categories >= 0 THEN array('in', 'not in')[place]
                WHEN left_no >= 0 THEN array('<=', '>')[place] END AS comparison""",
        "if(left_no < 0, array(double(prediction)), split_values) AS operands",
        f"""if(left_no < 0, array(get(class_names, prediction)), {_category_names_sql(_LEFT_INDEXES)})
            AS names""",
    )

    def line_sql(operands: str) -> str:
        values = f"array_join({operands}, ',')"
        operand = f"if(endswith(comparison, 'in'), '{{' || {values} || '}}', {values})"
        condition = f"keyword || ' (' || concat_ws(' ', field_name, comparison, {operand}) || ')'"
        return f"space(node_depth) || if(keyword = 'Predict', 'Predict: ' || {values}, {condition})"

    operand_strings = "cast(operands AS array<string>)"
    text_cols = aliased_columns(
        line_text=line_sql(operand_strings),
        named_text=line_sql(f"coalesce(names, {operand_strings})"),
    )
    return line_parts.select("*", *text_cols).drop("names")


def leaf_conditions(tables: ModelTables) -> DataFrame:
    """Merge the split predicates on each leaf's path into one condition per field."""
    steps = _explode_leaf_paths(tables.nodes)
    merged = steps.groupBy(*TREE_KEY, "leaf_no", "leaf_class", "feature_no").agg(
        *aliased_columns(
            greater_than=f"max({_THRESHOLD}) FILTER (WHERE NOT goes_left)",
            at_most=f"min({_THRESHOLD}) FILTER (WHERE goes_left)",
            turned_away=f"""flatten(collect_list(CASE WHEN n_categories < 0 THEN NULL
                WHEN goes_left THEN {_RIGHT_INDEXES} ELSE {_LEFT_INDEXES} END))""",
        )
    )
    allowed_sql = (
        "filter(categories, (name, index) -> NOT array_contains(turned_away, index))"
    )
    enriched = merged.join(tables.features, FEATURE_KEY).join(
        tables.catalog, "model_name", "left"
    )
    return enriched.selectExpr(
        *TREE_KEY,
        "leaf_no",
        "field_name",
        "greater_than",
        "at_most",
        f"if(size(categories) = 0, NULL, {allowed_sql}) AS categories",
        "get(class_names, leaf_class) AS predicted_label",
    )


def leaf_contributions(tables: ModelTables, class_index: int = 1) -> DataFrame:
    """Compute each field's contribution to a leaf's class rate, relative to the root.

    At each split, the child's rate minus the parent's is attributed to the split field, so a leaf's
    `contribution` values sum to its `rate` minus `base_rate`.
    """
    rate_sql = f"get(class_counts, {class_index}) / {NODE_WEIGHT}"
    node_rates = tables.nodes.selectExpr("*", f"{rate_sql} AS rate")
    leaves = aggregate_trees(node_rates).selectExpr(
        *TREE_KEY,
        "nodes[0].rate AS base_rate",
        """inline(transform(filter(nodes, node -> node.left_no < 0), leaf -> struct(
            leaf.node_no AS leaf_no,
            leaf.rate,
            transform(paths[leaf.node_no], branch -> nodes[shiftright(branch, 1)]) AS ancestors
        )))""",
    )
    steps = leaves.selectExpr(
        "*", "posexplode(ancestors.feature_no) AS (depth, feature_no)"
    )
    rate_delta_sql = (
        "coalesce(get(ancestors, depth + 1).rate, rate) - ancestors[depth].rate"
    )
    contributions = steps.groupBy(
        *TREE_KEY, "leaf_no", "base_rate", "rate", "feature_no"
    ).agg(
        *aliased_columns(n_tests="int(count(*))", contribution=f"sum({rate_delta_sql})")
    )
    return contributions.join(tables.features, FEATURE_KEY).select(
        *TREE_KEY,
        "leaf_no",
        "field_name",
        "n_tests",
        "contribution",
        "base_rate",
        "rate",
    )


def feature_importances(tables: ModelTables) -> DataFrame:
    """Compute each feature's normalized, record-weighted impurity gain, averaged across trees."""
    splits = tables.nodes.filter("left_no >= 0")
    gains = splits.groupBy(*TREE_KEY, "feature_no").agg(
        *aliased_columns(n_splits="count(*)", gain=f"sum(gain * {NODE_WEIGHT})")
    )
    normalized_gains = gains.selectExpr(
        *FEATURE_KEY,
        "n_splits",
        f"try_divide(gain, sum(gain) OVER ({TREE_WINDOW})) AS share",
    )
    all_features = tables.features.select(*FEATURE_KEY, "field_name")
    features = all_features.unionByName(normalized_gains, allowMissingColumns=True)
    totals = features.groupBy(*FEATURE_KEY).agg(
        *aliased_columns(
            field_name="max(field_name)",
            n_splits="coalesce(sum(n_splits), 0)",
            share="coalesce(sum(share), 0)",
        )
    )
    model_window = "PARTITION BY model_name"
    return totals.selectExpr(
        *FEATURE_KEY,
        "field_name",
        "n_splits",
        f"coalesce(try_divide(share, sum(share) OVER ({model_window})), 0) AS importance",
        f"row_number() OVER ({model_window} ORDER BY share DESC, feature_no) AS importance_rank",
    )


def _enrich_nodes(tables: ModelTables) -> DataFrame:
    """Add each node's path, feature metadata and model class names."""
    nodes = with_paths(tables.nodes).join(tables.features, FEATURE_KEY, "left")
    return nodes.join(tables.catalog, "model_name", "left")


def _category_names_sql(indexes: str) -> str:
    return (
        f"if(n_categories < 0, NULL, transform({indexes}, index -> categories[index]))"
    )


def _explode_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return one row per leaf and ancestor split, with the split's columns and `goes_left`."""
    steps = with_paths(
        nodes.select(*TREE_KEY, "node_no", "left_no", "right_no", "prediction")
    )
    steps = steps.filter("left_no < 0").selectExpr(
        *TREE_KEY,
        "node_no AS leaf_no",
        "prediction AS leaf_class",
        "explode(path) AS branch",
    )
    edges = steps.selectExpr(
        "*", "shiftright(branch, 1) AS node_no", "branch % 2 = 0 AS goes_left"
    )
    return edges.join(nodes.filter("left_no >= 0"), [*TREE_KEY, "node_no"])
