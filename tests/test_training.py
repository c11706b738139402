"""Test training on small synthetic tables and parity between exported models and Spark ML."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array

from tests.plain_trees import ReferenceModel
from tests.support import assert_same_rows, collect_tuples
from treelab import (
    FeatureSpec,
    ModelTables,
    TreeSettings,
    fit,
    load_model,
    score,
    train,
)
from treelab.datasets import SHAPE_BY_HEIGHT
from treelab.functions.expressions import index_of, aliased_columns
from treelab.model import DEFAULT_MAX_ROWS, MAX_ROWS_SETTING
from treelab.operators import structure, training_rows
from treelab.operators.training import fit_surrogate
from treelab.operators.training_rows import REPEATS, explode_repeats
from treelab.plans.training.reports import accuracy_report
from treelab.sources.literal_rows import TooManyRowsError, create_literal_dataframe

# Fifteen furniture heights in three non-overlapping ranges.
HEIGHTS = {
    "BabyChair": [9, 10, 11, 12],
    "chair": [16, 17, 18, 19, 18],
    "table": [29, 30, 31, 29, 30, 31],
}
MIXED_SPEC = FeatureSpec(
    ("width", "colour", "net-weight", "town"), categorical=("colour", "town")
)


def make_furniture_df(spark, rows):
    return create_literal_dataframe(spark, rows, "height int, shape string")


@pytest.fixture(scope="module")
def teacher():
    return ReferenceModel.random(11, n_trees=1, depth=3)


@pytest.fixture(scope="module")
def records(spark, teacher):
    """Return a DataFrame labelled by the teacher model, with null labels for unscorable records."""
    labelled_records = [
        record
        | {
            "label": (
                teacher.predicted_label(record) if teacher.can_score(record) else None
            )
        }
        for record in teacher.random_records(12, 1500)
    ]
    return teacher.frame_of(spark, labelled_records)


@pytest.mark.parametrize("merge_repeats", [False, True])
def test_tree_splits_at_midpoints_between_height_ranges(spark, merge_repeats):
    rows = [(height, shape) for shape, heights in HEIGHTS.items() for height in heights]
    rows += [(None, "chair"), (20, None)]
    settings = TreeSettings(merge_repeats=merge_repeats)
    model = train(make_furniture_df(spark, rows), SHAPE_BY_HEIGHT, settings)
    assert model.class_names == ("table", "chair", "BabyChair")
    rules = structure.rule_lines(model.tables).orderBy("line_no").collect()
    assert [line.named_text for line in rules] == [
        "If (height <= 24.0)",
        " If (height <= 14.0)",
        "  Predict: BabyChair",
        " Else (height > 14.0)",
        "  Predict: chair",
        "Else (height > 24.0)",
        " Predict: table",
    ]
    scored_rows = (
        score(spark.range(40).toDF("height"), model).orderBy("height").collect()
    )
    shapes = [row.predicted_label for row in scored_rows]
    assert shapes == ["BabyChair"] * 15 + ["chair"] * 10 + ["table"] * 15
    assert scored_rows[-1].raw_prediction == [6, 0, 0]


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(),
        TreeSettings(one_hot=True),
        TreeSettings(n_trees=5, impurity="entropy"),
    ],
    ids=["tree", "one-hot tree", "forest"],
)
def test_model_tables_match_spark_ml_model(records, settings):
    fitted = fit(records, MIXED_SPEC, settings)
    model = fitted.model("any name")
    scored_df = score(records, model).filter("status = 'scored'")
    spark_ml_df = fitted.as_spark_ml(handle_invalid="skip").transform(records)
    array_cols = map(vector_to_array, ["rawPrediction", "probability"])
    assert_same_rows(
        collect_tuples(
            scored_df.select("id", "predicted_label", "raw_prediction", "probability")
        ),
        collect_tuples(spark_ml_df.select("id", "predicted_label", *array_cols)),
    )
    importances_df = structure.feature_importances(model.tables).select(
        "field_name", "importance"
    )
    assert_same_rows(collect_tuples(importances_df), fitted.importances().items())


def test_rules_match_spark_ml_debug_string_with_field_names(records):
    fitted = fit(records, MIXED_SPEC)
    debug_string = fitted.classifier.toDebugString
    expected = re.sub(
        r"feature (\d+)", lambda match: MIXED_SPEC.features[int(match[1])], debug_string
    )
    lines = structure.rule_lines(fitted.tables("tree")).orderBy("line_no").collect()
    assert ["  " + line.line_text for line in lines] == expected.splitlines()[1:]


def test_accuracy_matches_spark_ml_evaluator(records):
    model = train(records, MIXED_SPEC, TreeSettings(max_depth=1))
    label_cols = aliased_columns(indexed_label=index_of("label", model.class_names))
    scored_df = score(records.dropna(), model).select("*", *label_cols)
    eval_df = scored_df.select(
        *aliased_columns(label="double(indexed_label)", prediction="double(prediction)")
    )
    expected = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        eval_df
    )
    assert accuracy_report(scored_df, model).first().accuracy == pytest.approx(expected)


@pytest.mark.parametrize("n_rows", [12, 600])
def test_surrogate_trains_on_teacher_predictions_instead_of_labels(
    spark, teacher, n_rows
):
    model = teacher.tables(spark).load("random")
    rows = teacher.random_records(13, n_rows)
    randomly_labelled_df = teacher.frame_of(spark, rows)
    surrogate = fit_surrogate(randomly_labelled_df, model, TreeSettings()).model(
        "surrogate"
    )
    assert (surrogate.class_names, surrogate.categories) == (
        model.class_names,
        model.categories,
    )

    scored_df = score(
        randomly_labelled_df, surrogate, ["id"], ["leaf_no", "raw_prediction"]
    )
    scored_rows = scored_df.filter("status = 'scored'").collect()
    assert len(scored_rows) == sum(map(teacher.can_score, rows))
    class_counts = Counter(
        (row.leaf_no, teacher.predicted_label(rows[row.id])) for row in scored_rows
    )
    for row in scored_rows:
        assert row.raw_prediction == [
            class_counts[row.leaf_no, name] for name in teacher.class_names
        ]


def test_unsplittable_leaf_keeps_its_impurity(spark):
    df = make_furniture_df(
        spark, [(1, "a"), (1, "a"), (1, "a"), (1, "b"), (9, "b"), (9, "b")]
    )
    impurities = train(df, SHAPE_BY_HEIGHT).nodes["impurity"].to_pylist()
    assert impurities == pytest.approx([0.5, 0.375, 0])


def test_balanced_classes_have_equal_total_weight(spark):
    df = make_furniture_df(
        spark, [(height, "common") for height in range(9)] + [(20, "rare")]
    )
    model = train(df, SHAPE_BY_HEIGHT, TreeSettings(balance_classes=True))
    assert model.nodes["class_counts"][0].as_py() == pytest.approx([5, 5])


def test_single_class_and_category_produce_single_leaf(spark):
    df = create_literal_dataframe(
        spark, [("same", "only")] * 3, "kind string, label string"
    )
    result = score(df, train(df, FeatureSpec(("kind",), ("kind",)))).first()
    assert (result.predicted_label, result.probability) == ("only", [1, 0])


def test_fit_rejects_input_without_complete_rows(spark):
    with pytest.raises(ValueError, match="nothing to learn"):
        fit(make_furniture_df(spark, [(None, "a"), (1, None)]), SHAPE_BY_HEIGHT)


def test_fit_rejects_incomplete_fixed_index(spark):
    with pytest.raises(ValueError, match="lacks the values"):
        fit(
            make_furniture_df(spark, [(1, "a"), (2, "b")]),
            SHAPE_BY_HEIGHT,
            fixed_index={"shape": ["a"]},
        )


def test_fit_rejects_too_many_categories_instead_of_truncating(records):
    with pytest.raises(TooManyRowsError, match="categories"):
        fit(records, MIXED_SPEC, TreeSettings(max_categories=20))


def test_training_supports_high_cardinality_feature(spark):
    df = spark.range(60_000).selectExpr(
        "'job ' || id AS job", "string(id % 3 = 0) AS label"
    )
    model = train(df, FeatureSpec(("job",), ("job",)), TreeSettings(max_depth=1))
    assert score(df, model).filter("predicted_label = label").count() == 60_000


def test_one_hot_training_supports_high_cardinality_feature(spark):
    df = spark.range(6000).selectExpr(
        "string(id % 2 * id) AS kind", "string(id % 2) AS label"
    )
    settings = TreeSettings(max_depth=1, one_hot=True, merge_repeats=True)
    model = train(df, FeatureSpec(("kind",), ("kind",)), settings)
    assert score(df, model).filter("predicted_label = label").count() == 6000


@pytest.mark.parametrize("key, n_trees", [("id", 1), ("id", 4), (None, 4)])
def test_model_is_independent_of_partitioning_and_row_order(
    spark, setting, key, n_trees
):
    def train_and_get_nodes(n_partitions):
        df = spark.range(40_000, numPartitions=n_partitions).selectExpr(
            "id",
            "if(id % 3 = 0, 0, pmod(hash(id), 5000)) AS size",
            "string(size % 7) AS kind",
            "string(size + pmod(xxhash64(id), 2000) > 3000) AS label",
        )
        df = df.sortWithinPartitions("id", ascending=n_partitions == 1)
        spec = FeatureSpec(("size", "kind"), ("kind",))
        settings = TreeSettings(4, n_trees=n_trees)
        with setting("spark.sql.shuffle.partitions", str(n_partitions)):
            return train(df, spec, settings, key=key).nodes.to_pylist()

    baseline = train_and_get_nodes(1)
    assert baseline == train_and_get_nodes(13)
    assert n_trees > 1 or sum(baseline[0]["class_counts"]) == 40_000


def test_duplicate_rows_without_key_are_evenly_partitioned(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS size", f"1L AS {REPEATS}"
    )
    partition_ids_df = explode_repeats(df, 90_000).selectExpr(
        "spark_partition_id() AS part"
    )
    sizes = [size for _, size in partition_ids_df.groupBy("part").count().collect()]
    assert sum(sizes) == 90_000 and len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_outliers_do_not_prevent_splits_on_frequent_values(spark):
    df = spark.range(2_000_000).selectExpr(
        "if(id % 20 = 0, 100 + id, id DIV 20 % 45) AS height",
        "string(if(id % 20 = 0, pmod(hash(id), 3), height DIV 15)) AS shape",
    )
    model = train(df, SHAPE_BY_HEIGHT, TreeSettings(merge_repeats=True))
    scored_df = score(df, model, outputs=["leaf_no", "raw_prediction"])
    grouped = scored_df.groupBy("leaf_no", "raw_prediction", "predicted_label", "shape")
    class_counts = grouped.count().collect()
    assert (
        sum(row["count"] for row in class_counts if row.shape == row.predicted_label)
        >= 1_800_000
    )
    for row in class_counts:
        assert row.raw_prediction[model.class_names.index(row.shape)] == row["count"]


def test_saved_model_row_limit_is_configurable(spark, records, setting, out_dir):
    spark.conf.set(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS))
    with setting(MAX_ROWS_SETTING, "5"):
        train(records, MIXED_SPEC).tables.save(out_dir)
        with pytest.raises(TooManyRowsError, match=MAX_ROWS_SETTING):
            load_model(spark, out_dir, "model")
    assert load_model(spark, out_dir, "model").fields == MIXED_SPEC.features


def test_failed_save_can_be_retried(spark, teacher, out_dir):
    tables = teacher.tables(spark)
    failing_tables = replace(
        tables, nodes=tables.nodes.filter("raise_error('made-up failure') IS NULL")
    )
    with pytest.raises(Exception, match="made-up failure"):
        failing_tables.save(out_dir)
    assert not ModelTables.is_saved_in(spark, out_dir)
    tables.save(out_dir)
    assert ReferenceModel.read(out_dir, "random") == teacher
    with pytest.raises(FileExistsError):
        tables.save(out_dir)


@pytest.mark.parametrize(
    "n_quantiles, expected", [(4, [2, 2, 2, 9]), (10, [-1, *[2] * 7, 3.5, 9]), (1, [9])]
)
def test_distributed_and_local_quantiles_match(spark, n_quantiles, expected):
    rows = [("x", 9.0, 1), ("x", 2.0, 7), ("x", -1.0, 1), ("x", 3.5, 1)]
    counts_df = create_literal_dataframe(
        spark, rows, "field_name string, value double, n long"
    )
    assert training_rows.distributed_quantiles(counts_df, n_quantiles) == expected
    assert training_rows.local_quantiles(counts_df.toArrow(), n_quantiles) == expected
