"""Test that forests trained on packed rows match Spark ML node for node, using far less memory."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from treelab import FeatureSpec, TreeSettings, fit
from treelab.operators import forest_rows, training

SPEC = FeatureSpec(
    ("size", "kind", "gain", "town", "flat", "lone", "net-weight"),
    ("kind", "town", "lone"),
)


def records(spark, n_rows, n_classes=2):
    """Generate rows with noisy labels and sparse, constant and partly negative numeric features."""
    return spark.range(n_rows).selectExpr(
        "id",
        "pmod(hash(id), 5000) + 1 AS size",
        "string(pmod(hash(id, 1), 4)) AS kind",
        "if(id % 5 = 0, pmod(hash(id, 2), 900), 0) AS gain",
        "string(pmod(hash(id, 3), 150)) AS town",
        "0 AS flat",
        "'same' AS lone",
        "pmod(hash(id, 4), 9) / 2 - 2 AS `net-weight`",
        "size + gain + 500 * int(kind) + pmod(xxhash64(id), 2000) AS signal",
        f"string(signal DIV 3000 % {n_classes}) AS label",
    )


def assert_same_as_spark_ml(monkeypatch, df, settings, key="id", spec=SPEC):
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassifier, "fit", lambda *_: pytest.fail("rows are not packed")
        )
        actual = fit(df, spec, settings, key=key)
    monkeypatch.setattr(training, "_is_plain_forest", lambda _: False)
    expected = fit(df, spec, settings, key=key)
    assert (
        actual.model("forest").nodes.to_pylist()
        == expected.model("forest").nodes.to_pylist()
    )
    assert actual.importances() == expected.importances()
    return actual, expected


@pytest.mark.parametrize(
    "n_rows, n_classes, settings, key",
    [
        (30_000, 2, TreeSettings(5, 100, n_trees=50), "id"),
        (12_000, 3, TreeSettings(5, n_trees=4, seed=-7), None),
        (20, 2, TreeSettings(8, n_trees=20, seed=2**40), "id"),
        (50, 1, TreeSettings(n_trees=2), "id"),
        (50, 2, TreeSettings(0, n_trees=2), "id"),
    ],
    ids=["two classes", "three classes", "few rows", "one class", "no depth"],
)
def test_forest_matches_spark_ml(spark, monkeypatch, n_rows, n_classes, settings, key):
    monkeypatch.setattr(forest_rows, "BLOCK_ROWS", 1024)
    assert_same_as_spark_ml(
        monkeypatch, records(spark, n_rows, n_classes), settings, key
    )


def test_forest_matches_spark_ml_when_memory_limit_defers_nodes(spark, monkeypatch):
    make_estimator = training._estimator
    monkeypatch.setattr(
        training, "_estimator", lambda *args: make_estimator(*args).setMaxMemoryInMB(1)
    )
    assert_same_as_spark_ml(
        monkeypatch, records(spark, 3000, 3), TreeSettings(4, 900, n_trees=20)
    )


def test_exported_forest_predictions_match_spark_ml(spark, monkeypatch):
    df = records(spark, 300)
    spec = FeatureSpec(("kind", "town"), ("kind", "town"))
    models = assert_same_as_spark_ml(
        monkeypatch, df, TreeSettings(2, n_trees=5), spec=spec
    )
    actual, expected = (
        fitted.as_spark_ml().transform(df).collect() for fitted in models
    )
    assert actual == expected


def test_packed_row_uses_one_byte_per_feature_plus_one_per_tree(spark, monkeypatch):
    sizes, original_persist = [], RDD.persist

    def spy_persist(blocks, level):
        sizes.append(
            blocks.map(lambda block: sum(array.nbytes for array in block)).sum()
        )
        return original_persist(blocks, level)

    monkeypatch.setattr(RDD, "persist", spy_persist)
    fit(
        records(spark, 20_000),
        SPEC.without("town"),
        TreeSettings(1, n_trees=50),
        key="id",
    )
    assert sizes == [20_000 * (6 + 50)]


def test_infinite_feature_value_raises(spark):
    df = spark.range(9).selectExpr(
        "if(id = 0, double('inf'), id) AS size", "id % 2 AS label"
    )
    with pytest.raises(Exception, match="not a finite number"):
        fit(df, FeatureSpec(("size",)), TreeSettings(n_trees=2))


def test_large_table_merges_duplicate_rows_and_matches_spark_ml(spark, monkeypatch):
    row_counts, original_persist = [], RDD.persist

    def spy_persist(blocks, level):
        row_counts.append(blocks.map(lambda block: len(block[0])).sum())
        return original_persist(blocks, level)

    monkeypatch.setattr(RDD, "persist", spy_persist)
    monkeypatch.setattr(forest_rows, "MIN_MERGED_ROWS", 10_000)
    monkeypatch.setattr(forest_rows, "BLOCK_ROWS", 256)
    df = records(spark, 12_000, 3)
    spec = FeatureSpec(("kind", "town"), ("kind", "town"))
    assert_same_as_spark_ml(monkeypatch, df, TreeSettings(3, n_trees=6), spec=spec)
    assert row_counts == [df.select(*spec.columns).distinct().count()]


def test_merge_duplicate_rows_sums_bootstrap_counts_without_overflow(spark):
    labelled = np.array([[1, 3]] * 40_000 + [[0, 2]], np.uint8)
    bootstrap_counts = np.repeat(
        np.array([[1], [0], [3]], np.uint8), len(labelled), axis=1
    )
    blocks = forest_rows.merge_duplicate_rows(
        spark.sparkContext.parallelize([(labelled, bootstrap_counts)] * 2, 3)
    )
    actual = blocks.flatMap(
        lambda block: zip(block[0].tolist(), block[1].T.tolist())
    ).collect()
    assert sorted(actual) == [([0, 2], [2, 0, 6]), ([1, 3], [80_000, 0, 240_000])]


@pytest.mark.parametrize(
    "n_rows, n_classes, key", [(30_000, 2, "id"), (12_000, 3, None), (50, 1, "id")]
)
def test_single_tree_on_large_table_matches_spark_ml(
    spark, monkeypatch, n_rows, n_classes, key
):
    df = records(spark, n_rows, n_classes)
    settings = TreeSettings(5, 42)
    expected = fit(df, SPEC, settings, key=key)
    monkeypatch.setattr(training, "MIN_PACKED_TREE_RECORDS", n_rows)
    monkeypatch.setattr(
        DecisionTreeClassifier, "fit", lambda *_: pytest.fail("not packed")
    )
    actual = fit(df, SPEC, settings, key=key)
    assert (
        actual.model("tree").nodes.to_pylist()
        == expected.model("tree").nodes.to_pylist()
    )
    assert actual.importances() == expected.importances()
