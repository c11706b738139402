"""Test that the forest jobs train on packed rows and match the results of Spark ML's forest."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.support import assert_same_rows, collect_tuples
from treelab import TreeSettings
from treelab.operators import training
from treelab.plans.training import census, surrogates

FOREST = TreeSettings(max_depth=3, max_bins=42, n_trees=5)


@pytest.fixture
def assert_packing_changes_nothing(spark, awkward_dir, monkeypatch):
    def compare(job, **options):
        with monkeypatch.context() as patch:
            patch.setattr(
                RandomForestClassifier, "fit", lambda *_: pytest.fail("not packed")
            )
            packed_result = collect_tuples(job(spark, awkward_dir, **options))
        monkeypatch.setattr(training, "_is_plain_forest", lambda _: False)
        assert packed_result
        assert_same_rows(
            packed_result, collect_tuples(job(spark, awkward_dir, **options))
        )

    return compare


def test_packed_forest_dependence_matches_spark_ml(assert_packing_changes_nothing):
    assert_packing_changes_nothing(census.census_forest_dependence, settings=FOREST)


def test_packed_forest_rules_match_spark_ml(assert_packing_changes_nothing):
    assert_packing_changes_nothing(census.census_forest_rule_text, settings=FOREST)


def test_packed_forest_predictions_match_spark_ml(assert_packing_changes_nothing):
    assert_packing_changes_nothing(census.census_income_forest, settings=FOREST)


def test_packed_forest_surrogate_matches_spark_ml(assert_packing_changes_nothing):
    assert_packing_changes_nothing(
        surrogates.census_forest_surrogate, forest_settings=FOREST
    )
