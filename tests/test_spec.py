import pytest

from treelab import FeatureSpec, TreeSettings
from treelab.datasets import CENSUS, CENSUS_CORE, CREDIT


def test_dropping_fields_preserves_field_order():
    positions = [CENSUS_CORE.fields.index(name) for name in CENSUS_CORE.features]
    assert positions == [1, 2, 3, 4, 5, 6, 10, 0, 7, 8, 9]
    assert CENSUS_CORE.continuous == (
        "age",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
    )


def test_credit_accounts_have_23_continuous_features():
    assert len(CREDIT.continuous) == len(CREDIT.features) == 23


def test_rejects_unknown_fields():
    with pytest.raises(ValueError, match="unknown fields"):
        CENSUS.without("educaton")
    with pytest.raises(ValueError, match="unknown fields"):
        FeatureSpec(("a",), categorical=("b",))


def test_rejects_label_as_feature():
    with pytest.raises(ValueError, match="repeat"):
        FeatureSpec(("a", "label"))


def test_rejects_merge_repeats_for_forest():
    with pytest.raises(ValueError, match="forest"):
        TreeSettings(n_trees=2, merge_repeats=True)
