from bisect import bisect_left, bisect_right

import pytest

from tests.support import cleaned_census, collect_tuples
from treelab import FeatureSpec
from treelab.datasets import CENSUS
from treelab.operators.profiling import bin_edges, estimate_cardinality
from treelab.plans.preparation import profiles


def assert_approx_quantiles(edges, values, n_bins):
    values = sorted(value for value in values if value is not None)
    edges = sorted(edges, key=lambda row: row.edge_no)
    assert [row.edge_no for row in edges] == list(range(1, n_bins))
    assert [row.edge for row in edges] == sorted(row.edge for row in edges)
    for row in edges:
        low_rank = bisect_left(values, row.edge)
        high_rank = bisect_right(values, row.edge)
        target = row.edge_no * len(values) / n_bins
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values)
        assert (
            low_rank < high_rank
            and low_rank <= target + tolerance
            and high_rank >= target - tolerance
        )


@pytest.fixture(scope="module")
def many_values(spark):
    """Return more values than a sketch can store exactly, with one value in a third of the rows."""
    return spark.range(400_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 7D, double(hash(id))) AS spread", "double(NULL) AS blank"
    )


def test_census_bin_edges_approximate_quantiles(spark, awkward_dir):
    edges = profiles.census_bin_edges_approx(spark, awkward_dir).collect()
    records = cleaned_census(awkward_dir, "train")
    for field in CENSUS.continuous:
        field_edges = [row for row in edges if row.field_name == field]
        assert_approx_quantiles(field_edges, [record[field] for record in records], 42)


def test_bin_edges_stay_within_tolerance_beyond_sketch_capacity(many_values):
    edges = bin_edges(many_values, ["spread", "blank"], 42).collect()
    assert_approx_quantiles(edges, many_values.toArrow()["spread"].to_pylist(), 42)


def test_cardinality_stays_within_tolerance_beyond_sketch_capacity(many_values):
    spread, blank = estimate_cardinality(
        many_values, FeatureSpec(("spread", "blank"))
    ).collect()
    assert spread.approx_distinct == pytest.approx(
        many_values.distinct().count(), rel=0.03
    )
    assert blank == ("blank", "continuous", 0, 0)


def test_warns_when_category_count_exceeds_max_bins(spark, awkward_dir, caplog):
    estimates = profiles.census_cardinality_approx(
        spark, awkward_dir, max_bins=10
    ).collect()
    records = cleaned_census(awkward_dir, "train")
    assert [row.field_name for row in estimates] == list(CENSUS.fields)
    for name, kind, n_values, n_distinct in estimates:
        values = [record[name] for record in records if record[name] is not None]
        assert n_values == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert (f"{name} has about" in caplog.text) == (
            kind == "categorical" and n_distinct > 10
        )


def test_ages_are_sorted_ascending_with_nulls_first(spark, awkward_dir):
    ages = [
        age for age, _ in collect_tuples(profiles.census_age_counts(spark, awkward_dir))
    ]
    assert ages == [None, *sorted(ages[1:])]
