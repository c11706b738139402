"""Joins and running totals give plain results when one key holds most of the rows."""

import random
from collections import Counter

import pytest

from tests.awkward_data import BOUNDARY_IDS
from tests.support import assert_same_rows, collect_tuples
from treelab.operators import joins
from treelab.operators.running import rank_selected_rows, number_rows, running_totals
from treelab.sources.literal_rows import create_literal_dataframe

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    ids = [*BOUNDARY_IDS, *rng.sample(range(100, 1500), 700)]
    keys = ["hot"] * 60 + [None] * 10 + [f"key{i}" for i in range(30)]
    return [(rng.choice(keys), row_id, rng.randint(-9, 9)) for row_id in ids]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return create_literal_dataframe(
        spark, rows, "key string, id bigint, amount int"
    ).repartition(16)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_skew_aware_join_matches_dict_lookup(
    spark, rows, frame, monkeypatch, broadcast_bytes, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lookup = {"hot": 1, None: 2, "key3": 3, "unused": 4}
    lookup_df = create_literal_dataframe(spark, lookup.items(), "key string, fact int")
    expected = [
        (*row, lookup.get(row[0])) for row in rows if how == "left" or row[0] in lookup
    ]
    assert_same_rows(
        collect_tuples(joins.skew_aware_join(frame, lookup_df, ["key"], how)), expected
    )


def test_salting_splits_only_hot_keys(rows, frame):
    salting = joins.Salting.measure(frame, ["key"], n_partitions=8)
    assert {row.key for row in salting.frequent.collect()} == {"hot", None}
    bucket_sizes = Counter(collect_tuples(salting.deal(frame).select("key", "_salt")))
    assert max(bucket_sizes.values()) < len(rows) / 12


def test_running_totals_match_reference(rows, frame):
    expected = []
    for key, row_id, amount in rows:
        group = [row for row in rows if row[0] == key]
        preceding = [row for row in group if row[1] < row_id]
        sums = sum(row[2] for row in preceding), sum(row[2] for row in group)
        expected.append(
            (key, row_id, amount, *sums, max((r[1] for r in preceding), default=None))
        )
    totals_df = running_totals(frame, ["key"], ["id"], sums=["amount"], maxima=["id"])
    assert_same_rows(collect_tuples(totals_df), expected)


def test_number_rows_distributes_hot_key_across_partitions(rows, frame):
    numbered_df = number_rows(frame, ["key"], ["-amount", "id"], "place")
    hot_rows = (
        numbered_df.selectExpr("*", "spark_partition_id() AS task")
        .filter("key = 'hot'")
        .collect()
    )
    sorted_rows = sorted(hot_rows, key=lambda row: (-row.amount, row.id))
    assert [row.place for row in sorted_rows] == list(range(len(hot_rows)))
    assert max(Counter(row.task for row in hot_rows).values()) < len(rows) / 5


def test_selected_rows_are_ranked_within_full_group(rows, frame):
    expected = [
        (key, row_id, amount, sum(row[0] == key and row[1] <= row_id for row in rows))
        for key, row_id, amount in rows
        if amount > 5 or row_id in BOUNDARY_IDS
    ]
    selected_df = frame.filter((frame.amount > 5) | frame.id.isin(list(BOUNDARY_IDS)))
    assert_same_rows(
        collect_tuples(rank_selected_rows(selected_df, frame, ["key"], "id", "place")),
        expected,
    )
