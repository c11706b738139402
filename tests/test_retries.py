"""Test that randomized and partition-dependent operators are deterministic under task retries."""

import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows, collect_tuples
from treelab import FeatureSpec, TreeSettings, train
from treelab.operators.running import running_totals
from treelab.operators.splitting import quota_split

SPEC = FeatureSpec(("size", "kind"), categorical=("kind",))


def inject_task_failures(df):
    """Pass rows through, failing each odd partition's first attempt after its last row."""

    def fail_once(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2:
            raise OSError("a made-up loss of an executor")

    return df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: train(df, SPEC, TreeSettings(max_depth=3, n_trees=20)).tables.nodes,
        lambda df: running_totals(df, ["kind"], ["id"], ["size"]),
        lambda df: quota_split(df, "id", "label", 80, seed=1),
    ],
    ids=["forest", "running totals", "quota split"],
)
def test_task_retries_do_not_change_results(spark, many_tasks, operator):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id",
        "pmod(hash(id), 50) AS size",
        "string(id % 3) AS kind",
        "string(size + pmod(xxhash64(id), 20) > 30) AS label",
    )
    assert_same_rows(
        collect_tuples(operator(inject_task_failures(df))), collect_tuples(operator(df))
    )
