import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df, edge_case_rows, inject_task_failures
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from treelab.llm import jobs, sharding


def shard_sizes(rows):
    """Assert that each shard's slots are contiguous, and return the total size per shard."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    for members in rows_by_shard.values():
        assert sorted(row["slot"] for row in members) == list(range(len(members)))
    return {
        shard: sum(row["size"] for row in members)
        for shard, members in rows_by_shard.items()
    }


def run_sharding(df, n_shards):
    sharded_df = sharding.assign_shards(
        df, n_shards, F.col("size"), F.col("family"), F.col("id")
    )
    return sharded_df.select("record.*", "shard", "slot")


def assert_balanced(rows, n_shards):
    sizes = shard_sizes(rows)
    mean = sum(sizes.values()) / n_shards
    tolerance = max(0.005 * mean, *(row["size"] for row in rows))
    assert set(sizes) == set(range(n_shards))
    assert all(abs(size - mean) <= tolerance for size in sizes.values())


def test_job_balances_shards_by_byte_size(spark, data_dir, sample_rows):
    sharded_df = jobs.balanced_shards(spark, data_dir)
    expected = [
        (i, len(t.encode()) + 8, zlib.crc32(t.encode()), "bytes")
        for i, t in sample_rows
    ]
    assert_same_rows(
        collect_tuples(sharded_df.select("doc_id", "size", "text_crc32", "law")),
        expected,
    )
    assert_balanced(collect_dicts(sharded_df), 24)


def test_splits_hot_family_and_colocates_small_families(spark, many_tasks):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id div 4) AS family",
        "1 + pmod(hash(id), 100) AS size",
    )
    rows = collect_dicts(run_sharding(inject_task_failures(df), 12))
    assert_balanced(rows, 12)
    small_family_shards = [
        (row["family"], row["shard"]) for row in rows if row["family"] >= 0
    ]
    assert len(set(small_family_shards)) == len(dict(small_family_shards))
    repartitioned_rows = collect_dicts(run_sharding(df.repartition(5), 12))
    assert_same_rows(map(dict.values, repartitioned_rows), map(dict.values, rows))


def test_balances_identical_rows_with_small_range_limit(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_RANGE_ROWS", 50)
    df = spark.range(4000).selectExpr(
        "int(NULL) AS id", "'same' AS family", "8 AS size"
    )
    assert_balanced(collect_dicts(run_sharding(df, 5)), 5)


def test_write_shards_preserves_edge_case_rows(spark, out_dir):
    rng = random.Random(5)
    docs_df = make_documents_df(
        spark, edge_case_rows() + [(i, "t" * rng.randrange(9999)) for i in range(99)]
    )
    sharding.write_shards(docs_df, out_dir, 4)
    written_df = spark.read.parquet(out_dir)
    assert_same_rows(
        collect_tuples(written_df.select("record.*")), collect_tuples(docs_df)
    )
    assert set(shard_sizes(collect_dicts(written_df.withColumn("size", F.lit(1))))) <= {
        0,
        1,
        2,
        3,
    }


def test_handles_empty_input(spark):
    df = spark.range(0).selectExpr("id", "id AS family", "id AS size")
    assert run_sharding(df, 3).count() == 0
