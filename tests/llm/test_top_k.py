import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import inject_task_failures
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples
from treelab.definitions import sql_definition
from treelab.llm import jobs, top_k
from treelab.sources.literal_rows import create_literal_dataframe


def make_vectors_df(spark, rows):
    extra_columns = {
        name: F.lit("extra") for name in ("norm", "row_no", "low", "score", "rank")
    }
    return create_literal_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    ).withColumns(extra_columns)


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = (row for row in candidates if row[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in others
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_job_matches_sql_definition(spark, data_dir):
    sql = sql_definition("top_inner_products")
    assert_matches_sql(jobs.top_inner_products(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("largest", [1, 2**28], ids=["many ties", "beyond doubles"])
def test_matches_reference_with_small_blocks_and_task_failures(
    spark, many_tasks, monkeypatch, largest
):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 25)
    rng = random.Random(4)
    rows = [(i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(240)]
    rows += [(i, rows[0][1]) for i in range(240, 360)]
    candidates_df = inject_task_failures(make_vectors_df(spark, rows).repartition(4))
    actual_df = top_k.top_k(make_vectors_df(spark, rows[::6]), candidates_df, 7)
    assert_same_rows(collect_tuples(actual_df), reference_top_k(rows[::6], rows, 7))


def test_handles_edge_case_embeddings(spark, tmp_path):
    valid = [
        (0, [0.5, -0.25]),
        (1, [-0.0001, 1.0]),
        (1, [-0.0001, 1.0]),
        (2, []),
        (100, [2.0]),
    ]
    invalid = [
        (None, [1.0]),
        (3, None),
        (4, [None, 1.0]),
        (200, [math.nan]),
        (5, [-math.inf]),
    ]
    rows = [*valid, *invalid, (6, [3e38])]
    embeddings_df = create_literal_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in valid
    ]
    expected = reference_top_k([quantized[0], quantized[-1]], quantized, 10)
    assert_same_rows(
        collect_tuples(jobs.top_inner_products(spark, str(tmp_path))), expected
    )


@pytest.mark.parametrize("candidates", [[], [(1, [3])]], ids=["none", "only itself"])
def test_query_without_candidates_returns_no_rows(spark, candidates):
    assert (
        top_k.top_k(
            make_vectors_df(spark, [(1, [3])]), make_vectors_df(spark, candidates), 3
        ).count()
        == 0
    )


def test_empty_query_set_returns_no_rows(spark):
    assert (
        top_k.top_k(
            make_vectors_df(spark, []), make_vectors_df(spark, [(1, [3])]), 3
        ).count()
        == 0
    )
