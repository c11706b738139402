import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    make_documents_df,
    folded,
    edge_case_rows,
    inject_task_failures,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples
from treelab.definitions import sql_definition
from treelab.llm import jobs
from treelab.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups


def reference_duplicate_groups(rows, choose, normalise):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalise(text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for index, doc_id in enumerate(ids):
            is_kept = index == ids.index(keep_id)
            yield doc_id, keep_id, len(ids), is_kept, hashlib.sha256(
                text.encode()
            ).digest()


def test_job_matches_sql_definition(spark, data_dir):
    sql = sql_definition("exact_duplicates")
    assert_matches_sql(jobs.exact_duplicates(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    "options, choose, normalise",
    [({}, min, str), ({"keep": "largest", "ignore_case": True}, max, folded)],
)
def test_edge_case_rows_match_reference(spark, options, choose, normalise):
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, edge_case_rows()), **options
    ).drop("text_hash")
    assert_same_rows(
        collect_tuples(groups_df),
        reference_duplicate_groups(edge_case_rows(), choose, normalise),
    )


def test_deep_tree_aggregation_handles_skew_and_task_failures(spark, many_tasks):
    rng = random.Random(2)
    rows = [
        (n - 1500, str(rng.randrange(900)) if n % 3 else "hot") for n in range(3000)
    ]
    docs = inject_task_failures(
        make_documents_df(spark, rows, n_partitions=11).select("doc_id", "text")
    )
    groups_df = exact_duplicate_groups(docs, fan_in=2).drop("text_hash")
    assert_same_rows(
        collect_tuples(groups_df), reference_duplicate_groups(rows, min, str)
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    rows = [(3, "a"), (3, "a"), (3, "b"), (4, "b"), (None, "c"), (5, None), (6, "")]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, "a"), (3, "b"), (None, "c"), (5, None)]
    assert_same_rows(collect_tuples(deduplicated_df.select("doc_id", "text")), expected)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
