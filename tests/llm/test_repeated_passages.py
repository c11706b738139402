import random

import pytest

from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    prose,
    inject_task_failures,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples
from treelab.definitions import sql_definition
from treelab.llm import jobs
from treelab.llm.repeated_passages import difference_cover, remove_repeated_passages


def reference_passage_removal(rows, window):
    def iter_windows(doc_id, words):
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        return ((start, tuple(words[start : start + window])) for start in starts)

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, passage in iter_windows(doc_id, split_words(text)):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, passage in iter_windows(doc_id, words):
            if min_doc_ids[passage] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def assert_removal_matches_reference(docs_df, rows, window=13, **options):
    actual_df = remove_repeated_passages(docs_df, window, **options).drop("removed")
    assert_same_rows(collect_tuples(actual_df), reference_passage_removal(rows, window))


def test_difference_cover_generates_all_residues():
    assert difference_cover(7) == (0, 1, 3)
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 1


def test_job_matches_sql_definition(spark, data_dir):
    sql = sql_definition("repeated_passages")
    assert_matches_sql(jobs.repeated_passages(spark, data_dir), data_dir, sql)


def test_detects_full_window_at_every_offset_and_ignores_shorter_matches(spark):
    rng, rows = random.Random(3), []
    for length in (12, 13):
        for offsets in ((first, second) for first in range(7) for second in range(7)):
            passage = prose(rng, length)
            for offset in offsets:
                padding = [f"own{len(rows)}"]
                rows.append(
                    (
                        len(rows),
                        " ".join(padding * offset + [passage] + padding * (offset % 2)),
                    )
                )
    actual_df = remove_repeated_passages(make_documents_df(spark, rows)).filter(
        "n_removed > 0"
    )
    expected = [(99 + 2 * pair, [(pair % 7, pair % 7 + 13)]) for pair in range(49)]
    assert_same_rows(collect_tuples(actual_df.select("doc_id", "removed")), expected)


@pytest.mark.parametrize("window, period", [(13, 7), (9, 9), (30, 23)])
def test_overlapping_matches_in_many_small_blocks(spark, many_tasks, window, period):
    rng = random.Random(window)
    texts = (rng.choices("ab", [5, 1], k=rng.randrange(90)) for _ in range(150))
    rows = [(rng.randrange(-50, 500), " ".join(words)) for words in texts]
    assert_removal_matches_reference(
        make_documents_df(spark, rows), rows, window, period=period, task_bytes=700
    )


def test_handles_edge_cases_with_task_failures(spark):
    docs_df = inject_task_failures(
        make_documents_df(spark, edge_case_rows()).drop("a.b")
    )
    assert_removal_matches_reference(docs_df, edge_case_rows())


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_handles_input_without_words(spark, rows):
    assert_removal_matches_reference(make_documents_df(spark, rows), rows)


def test_keep_layout_preserves_surrounding_whitespace(spark):
    cases = [
        ("  a b\tc d\n", "  a b\tc d\n"),
        ("\tTitle\n\na b\nc\n  end\u00a0here\r\n", "\tTitle\n\nend\u00a0here\r\n"),
        ("b c d x\x0b\x0ca b c", "x\x0b\x0c"),
        (" \n", " \n"),
        (None, ""),
    ]
    texts, expected = zip(*cases)
    docs_df = make_documents_df(spark, enumerate(texts))
    actual_df = remove_repeated_passages(docs_df, window=3, period=2, keep_layout=True)
    assert dict(collect_tuples(actual_df.select("doc_id", "text"))) == dict(
        enumerate(expected)
    )
