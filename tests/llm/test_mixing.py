import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    inject_task_failures,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from treelab.llm import jobs
from treelab.llm.mixing import MixSettings, mix_documents, mix_sources, solve_exponent


@pytest.fixture
def records(spark):
    return spark.range(12_000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 11600 THEN 'books' END AS source",
        "1 + pmod(hash(id), 40) AS tokens",
    )


def run_mix(df, **settings):
    columns = F.col("source"), F.col("tokens"), F.col("id")
    mixed_df = mix_sources(df, *columns, MixSettings(**settings))
    return mixed_df.select("record.*", "*").drop("record")


def tokens_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row["n_tokens"]
    return totals


def entropy(counts):
    return -sum(n / sum(counts) * math.log2(n / sum(counts)) for n in counts)


def test_solve_exponent_matches_hand_computed_values():
    size_histogram = {900: 1, 100: 1}
    sqrt_settings = MixSettings(target_entropy=entropy([3, 1]))
    assert solve_exponent(size_histogram, 1000, sqrt_settings) == pytest.approx(0.5)
    capped_settings = MixSettings(evenness=1, max_epochs=2.5)
    assert solve_exponent(size_histogram, 1000, capped_settings) == pytest.approx(0.5)
    assert solve_exponent(size_histogram, 1000, MixSettings(target_entropy=0)) == 1
    assert solve_exponent(
        size_histogram, 100, MixSettings(target_entropy=9)
    ) == pytest.approx(0)
    with pytest.raises(ValueError, match="more than 4.0 epochs"):
        solve_exponent(size_histogram, 4001, MixSettings())


def test_mix_meets_target_entropy_and_samples_full_epochs_first(records, many_tasks):
    mixed_rows = collect_dicts(run_mix(records, target_entropy=1.25))
    totals = tokens_by_source(mixed_rows)
    token_budget = records.select(F.sum("tokens")).first()[0]
    assert entropy(totals.values()) == pytest.approx(1.25, abs=1e-3)
    rows_by_source = defaultdict(list)
    for row in sorted(mixed_rows, key=lambda row: row["token_offset"]):
        rows_by_source[row["source"]].append(row)
    for source, n_records in {"web": 9000, "books": 2600, None: 400}.items():
        source_rows = rows_by_source[source]
        assert abs(totals[source] - source_rows[0]["weight"] * token_budget) <= 20.5
        assert [row["epoch"] for row in source_rows] == [
            n // n_records for n in range(len(source_rows))
        ]
        assert len({(row["id"], row["epoch"]) for row in source_rows}) == len(
            source_rows
        )
        end_offsets = [row["token_offset"] + row["n_tokens"] for row in source_rows]
        assert [row["token_offset"] for row in source_rows] == [0, *end_offsets[:-1]]
    ids = [row["id"] for row in rows_by_source[None]]
    assert ids[:400] != ids[400:800]
    early_totals = tokens_by_source(row for row in mixed_rows if row["progress"] < 0.1)
    assert entropy(early_totals.values()) == pytest.approx(1.25, abs=0.01)


def test_respects_max_epochs_regardless_of_partitioning_and_task_failures(records):
    mixed_rows = collect_tuples(
        run_mix(inject_task_failures(records), evenness=1, max_epochs=2)
    )
    assert max(Counter(row[0] for row in mixed_rows).values()) == 2
    assert_same_rows(
        collect_tuples(run_mix(records.repartition(7), evenness=1, max_epochs=2)),
        mixed_rows,
    )


def test_single_source_edge_case_rows_are_sampled_exactly_once(spark):
    docs = make_documents_df(spark, edge_case_rows()).withColumn(
        "source", F.lit(None).cast("string")
    )
    assert_same_rows(
        collect_tuples(mix_documents(docs).select("record.*")), collect_tuples(docs)
    )


def test_handles_empty_input(spark):
    assert (
        mix_documents(
            make_documents_df(spark, []).withColumn("source", F.lit("web"))
        ).count()
        == 0
    )


def test_job_preserves_corpus_token_count(spark, data_dir, sample_rows):
    token_counts = {doc_id: len(split_words(text)) + 1 for doc_id, text in sample_rows}
    mixed_rows = collect_dicts(jobs.temperature_mix(spark, data_dir))
    assert all(row["n_tokens"] == token_counts[row["doc_id"]] for row in mixed_rows)
    assert tokens_by_source(mixed_rows).total() == pytest.approx(
        sum(token_counts.values()), rel=0.03
    )
