import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
)
from tests.llm.test_classifiers import junk_text
from tests.llm.test_packing import validate_and_count_sequences, reference_pieces
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from treelab.llm.tables import stored
from treelab.sources.folders import list_entry_names
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import get_shared_folder

STAGES = dict(corpus_pipeline.STAGES)
GOOD = range(100, 300)
JUNK = range(300, 360)
COPIES = range(400, 420)
NEAR_COPIES = range(500, 520)


def with_sources(docs):
    return docs.withColumn("source", F.expr("CASE WHEN doc_id % 8 > 0 THEN 'web' END"))


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus of high- and low-quality texts and return its directory.

    The first twenty texts have exact duplicates (ignoring case); the next twenty have near duplicates.
    """
    rng = random.Random(14)
    output_dir = tmp_path_factory.mktemp("planted")
    texts = {n: prose(rng, 200) for n in GOOD} | {n: junk_text(rng, 200) for n in JUNK}
    texts |= {n: texts[n - 300].replace("b", "B", 1) for n in COPIES}
    texts |= {n: apply_random_edits(rng, texts[n - 380], 2) for n in NEAR_COPIES}
    with_sources(make_documents_df(spark, texts.items())).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    label_rows = [(n, int(n in GOOD)) for n in (*GOOD[::2], *JUNK[::2])]
    labels_df = create_literal_dataframe(spark, label_rows, "doc_id long, quality int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, planted_dir):
    docs = input_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, planted_dir))
        assert docs.schema == input_df.schema and docs.subtract(input_df).isEmpty()
        ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in collect_tuples(docs.select("doc_id"))
        )
    assert ids_by_stage["quality"] == [*GOOD, *COPIES, *NEAR_COPIES]
    assert ids_by_stage["exact_dedup"] == [*GOOD[20:], *COPIES, *NEAR_COPIES]
    assert ids_by_stage["near_dedup"] == [*GOOD[20:], *COPIES]
    sample_counts = Counter(ids_by_stage["mixing"])
    assert {sample_counts[n] for n in ids_by_stage["near_dedup"] if n % 8} == {0, 1}
    assert min(sample_counts[n] for n in ids_by_stage["near_dedup"] if n % 8 == 0) == 2

    n_tables = len(list_entry_names(spark, get_shared_folder(spark)))
    packed_rows = collect_dicts(
        corpus_pipeline.run(spark, planted_dir).withColumn("ids", F.crc32("ids"))
    )
    assert len(list_entry_names(spark, get_shared_folder(spark))) == n_tables + 1
    expected = reference_pieces(collect_tuples(docs.select("doc_id", "text")))
    assert_same_rows([list(row.values())[:5] for row in packed_rows], expected)
    validate_and_count_sequences(packed_rows, 2048)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted_dir, name):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    assert STAGES[name](spark, docs.filter("false"), planted_dir).count() == 0
    docs = docs.union(with_sources(make_documents_df(spark, edge_case_rows())))
    result_df = stored(STAGES[name](spark, docs, planted_dir))
    assert not result_df.filter("doc_id IS NULL").isEmpty()
    assert name == "packing" or result_df.subtract(docs).isEmpty()


def test_quality_stage_classifies_unlabelled_documents(spark, planted_dir):
    rng = random.Random(18)
    rows = [(1000 + n, (junk_text if n % 2 else prose)(rng, 200)) for n in range(10)]
    filtered_df = STAGES["quality"](spark, make_documents_df(spark, rows), planted_dir)
    assert_same_rows(collect_tuples(filtered_df.select("doc_id", "text")), rows[::2])
