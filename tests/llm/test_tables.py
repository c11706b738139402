import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, edge_case_rows, split_words
from tests.support import assert_same_rows, collect_tuples
from treelab.llm.components import connected_components
from treelab.llm.documents import word_count
from treelab.llm.tables import TempTableScope, salted_join
from treelab.llm.words import hash_words
from treelab.sources.folders import list_entry_names
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import get_shared_folder


@given(st.lists(st.text("aB\0é \t\n\x0b\x1c ", max_size=60), max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, lengths = hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in split_words(text)]
    assert lengths.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * pos + b"y" + b"x" * (99 - pos) for pos in range(100)]
    assert len(np.unique(hash_words(variants)[0])) == 100


def test_word_count_matches_reference(spark):
    counts_df = make_documents_df(spark, edge_case_rows()).select(
        "doc_id", word_count()
    )
    assert_same_rows(
        collect_tuples(counts_df),
        [(i, len(split_words(text))) for i, text in edge_case_rows()],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, setting, many_tasks, how
):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id % 500) AS key")
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS fact")
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = salted_join(skewed_df, lookup_df, "key", how)
        joined = collect_tuples(joined.selectExpr("*", "spark_partition_id()"))
    assert_same_rows(
        [row[:-1] for row in joined],
        collect_tuples(skewed_df.join(lookup_df, "key", how)),
    )
    assert len({row[-1] for row in joined if row[0] == 0}) > 4


def test_temp_tables_are_cleaned_up_on_error(spark):
    entries_before = set(list_entry_names(spark, get_shared_folder(spark)))
    with pytest.raises(ZeroDivisionError), TempTableScope() as temp_tables:
        assert temp_tables.store(spark.range(5)).count() == 5
        raise ZeroDivisionError
    assert set(list_entry_names(spark, get_shared_folder(spark))) == entries_before


def test_connected_components_on_chain_star_and_ring(spark):
    ring = random.Random(0).sample(range(2000, 2100), 100)
    edges = [(n, n + 1) for n in range(300)] + [(1500, n) for n in range(1000, 1200)]
    edges += [*zip(ring, ring[1:] + ring[:1]), (5000, 5000), (0, 1)]
    with TempTableScope() as temp_tables:
        components_df = connected_components(
            create_literal_dataframe(spark, edges, "node long, other long"), temp_tables
        )
        members = (
            components_df.groupBy("component").agg({"node": "collect_list"}).collect()
        )
    assert sorted(sorted(nodes) for _, nodes in members) == [
        list(range(301)),
        [*range(1000, 1200), 1500],
        sorted(ring),
        [5000],
    ]
