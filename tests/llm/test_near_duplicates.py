import random
from collections import Counter, defaultdict
from functools import reduce
from operator import or_

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    folded,
    edge_case_rows,
    prose,
    inject_task_failures,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples
from treelab.llm import bag_minhash, jobs
from treelab.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from treelab.llm.outside_overlap import cross_component_overlap
from treelab.sources.literal_rows import create_literal_dataframe


def plain_bag(text):
    words = split_words(folded(text))
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_similarity(left, right):
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)


def reference_clusters(rows):
    """Cluster documents by brute force, comparing every pair that shares a shingle."""
    bags = [plain_bag(text) for _, text in rows]
    inverted_index = defaultdict(list)
    clusters = [{i} for i in range(len(rows))]
    for i, bag in enumerate(bags):
        for j in {j for shingle in bag for j in inverted_index[shingle]} - clusters[i]:
            if reference_similarity(bag, bags[j]) >= 0.8:
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
        for shingle in bag:
            inverted_index[shingle].append(i)
    for i, members in enumerate(clusters):
        representative = min(
            members, key=lambda m: (rows[m][0] is None, rows[m][0] or 0, m)
        )
        yield rows[i][0], rows[representative][0], len(members), i == representative


def assert_clusters_match_reference(docs_df, rows, **settings):
    actual_df = near_duplicate_clusters(
        docs_df, NearDuplicateSettings(**settings)
    ).drop("text_hash")
    assert_same_rows(collect_tuples(actual_df), reference_clusters(rows))


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [2]),
        ([3, 0], [4, 1]),
        ([1000, 5, 7], [700, 6, 0]),
        ([1] * 90 + [0] * 10, [1] * 100),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    samples = np.sort(
        np.random.default_rng(7).integers(2**64, size=(200, len(first)), dtype="u8")
    )
    left, right = (
        bag_minhash.compute_signatures(
            [np.repeat(shingles, counts) for shingles in samples], 160
        )
        for counts in (first, second)
    )
    match_rates = (left == right).mean(axis=1)
    expected_std = (expected * (1 - expected) / 160) ** 0.5
    assert match_rates.mean() == pytest.approx(
        expected, abs=4 * expected_std / 200**0.5
    )
    assert match_rates.std() == pytest.approx(expected_std, rel=0.25)


def test_signatures_are_independent_of_batching():
    texts = [(text or "").encode() for _, text in edge_case_rows()]
    batched = bag_minhash.compute_signatures(bag_minhash.shingle_bags(texts, 5), 40)
    individual = [
        bag_minhash.compute_signatures(bag_minhash.shingle_bags([text], 5), 40)
        for text in texts
    ]
    assert np.array_equal(batched, np.vstack(individual))


def test_pairwise_jaccard_matches_reference():
    rng = random.Random(8)
    texts = [" ".join(rng.choices("aAb", k=rng.randrange(60))) for _ in range(30)]
    bags = bag_minhash.shingle_bags([text.encode() for text in texts], 5)
    expected = [
        [reference_similarity(plain_bag(a), plain_bag(b)) for a in texts] for b in texts
    ]
    assert bag_minhash.pairwise_jaccard(bags).tolist() == expected


def test_cross_component_overlap_matches_reference(spark):
    rng = random.Random(15)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(70))) for _ in range(30)]
    texts += ["a " * 50] * 2
    bags = bag_minhash.shingle_bags([text.encode() for text in texts], 5)
    rows = [(node, node // 3, bag.tobytes()) for node, bag in enumerate(bags)]
    expected = []
    for node, node_bag in enumerate(map(plain_bag, texts)):
        other_bags = (
            plain_bag(text) for i, text in enumerate(texts) if i // 3 != node // 3
        )
        expected.append(
            (node, (node_bag & reduce(or_, other_bags)).total() / node_bag.total())
        )
    overlap_df = cross_component_overlap(
        create_literal_dataframe(spark, rows, "node long, component long, bag binary"),
        5,
    )
    assert_same_rows(collect_tuples(overlap_df), expected)


def test_job_matches_brute_force(spark, data_dir, sample_rows):
    assert_same_rows(
        collect_tuples(jobs.near_duplicates(spark, data_dir)),
        reference_clusters(sample_rows),
    )


def test_oversized_buckets_do_not_miss_duplicates(spark):
    rng = random.Random(9)
    base_text = prose(rng, 150)
    boilerplate = prose(rng, 80)
    chained_text = prose(rng, 150)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:60]]
    for _ in range(60):
        text = f"{boilerplate} {prose(rng, 30)}"
        texts += [text, apply_random_edits(rng, text, 2)]
        texts.append(chained_text := apply_random_edits(rng, chained_text, 2))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs_df = inject_task_failures(
        make_documents_df(spark, rows).select("doc_id", "text")
    )
    assert_clusters_match_reference(docs_df, rows, block_nodes=8)


def test_deduplication_uses_shingle_counts_and_inclusive_threshold(spark):
    rows = [(1, "la " * 104), (2, "la " * 84), (3, "la " * 67), (3, "la " * 67)]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")), [rows[0], rows[2]]
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_clusters_match_reference(make_documents_df(spark, rows), rows)
