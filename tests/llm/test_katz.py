import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    folded,
    edge_case_rows,
    prose,
    inject_task_failures,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from treelab.llm import jobs, ngrams
from treelab.llm.katz import good_turing_discounts, score_documents, train_katz
from treelab.llm.katz_store import load_katz, save_katz

START = ("start",)
END = ("end",)
UNSEEN = ("unseen",)
WORD_IDS = st.sampled_from(
    [0, 1, 2, 254, 255, 256, 65534, 65535, 65536, 2**32 - 2, 2**33]
)
TRIGRAMS = st.lists(st.tuples(WORD_IDS, WORD_IDS, WORD_IDS))


class ReferenceKatz:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.n_with_count = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            self.n_with_count[len(context)].update(counts.values())
        self.words = self.followers[()]
        self.n_tokens = self.words.total()
        n_singletons = self.n_with_count[0][1]
        n_doubletons = self.n_with_count[0][2]
        self.n_unseen = max(
            n_singletons * (n_singletons - 1) // (2 * n_doubletons + 2), 1
        )
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_words(folded(text)) + [END]
        for i in range(self.order - 1, len(tokens)):
            yield tuple(tokens[i - self.order + 1 : i]), tokens[i]

    def discount(self, context, count):
        n = self.n_with_count[len(context)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return 1
        correction = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return ratio if 0 < ratio < 1 else 1

    def seen(self, context):
        counts = self.followers[context]
        discounted_counts = {
            word: count * self.discount(context, count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def backoff(self, context):
        seen_probs = self.seen(context)
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / self.n_unseen
        )
        return self.backoff(context) * lower_order_prob

    def scores(self, text):
        events = list(self.events(text))
        counts = [self.words[word] for _, word in events]
        total = self.n_tokens + 0.5 * (len(self.words) + 1)
        base_score = math.fsum(math.log10((count + 0.5) / total) for count in counts)
        score = math.fsum(math.log10(self.probability(*event)) for event in events)
        return len(events), sum(map(bool, counts)), base_score, score


def as_array(trigrams):
    return np.array(trigrams, dtype=np.int64).reshape(-1, 3).T


@given(TRIGRAMS, TRIGRAMS)
def test_ngram_sorting_packing_and_lookup(trigrams, queries):
    expected = sorted(set(trigrams))
    unique_ngrams, inverse_indices = ngrams.distinct(as_array(trigrams))
    assert [expected[index] for index in inverse_indices] == trigrams
    decoded = ngrams.delta_decode(
        ngrams.unpack(ngrams.pack(ngrams.delta_encode(unique_ngrams)))
    )
    assert list(zip(*decoded.tolist())) == expected
    indices = ngrams.NgramIndex(unique_ngrams).find(as_array(queries + trigrams))
    assert indices.tolist() == [
        expected.index(g) if g in expected else -1 for g in queries + trigrams
    ]


def test_total_discounted_mass_equals_singleton_count():
    counts_of_counts = np.array([1000, 300, 150, 90, 60, 40])
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[0] == pytest.approx((0.6 - 0.24) / 0.76)
    assert (
        counts_of_counts * np.arange(1, 7) * (1 - discounts)
    ).sum() == pytest.approx(1000)
    assert good_turing_discounts([0, 5, 0, 0, 0, 0]).tolist() == [1] * 6


def test_reference_model_distributions_sum_to_one():
    rng = random.Random(10)
    model = ReferenceKatz(
        [prose(rng, 30) for _ in range(60)] + ["never any other"] * 9, 3
    )
    for context in [
        *rng.sample(list(model.followers), 40),
        ("never", "any"),
        ("x", "ba"),
        (),
    ]:
        seen_mass = sum(model.probability(context, word) for word in model.words)
        assert seen_mass + model.n_unseen * model.probability(
            context, UNSEEN
        ) == pytest.approx(1)


def test_job_matches_reference_model_and_beats_unigram_baseline(
    spark, data_dir, out_dir, sample_rows
):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in sample_rows
    }
    reference = ReferenceKatz(
        [text for doc_id, text in sample_rows if not is_held_out[doc_id]], 3
    )
    scored_df = jobs.katz_scores(spark, data_dir, model_dir=out_dir)
    assert (
        load_katz(spark, out_dir).vocabulary.n_tokens == scored_df.first().train_tokens
    )
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    expected = [
        (i, is_held_out[i], reference.n_tokens, *reference.scores(text))
        for i, text in sample_rows
    ]
    assert_same_rows(collect_tuples(scored_df.select(*columns)), expected)
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in collect_dicts(scored_df.filter("held_out"))
        )
        > 0
    )


@pytest.mark.parametrize("order, task_tokens, n_steps", [(1, 3000, 3), (4, 6000, 2)])
def test_handles_edge_cases_skew_and_task_failures_with_small_partitions(
    spark, out_dir, order, task_tokens, n_steps
):
    rng = random.Random(order)
    skewed_rows = [
        (n, " ".join(f"of the {prose(rng, 1)}" for _ in range(40)))
        for n in range(100, 300)
    ]
    train_rows = edge_case_rows()[::2] + skewed_rows[:150]
    rows = edge_case_rows() + skewed_rows
    docs = inject_task_failures(make_documents_df(spark, train_rows).drop("a.b"))
    save_katz(train_katz(docs, order, task_tokens), out_dir)
    loaded_model = load_katz(spark, out_dir)
    assert len(loaded_model.vocabulary.layout.spans) == n_steps
    scored_df = score_documents(make_documents_df(spark, rows), loaded_model)
    reference = ReferenceKatz([text for _, text in train_rows], order)
    assert_same_rows(
        collect_tuples(scored_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_handles_empty_input(spark):
    model = train_katz(make_documents_df(spark, []), order=2)
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    assert collect_tuples(
        score_documents(make_documents_df(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0, 0)]
