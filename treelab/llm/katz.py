"""An n-gram language model with Katz backoff (Katz, 1987), for scoring text likelihood.

    P(word | context) = discounted count / context count                  if the n-gram was seen
                      = backoff(context) * P(word | shorter context)      otherwise

Counts up to `MAX_DISCOUNTED_COUNT` get Good-Turing discounting. Each backoff weight redistributes
exactly its context's leftover mass, so every distribution sums to one. At the unigram level, that
mass is divided by the estimated number of out-of-vocabulary words. No n-grams are pruned.

Text is tokenized into ASCII-lowercased words plus one end token. Words are identified by 63-bit
fingerprints. All model tables are partitioned and are never collected on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.llm import ngrams
from treelab.llm.arrays import offsets, take_unchecked, run_ids, run_starts
from treelab.llm.documents import select_id_and_text
from treelab.llm.ngram_tables import (
    LookupFn,
    NgramPartitioner,
    NgramTable,
    count_ngrams,
    lookup_ngrams,
    read_counts,
)
from treelab.llm.tables import TempTableScope, stored
from treelab.llm.tasks import (
    ColumnBatch,
    Record,
    rows_to_columns,
    map_partitions,
    iter_text_blocks,
)
from treelab.llm.words import hash_words

MAX_DISCOUNTED_COUNT = 5
TOKENS_PER_TASK = 1_500_000
BYTES_PER_TOKEN = 6.5
MIN_PARTITIONS = 8

# Target minimum tokens per shuffle packet, which limits how many packets a task sends.
TOKENS_PER_PACKET = 3000

# A context is treated as skewed and split once it would fill this fraction of a partition.
SKEW_THRESHOLD_FRACTION = 1 / 8

# Split contexts and frequent words (those with the smallest ids) go to every task, so cap both.
MAX_SPLIT_CONTEXTS = 2**20
MAX_FREQUENT_WORDS = 2**16

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.5

_END_FINGERPRINT = 0
_START, _UNKNOWN, _FIRST_WORD = range(3)

_BLOCK_SCHEMA = (
    "doc_ids array<long>, teaches array<boolean>, n_tokens array<long>, tokens binary"
)
_WORD_BLOCK_SCHEMA = f"{_BLOCK_SCHEMA}, words binary"
_TOKEN_BLOCK_SCHEMA = (
    f"{_BLOCK_SCHEMA}, part long, n_open array<long>, open_grams binary, "
    "n_known array<long>, base_score array<double>, score array<double>"
)
_WEIGHTED_PARTITION_SCHEMA = (
    "part long, entries binary, weights binary, backoffs binary, "
    "split_sums array<struct<place: long, total: double, freed: double, shorter: double>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Counts and ids of the `size` distinct words in `n_tokens` training tokens.

    `head` lists the most frequent words, which get the smallest ids.
    """

    rows: DataFrame
    layout: NgramPartitioner
    n_tokens: int
    size: int
    n_unseen: int
    head: np.ndarray

    @property
    def table(self) -> NgramTable:
        make_lookup = partial(_make_vocabulary_lookup, self.layout.n_parts, self.head)
        return NgramTable(self.rows, self.layout, make_lookup, n_values=2)


@dataclass(frozen=True)
class NgramLevel:
    """N-gram counts and context backoff weights for one order.

    Split contexts span partitions, so `split_sums` holds the global sums needed for their weights.
    """

    rows: DataFrame
    layout: NgramPartitioner
    discounts: np.ndarray
    split_sums: np.ndarray

    @property
    def table(self) -> NgramTable:
        make_lookup = partial(
            _make_partition_lookup, self.layout, self.discounts, self.split_sums
        )
        return NgramTable(self.rows, self.layout, make_lookup)


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary and one level per n-gram order, starting with unigrams."""

    vocabulary: Vocabulary
    levels: tuple[NgramLevel, ...]
    task_tokens: int


def train_katz(
    docs: DataFrame, order: int = 3, task_tokens: int = TOKENS_PER_TASK
) -> KatzModel:
    """Train a model on all tokens in `docs`, including those in duplicate rows.

    Tables are written to the shared directory. A task processes about `task_tokens` tokens at once,
    at roughly 150 bytes each. Task size doesn't affect results, but larger tasks need fewer shuffles.
    """
    with TempTableScope() as scratch:
        return _train(docs, F.lit(True), order, task_tokens, scratch)[0]


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute the log10 probability of each row's full text.

    Returns `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `score`, and `base_score`, the
    unigram score with additive `BASELINE_SMOOTHING` and one unknown word. Null or empty text is
    scored as a single end token. A model trained on an empty corpus returns 0 for both scores.
    """
    with TempTableScope() as scratch:
        word_blocks = scratch.store(
            _build_word_blocks(docs, F.lit(False), model.task_tokens)
        )
        return _score(
            _build_token_blocks(word_blocks, model.vocabulary, scratch), model, scratch
        )


def train_and_score(
    docs: DataFrame,
    is_train: Column,
    order: int = 3,
    task_tokens: int = TOKENS_PER_TASK,
) -> tuple[KatzModel, DataFrame]:
    """Train on rows where `is_train` is true and score all rows, reading `docs` only once."""
    with TempTableScope() as scratch:
        model, blocks = _train(docs, is_train, order, task_tokens, scratch)
        return model, _score(blocks, model, scratch)


def good_turing_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Compute discount ratios for counts 1 to k + 1 from the number of n-grams with each count.

    Counts above k are not discounted, nor is any count whose estimated ratio is outside (0, 1).
    """
    count_freqs, counts = np.array(count_freqs, dtype=float), np.arange(
        1, len(count_freqs) + 1
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = counts[-1] * count_freqs[-1] / count_freqs[0]
        turing_ratios = counts[1:] * count_freqs[1:] / (counts[:-1] * count_freqs[:-1])
        ratios = (turing_ratios - correction) / (1 - correction)
    return np.append(np.where((ratios > 0) & (ratios < 1), ratios, 1.0), 1.0)


def _train(
    docs: DataFrame,
    is_train: Column,
    order: int,
    task_tokens: int,
    scratch: TempTableScope,
) -> tuple[KatzModel, DataFrame]:
    """Return the trained model and all of `docs` encoded as blocks of word ids."""
    if order < 1:
        raise ValueError("order must be at least 1")
    word_blocks = scratch.store(_build_word_blocks(docs, is_train, task_tokens))
    train_docs = word_blocks.selectExpr("inline(arrays_zip(teaches, n_tokens))").filter(
        "teaches"
    )
    n_docs, n_tokens = train_docs.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    n_parts = max(math.ceil(n_tokens / task_tokens), MIN_PARTITIONS)
    layout = NgramPartitioner.of_words(
        n_parts, max(task_tokens // TOKENS_PER_PACKET, 4)
    )
    levels = []
    vocabulary = _build_vocabulary(word_blocks, n_tokens, layout)
    blocks = _build_token_blocks(word_blocks, vocabulary, scratch)
    skew_threshold = (
        math.floor(
            n_tokens * max(SKEW_THRESHOLD_FRACTION / n_parts, 1 / MAX_SPLIT_CONTEXTS)
        )
        + 1
    )
    for length in range(1, order + 1):
        source = blocks, partial(_count_training_ngrams, length)
        if length == 1:
            source = vocabulary.rows, partial(
                _counts_by_word_id, n_parts, vocabulary.head
            )
        counts = scratch.store(
            count_ngrams(*source, layout, MAX_DISCOUNTED_COUNT + 1, skew_threshold)
        )
        levels.append(
            _build_smoothed_level(counts, layout, levels[-1] if levels else None)
        )
        if length < order:
            layout = _next_partitioner(counts, layout, n_docs, skew_threshold)
        scratch.release(counts)
    return KatzModel(vocabulary, tuple(levels), task_tokens), blocks


def _score(blocks: DataFrame, model: KatzModel, scratch: TempTableScope) -> DataFrame:
    blocks = _back_off(blocks, model.levels, model.vocabulary.n_unseen, scratch)
    columns = (
        F.col("doc_ids").alias("doc_id"),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    return stored(blocks.select(F.inline(F.arrays_zip(*columns))))


def _back_off(
    blocks: DataFrame,
    levels: Sequence[NgramLevel],
    n_unseen: int,
    scratch: TempTableScope,
) -> DataFrame:
    """Score pending tokens at the highest order, recursing to lower orders for unseen n-grams."""
    if not levels:
        return blocks
    *lower_levels, top_level = levels
    update_scores = partial(_apply_factors, 1.0 if lower_levels else 1 / n_unseen)
    get_ngrams = partial(_unscored_ngrams, len(levels))
    updated = lookup_ngrams(
        blocks,
        get_ngrams,
        top_level.table,
        update_scores,
        _TOKEN_BLOCK_SCHEMA,
        scratch.store,
    )
    scratch.release(blocks)
    return _back_off(updated, lower_levels, n_unseen, scratch)


def _apply_factors(
    unseen_share: float, block: Record, grams: np.ndarray, answers: np.ndarray
) -> ColumnBatch:
    """Add one level's log10 factors to the scores. Only tokens that back off remain pending."""
    bounds = offsets(block["n_open"])
    backoff_indices = np.flatnonzero(answers < 0)
    answers[backoff_indices] *= -unseen_share
    score = np.array(block["score"])
    has_pending = np.diff(bounds) > 0
    score[has_pending] += np.add.reduceat(np.log10(answers), bounds[:-1][has_pending])
    block |= {
        "score": score,
        "n_open": np.diff(backoff_indices.searchsorted(bounds)),
        "open_grams": ngrams.pack(take_unchecked(grams[1:], backoff_indices)),
        "tokens": None,
    }
    return rows_to_columns(block)


def _unscored_ngrams(length: int, block: Record) -> np.ndarray:
    """Return the n-gram ending at each pending token, left-padding texts with start tokens."""
    if block["tokens"] is None:
        return ngrams.unpack(block["open_grams"])
    grams = ngrams.unpack(block["tokens"]).repeat(length, axis=0)
    for position in reversed(range(length - 1)):
        grams[position, 1:] = grams[position + 1, :-1]
        grams[position, offsets(block["n_tokens"])[:-1]] = _START
    return grams


def _training_ngrams(length: int, block: Record) -> np.ndarray:
    train_indices = np.flatnonzero(np.repeat(block["teaches"], block["n_tokens"]))
    return take_unchecked(_unscored_ngrams(length, block), train_indices)


def _count_training_ngrams(length: int, block: Record) -> tuple[np.ndarray, np.ndarray]:
    return ngrams.count_occurrences(_training_ngrams(length, block))


def _count_training_words(block: Record) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(_training_ngrams(1, block)[0])
    return ngrams.sum_counts(
        take_unchecked(_unpack_words(block), np.flatnonzero(counts)), counts[counts > 0]
    )


def _build_word_blocks(
    docs: DataFrame, is_train: Column, task_tokens: int
) -> DataFrame:
    """Tokenize documents into blocks, each with a `words` dictionary that its `tokens` index."""

    def tokenize_partition(rows: Iterator[Record]) -> Iterator[ColumnBatch]:
        for block in iter_text_blocks(rows, task_tokens * BYTES_PER_TOKEN):
            hashes, n_words = hash_words(block["text"], lower=True)
            tokens = np.insert(
                (hashes >> 1).view(np.int64), np.cumsum(n_words), _END_FINGERPRINT
            )
            words, indices = _dictionary_encode(tokens)
            yield {
                "doc_ids": [block["doc_id"]],
                "teaches": [block["teaches"]],
                "n_tokens": [n_words + 1],
                "words": [words],
                "tokens": [indices],
            }

    texts = select_id_and_text(docs, is_train.eqNullSafe(True).alias("teaches"))
    blocks = map_partitions(texts, tokenize_partition, _WORD_BLOCK_SCHEMA)
    return blocks.withColumn("part", F.monotonically_increasing_id())


def _dictionary_encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Return the packed dictionary, most frequent value first, and the packed indices into it."""
    (dictionary,), indices = ngrams.distinct(values[None])
    ranks = _frequency_ranks(np.bincount(indices))
    dictionary[ranks] = dictionary.copy()
    return ngrams.pack([dictionary]), ngrams.pack(
        [take_unchecked(ranks.astype(np.uint32), indices)]
    )


def _frequency_ranks(counts: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(counts), dtype=np.int64)
    ranks[np.argsort(~counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _unpack_words(block: Record) -> np.ndarray:
    return ngrams.unpack(block["words"])


def _build_vocabulary(
    blocks: DataFrame, n_tokens: int, layout: NgramPartitioner
) -> Vocabulary:
    min_head_count = n_tokens // MAX_FREQUENT_WORDS + MAX_DISCOUNTED_COUNT + 1
    rows = stored(
        count_ngrams(
            blocks,
            _count_training_words,
            layout,
            max_rare=2,
            min_frequent=min_head_count,
        )
    )
    frequent = sorted(
        rows.selectExpr("inline(frequent)").selectExpr("-count", "gram[0]").collect()
    )
    head = np.array([word for _, word in frequent], dtype=np.int64)
    size, n_singletons, n_doubletons = rows.selectExpr(
        "sum(n_grams)", "sum(n_rare[0])", "sum(n_rare[1])"
    ).first()
    # Estimate the number of unseen words with the bias-corrected Chao1 estimator.
    n_unseen = max(n_singletons * (n_singletons - 1) // (2 * (n_doubletons + 1)), 1)
    return Vocabulary(
        rows.select("part", "entries"), layout, n_tokens, size, n_unseen, head
    )


def _assign_word_ids(
    n_parts: int, head: np.ndarray, part: Record
) -> tuple[np.ndarray, ...]:
    """Return a partition's words, ids and counts. Ids after `head` interleave across partitions."""
    words, counts = read_counts(part["entries"])
    interleaved_ranks = len(head) + _frequency_ranks(counts) * n_parts + part["part"]
    ranks = ngrams.NgramIndex(head[None]).get(
        words, np.arange(len(head)), interleaved_ranks
    )
    return words, _FIRST_WORD + ranks, counts


def _counts_by_word_id(
    n_parts: int, head: np.ndarray, part: Record
) -> tuple[np.ndarray, ...]:
    _, word_ids, counts = _assign_word_ids(n_parts, head, part)
    return ngrams.sum_counts(word_ids[None], counts)


def _make_vocabulary_lookup(n_parts: int, head: np.ndarray, part: Record) -> LookupFn:
    """Build a lookup from word fingerprints to word ids and counts."""
    words, word_ids, counts = _assign_word_ids(n_parts, head, part)
    values = np.stack([np.append(word_ids, _UNKNOWN), np.append(counts, 0)])
    index = ngrams.NgramIndex(words)
    return lambda queries: values[:, index.find(queries)]


def _build_token_blocks(
    word_blocks: DataFrame, vocabulary: Vocabulary, scratch: TempTableScope
) -> DataFrame:
    """Replace word blocks with word-id blocks, mark all tokens pending, and score the baseline."""
    smoothed_total = vocabulary.n_tokens + BASELINE_SMOOTHING * (vocabulary.size + 1)

    def encode_block(
        block: Record, _: np.ndarray, word_ids: np.ndarray, counts: np.ndarray
    ) -> ColumnBatch:
        (indices,) = ngrams.unpack(block["tokens"]).astype(np.int64)
        starts = offsets(block["n_tokens"])[:-1]
        baseline = np.log10((counts + BASELINE_SMOOTHING) / smoothed_total)
        block |= {
            "tokens": ngrams.pack([take_unchecked(word_ids.astype(np.int64), indices)]),
            "n_open": block["n_tokens"],
            "open_grams": None,
            "n_known": np.add.reduceat(
                take_unchecked(counts > 0, indices), starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(take_unchecked(baseline, indices), starts),
            "score": np.zeros(len(starts)),
        }
        return rows_to_columns(block)

    blocks = lookup_ngrams(
        word_blocks,
        _unpack_words,
        vocabulary.table,
        encode_block,
        _TOKEN_BLOCK_SCHEMA,
        scratch.store,
    )
    scratch.release(word_blocks)
    return blocks


def _next_partitioner(
    counts: DataFrame, layout: NgramPartitioner, n_docs: int, skew_threshold: int
) -> NgramPartitioner:
    """Build the next order's partitioner, with this order's frequent n-grams as skewed contexts."""
    frequent = counts.selectExpr("inline(frequent)").collect()
    contexts, totals = zip(([_START] * layout.order, n_docs), *sorted(frequent))
    n_splits = np.array(totals) // skew_threshold + 1
    return replace(layout, split=np.array(contexts).T.copy(), spreads=n_splits)


def _build_smoothed_level(
    counts: DataFrame, layout: NgramPartitioner, shorter: NgramLevel | None
) -> NgramLevel:
    """Build a smoothed level from one order's counts and the lower-order level `shorter`."""
    count_freqs = counts.select(
        [F.sum(F.get("n_rare", n)) for n in range(MAX_DISCOUNTED_COUNT + 1)]
    ).first()
    discounts = good_turing_discounts(count_freqs)
    parts = counts.select("part", "entries")
    add_weights = partial(_add_backoff_weights, layout, discounts)
    if shorter:
        rows = lookup_ngrams(
            parts,
            _get_suffixes,
            shorter.table,
            add_weights,
            _WEIGHTED_PARTITION_SCHEMA,
            stored,
        )
    else:
        rows = stored(
            map_partitions(
                parts,
                partial(_add_unigram_weights, add_weights),
                _WEIGHTED_PARTITION_SCHEMA,
            )
        )
    split_sums = np.zeros((3, len(layout.spreads)))
    partial_sums = rows.selectExpr("inline(split_sums)").groupBy("place")
    for split_id, *sums in partial_sums.sum("total", "freed", "shorter").collect():
        split_sums[:, split_id] = sums
    return NgramLevel(rows.drop("split_sums"), layout, discounts, split_sums)


def _unpack_entries(part: Record) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a partition's n-grams and counts, caching them for reuse within the task."""
    if "unpacked" not in part:
        part["unpacked"] = read_counts(part["entries"])
    return part["unpacked"]


def _get_suffixes(part: Record) -> np.ndarray:
    return _unpack_entries(part)[0][1:]


def _add_unigram_weights(
    weigh: Callable[..., ColumnBatch], parts: Iterator[Record]
) -> Iterator[ColumnBatch]:
    """Add unigram backoff weights. Only unseen words have lower-order mass, so seen words get 0."""
    return (weigh(part, None, 0.0) for part in parts)


def _add_backoff_weights(
    layout: NgramPartitioner,
    discounts: np.ndarray,
    part: Record,
    _,
    shorter: np.ndarray | float,
) -> ColumnBatch:
    """Add a partition's backoff weights and its partial sums for the split contexts.

    `shorter` is the lower-order probability of each n-gram's last word.
    """
    grams, counts = _unpack_entries(part)
    contexts, context_ids = _distinct_contexts(grams)
    terms = (
        counts,
        counts - _apply_discounts(counts, discounts),
        np.broadcast_to(shorter, counts.shape),
    )
    sums = [np.bincount(context_ids, term) for term in terms]
    split_ids = ngrams.NgramIndex(layout.split).find(contexts)
    split_sums = list(
        zip(*(column[split_ids >= 0].tolist() for column in (split_ids, *sums)))
    )
    weights, weight_indices = _dictionary_encode(_backoff_weights(*sums).view(np.int64))
    return rows_to_columns(
        part
        | {"weights": weights, "backoffs": weight_indices, "split_sums": split_sums}
    )


def _make_partition_lookup(
    layout: NgramPartitioner,
    discounts: np.ndarray,
    split_sums: np.ndarray,
    part: Record,
) -> LookupFn:
    """Build a lookup of each n-gram's probability or, if unseen, its negated backoff weight."""
    grams, counts = read_counts(part["entries"])
    (contexts, context_ids), discounted = _distinct_contexts(grams), _apply_discounts(
        counts, discounts
    )
    ngram_index, context_index, split_index = map(
        ngrams.NgramIndex, (grams, contexts, layout.split)
    )
    totals = _denominators(
        np.bincount(context_ids, counts), np.bincount(context_ids, counts - discounted)
    )
    probabilities = discounted / take_unchecked(
        split_index.get(contexts, _denominators(*split_sums[:2]), totals), context_ids
    )
    (weights,), (weight_indices,) = ngrams.unpack(part["weights"]), ngrams.unpack(
        part["backoffs"]
    )
    backoffs = take_unchecked(weights.astype(np.int64).view(np.float64), weight_indices)
    split_backoffs = _backoff_weights(*split_sums)

    def lookup(queries: np.ndarray) -> np.ndarray:
        factors = ngram_index.get(queries, probabilities, 0.0)
        unseen = np.flatnonzero(factors == 0)
        prefixes = take_unchecked(queries[:-1], unseen)
        factors[unseen] = -split_index.get(
            prefixes, split_backoffs, context_index.get(prefixes, backoffs, 1.0)
        )
        return factors

    return lookup


def _distinct_contexts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts of sorted n-grams and each n-gram's index into them."""
    starts = run_starts(grams[:-1])
    return take_unchecked(grams[:-1], starts), run_ids(starts, grams.shape[1])


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts - 1, mode="clip")


def _denominators(totals: np.ndarray, leftover: np.ndarray) -> np.ndarray:
    """Add 1 to the totals of contexts with no leftover mass, to avoid zero probabilities."""
    return totals + (leftover == 0)


def _backoff_weights(
    totals: np.ndarray, leftover: np.ndarray, shorter: np.ndarray
) -> np.ndarray:
    """Divide each context's leftover mass by the lower-order mass of the words unseen after it."""
    return (
        np.where(leftover == 0, 1.0, leftover)
        / _denominators(totals, leftover)
        / (1 - shorter)
    )
