import os
import random
import tracemalloc
import zlib
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import psutil
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    prose,
    inject_task_failures,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from treelab.llm import jobs, recipe
from treelab.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from treelab.llm.tasks import release_free_memory
from treelab.llm.tokens import Encoder
from treelab.sources.literal_rows import create_literal_dataframe

FRAGMENTS = [*" \n\t  　\x85\x1c'.7aZé«日🙂", "  ", "'s", " the", "<|endoftext|>"]


def load_tokenizer(name=recipe.TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(rows):
    tokenizer = load_tokenizer()
    for doc_id, text in rows:
        ids, pieces = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ], []
        while ids:
            ids, tail = ids[:-2048], ids[-2048:]
            pieces.insert(
                0, (len(ids), len(tail), zlib.crc32(np.array(tail, "<u4").tobytes()))
            )
        yield from ((doc_id, piece_no, *piece) for piece_no, piece in enumerate(pieces))


def validate_and_count_sequences(placements, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def optimal_bin_count(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    choices = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
    ]
    choices.append((*free_space, capacity - first))
    return min(
        optimal_bin_count(rest, capacity, choice)
        for choice in choices
        if min(choice) >= 0
    )


def memory_after_each_encoder(name, n_encoders):
    tokenizer_json = load_tokenizer(name).to_str()
    text = prose(random.Random(2), 40_000).encode()
    rss_samples = []
    for _ in range(n_encoders):
        list(Encoder(tokenizer_json).encode([text]))
        release_free_memory()
        rss_samples.append(psutil.Process().memory_info().rss)
    return rss_samples


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer(name):
    tokenizer = load_tokenizer(name)
    encoder = Encoder(tokenizer.to_str())

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5
        )
    )
    def assert_token_ids_match(texts):
        encoded = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected

    assert_token_ids_match()


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoders_do_not_leak_worker_memory(name):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_samples = pool.submit(memory_after_each_encoder, name, 12).result()
    assert rss_samples[-1] - rss_samples[1] < 8 * 2**20


def test_large_batch_encodes_correctly_with_bounded_memory():
    rng = random.Random(3)
    tokenizer = load_tokenizer()
    unique_texts = ["", *(prose(rng, rng.randint(1, 2000)) for _ in range(100))]
    encodings = tokenizer.encode_batch(unique_texts, add_special_tokens=False)
    checksums = [
        zlib.crc32(np.array(encoding.ids, "<u4").tobytes()) for encoding in encodings
    ]
    sample_indices = sorted(rng.choices(range(len(unique_texts)), k=1200)) + [0, 1, 0]
    texts = [unique_texts[i].encode() for i in sample_indices]
    encoder = Encoder(tokenizer.to_str())
    list(encoder.encode(texts[-2:]))
    tracemalloc.start()
    try:
        actual = list(map(zlib.crc32, encoder.encode(texts)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [checksums[i] for i in sample_indices]
    assert peak_bytes < sum(map(len, texts))


@settings(deadline=None)
@given(
    st.integers(1, 25).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = [case[0], *case[1][:7]]
    bins = best_fit_decreasing(
        [(length, i) for i, length in enumerate(lengths)], capacity
    )
    volume_bound = -(-sum(lengths) // capacity)
    optimum = optimal_bin_count(lengths, capacity)
    assert volume_bound <= lower_bound(lengths, capacity) <= optimum <= len(bins)


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound([34] * 30, 100) == 15
    assert lower_bound([70] * 10 + [31] * 9, 100) == 13


def test_best_fit_selects_tightest_bin():
    bins = best_fit_decreasing([(7, 0), (4, 1), (4, 2), (2, 3)], 10)
    assert [[length for length, _ in pieces] for pieces in bins] == [[7], [4, 4, 2]]


def test_exchange_rounds_reduce_sequence_count(spark, many_tasks):
    rng = random.Random(6)
    rows = [(i, rng.randint(20, 50)) for i in range(3000)]
    pieces_df = create_literal_dataframe(
        spark, rows, "piece_no long, length long"
    ).repartition(4)
    counts = []
    for input_df, max_rounds in ((pieces_df, 0), (inject_task_failures(pieces_df), 4)):
        packed_df = pack_pieces(
            input_df, 100, partition_pieces=100, max_rounds=max_rounds
        )
        placements = collect_dicts(packed_df.select("record.*", "*"))
        assert_same_rows([(row["piece_no"], row["length"]) for row in placements], rows)
        assert all(row["lower_bound"] <= row["n_sequences"] for row in placements)
        counts.append(validate_and_count_sequences(placements, 100))
        assert (
            sum({row["partition"]: row["n_sequences"] for row in placements}.values())
            == counts[-1]
        )
    assert counts[1] < counts[0]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            create_literal_dataframe(spark, [(11,), (None,)], "length long"), 10
        )


def test_job_packs_sample_near_optimally(spark, data_dir, sample_rows):
    placements = collect_dicts(jobs.packed_pieces(spark, data_dir))
    assert_same_rows(
        [list(row.values())[:5] for row in placements], reference_pieces(sample_rows)
    )
    assert (
        validate_and_count_sequences(placements, 2048)
        <= 1.005 * placements[0]["lower_bound"]
    )


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows() + [(20, " a" * 2047), (21, " a" * 2048)]]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    placements = collect_dicts(
        recipe.build_packing_plan(make_documents_df(spark, rows))
    )
    assert_same_rows(
        [list(row.values())[:5] for row in placements], reference_pieces(rows)
    )
    validate_and_count_sequences(placements, 2048)


def test_sequences_decode_to_original_texts(spark):
    rows = [(i, f"Text {i} is made up. " * i) for i in range(60)]
    packed_df = pack_pieces(
        recipe.tokenize_documents(make_documents_df(spark, rows)), 2048
    )
    tokenizer, decoded = load_tokenizer(), []
    for _, ids, doc_ids, lengths in collect_tuples(assemble_sequences(packed_df)):
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        decoded += [
            (i, tokenizer.decode(part[:-1].tolist())) for i, part in zip(doc_ids, parts)
        ]
    assert_same_rows(decoded, rows)
