"""Task-local operations on n-gram arrays: sorting, lookup and serialization for shuffles.

N-grams of k words are stored as an array with k rows, one per word position, and one column per
n-gram. Word ids are non-negative, and frequent words have small ids. These operations are limited
by memory bandwidth, so arrays use uint32 where it is wide enough and int64 otherwise.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import zstandard

from treelab.llm.arrays import (
    hash64,
    offsets,
    take_unchecked,
    run_ids,
    run_starts,
    radix_argsort,
)

# Each value uses the narrowest dtype that fits. Narrower dtypes store their max to mark overflow.
_WIDTHS = [
    (np.dtype(name), int(np.iinfo(name).max)) for name in ("u1", "<u2", "<u4", "<i8")
]

# Word ids have few repeated sequences worth matching, so Zstandard is tuned for entropy coding.
_ENTROPY_CODING = {"strategy": zstandard.STRATEGY_FAST, "hash_log": 6, "min_match": 7}


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    order, starts, unique_grams = _group_ngrams(grams)
    inverse = np.empty(len(order), dtype=np.int32)
    inverse[order] = run_ids(starts, len(order))
    return unique_grams, inverse


def count_occurrences(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their occurrence counts."""
    n_bits = int(grams.max(initial=0)).bit_length()
    if len(grams) * n_bits > 63:
        _, starts, unique_grams = _group_ngrams(grams)
        return unique_grams, np.diff(starts, append=grams.shape[1])
    # Each n-gram fits in a single int64 key, so sort the keys directly instead of using an argsort.
    keys = grams[0].astype(np.int64)
    for words in grams[1:]:
        keys <<= n_bits
        keys |= words
    keys.sort()
    starts = run_starts(keys[None])
    keys = take_unchecked(keys, starts)
    unique_grams = np.empty((len(grams), len(starts)), dtype=grams.dtype)
    for words in unique_grams[::-1]:
        np.bitwise_and(keys, 2**n_bits - 1, out=words, casting="unsafe")
        keys >>= n_bits
    return unique_grams, np.diff(starts, append=grams.shape[1])


def sum_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the sum of `counts` for each."""
    order, starts, unique_grams = _group_ngrams(grams)
    prefix_sums = offsets(take_unchecked(counts, order))
    return unique_grams, np.diff(
        take_unchecked(prefix_sums, starts), append=prefix_sums[-1]
    )


def _group_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = radix_argsort(grams)
    grams = take_unchecked(grams, order)
    starts = run_starts(grams)
    return order, starts, take_unchecked(grams, starts)


def hash_to_slots(
    grams: np.ndarray, n_slots: np.ndarray | int, seed: int
) -> np.ndarray:
    """Hash each n-gram to a slot in [0, `n_slots`). `n_slots` must be below 2**31."""
    hashes = np.zeros(grams.shape[1], dtype=np.uint32)
    multipliers = hash64(np.arange(len(grams)) + (seed << 32)).astype(np.uint32) | 1
    for words, multiplier in zip(grams, multipliers):
        hashes += words.astype(np.uint32, copy=False) * multiplier
    slots = np.multiply(hashes, n_slots, dtype=np.int64)
    slots >>= 32
    return slots


class NgramIndex:
    """A multi-level hash index over distinct n-grams. Collisions overflow to the next table."""

    def __init__(self, grams: np.ndarray):
        self._grams, self._tables = grams, []
        pending = np.arange(grams.shape[1], dtype=np.int32)
        while len(pending):
            table = np.full(3 * len(pending) + 4096, -1, dtype=np.int32)
            slots = hash_to_slots(grams, len(table), seed=len(self._tables))
            table[slots] = pending
            self._tables.append(table)
            collisions = np.flatnonzero(take_unchecked(table, slots) != pending)
            pending = take_unchecked(pending, collisions)
            grams = take_unchecked(grams, collisions)

    def find(self, queries: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the index of each query n-gram, or -1 if it is missing."""
        if level == len(self._tables) or not queries.shape[1]:
            return np.full(queries.shape[1], -1)
        table = self._tables[level]
        indices = take_unchecked(
            table, hash_to_slots(queries, len(table), seed=level)
        ).astype(np.int64)
        is_mismatch = (take_unchecked(self._grams, indices) != queries).any(axis=0)
        collisions = np.flatnonzero(is_mismatch & (indices >= 0))
        indices[collisions] = self.find(take_unchecked(queries, collisions), level + 1)
        return indices

    def get(
        self, queries: np.ndarray, values: np.ndarray, default: np.ndarray | float
    ) -> np.ndarray:
        """Return the value of each query n-gram, or its `default` if it is missing."""
        indices = self.find(queries)
        return np.where(
            indices >= 0, take_unchecked(values, indices) if len(values) else 0, default
        )


def pack(rows: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length rows of mostly small, non-negative integers.

    Each row is split into byte planes, and each plane gets its own entropy coding table.
    """
    params = zstandard.ZstdCompressionParameters(**_ENTROPY_CODING)
    stream = zstandard.ZstdCompressor(compression_params=params).compressobj()
    shape = len(rows), max(map(len, rows), default=0)
    chunks = [stream.compress(np.array(shape, dtype="<u4").tobytes())]
    for remaining in rows:
        for dtype, max_value in _WIDTHS:
            clipped = np.minimum(remaining, dtype.type(max_value)).astype(dtype)
            for plane in clipped.view(np.uint8).reshape(-1, dtype.itemsize).T:
                chunks.append(stream.compress(plane.copy()))
                chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            if not len(
                remaining := take_unchecked(
                    remaining, np.flatnonzero(clipped == max_value)
                )
            ):
                break
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into a matrix."""
    stream = io.BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(packed))
    n_rows, n_columns = np.frombuffer(stream.read(8), dtype="<u4")
    rows = [_read_numbers(stream, n_columns) for _ in range(n_rows)]
    return np.array(rows, dtype=np.result_type(np.uint32, *rows)).reshape(
        n_rows, n_columns
    )


def _read_numbers(stream: io.BytesIO, count: int, width_idx: int = 0) -> np.ndarray:
    dtype, max_value = _WIDTHS[width_idx]
    values = np.empty(count, dtype=dtype)
    for plane in values.view(np.uint8).reshape(-1, dtype.itemsize).T:
        plane[:] = np.frombuffer(stream.read(count), dtype=np.uint8)
    overflow_idx = np.flatnonzero(values == max_value)
    if len(overflow_idx) and width_idx + 1 < len(_WIDTHS):
        overflow_values = _read_numbers(stream, len(overflow_idx), width_idx + 1)
        values = values.astype(overflow_values.dtype)
        values[overflow_idx] = overflow_values
    return values


def delta_encode(grams: np.ndarray) -> np.ndarray:
    """Delta-encode sorted n-grams, differencing words whose prefix matches the previous n-gram."""
    deltas, has_same_prefix = grams.copy(), True
    for position, words in enumerate(grams):
        deltas[position, 1:] -= words[:-1] * has_same_prefix
        has_same_prefix = has_same_prefix & (deltas[position, 1:] == 0)
    return deltas


def delta_decode(encoded: np.ndarray) -> np.ndarray:
    """Reconstruct the n-grams from the output of `delta_encode`."""
    grams = encoded.copy()
    np.cumsum(encoded[0], out=grams[0])
    delta_idx = np.flatnonzero(encoded[0, 1:] == 0) + 1
    for words in grams[1:]:
        # Each delta run is relative to the word before it. Sums may wrap; differences stay correct.
        deltas = take_unchecked(words, delta_idx)
        prefix_sums = np.cumsum(deltas, dtype=words.dtype)
        starts = np.flatnonzero(np.diff(delta_idx, prepend=-1) > 1)
        bases = take_unchecked(
            words, take_unchecked(delta_idx, starts) - 1
        ) - take_unchecked(prefix_sums - deltas, starts)
        words[delta_idx] = prefix_sums + take_unchecked(
            bases, run_ids(starts, len(deltas))
        )
        delta_idx = take_unchecked(delta_idx, np.flatnonzero(deltas == 0))
    return grams


def pack_floats(values: np.ndarray) -> bytes:
    """Losslessly compress an array of doubles with many repeated values."""
    return zstandard.compress(np.asarray(values, dtype="<f8").tobytes(), 3)


def unpack_floats(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_floats` into a flat array."""
    return np.frombuffer(zstandard.decompress(packed), dtype="<f8")
