"""Vectorized hashing of words and word n-grams for a block of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from treelab.llm.arrays import hash64, offsets, segment_indices

_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], dtype=np.uint64)


def hash_words(
    texts: Sequence[bytes], lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in `texts`, and the word count of each text.

    If `lower` is set, ASCII letters are lowercased before hashing.
    """
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = offsets([len(text) + 1 for text in texts])
    return _hash_slices(data, starts, lengths), np.diff(
        np.searchsorted(starts, text_starts)
    )


def hash_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the `length` consecutive word hashes at each index in `starts`."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for position, multiplier in enumerate(hash64(np.arange(length) + (seed << 32)) | 1):
        total += word_hashes[position:][starts] * multiplier
    return hash64(total)


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of `data` in 8-byte chunks. Most words fit in the first chunk."""
    uint64_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    hashes = hash64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_slices] - 1) // 8
    slice_ids, chunk_indices = segment_indices(n_tail_chunks)
    slice_ids = long_slices[slice_ids]
    byte_offsets = 8 * chunk_indices + 8
    tail_chunks = (
        uint64_view[starts[slice_ids] + byte_offsets]
        & _BYTE_MASKS[np.minimum(lengths[slice_ids] - byte_offsets, 8)]
    )
    hashes[long_slices] += np.add.reduceat(
        hash64(tail_chunks ^ hash64(byte_offsets)), offsets(n_tail_chunks)[:-1]
    )
    return hash64(hashes + lengths.astype(np.uint64))
