"""Per-node feature subsampling for random forests.

The random number generators match Spark ML's, so the same seed produces the same forest in both.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

_32_BITS = 2**32 - 1
_48_BITS = 2**48 - 1
_64_BITS = 2**64 - 1


def feature_subsets(
    seed: int, n_features: int, subset_size: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of `subset_size` feature indices for each successive node."""
    seed_rng = _lcg(seed)
    for high, low in zip(seed_rng, seed_rng):
        node_rng = _xorshift((high << 32) + low)
        subset = list(range(subset_size))
        for feature_no in range(subset_size, n_features):
            uniform = (next(node_rng) % 2**26 * 2**27 + next(node_rng) % 2**27) / 2**53
            if (slot := int(uniform * (feature_no + 1))) < subset_size:
                subset[slot] = feature_no
        yield subset


def threshold_seed(seed: int) -> int:
    """Derive the seed for the sample used to compute continuous feature thresholds."""
    return to_int32(next(_xorshift(seed)))


def to_int32(value: int) -> int:
    """Interpret the lowest 32 bits as a signed integer."""
    return (value + 2**31) % 2**32 - 2**31


def _lcg(seed: int) -> Iterator[int]:
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) & _48_BITS
        yield to_int32(state >> 16)


def _xorshift(seed: int) -> Iterator[int]:
    words = struct.unpack("<2I", (seed & _64_BITS).to_bytes(8, "big"))
    low = _murmur3(words, 0x3C074A61)
    state = _murmur3(words, low) << 32 | low
    while True:
        state ^= (state << 21) & _64_BITS
        state ^= state >> 35
        state ^= (state << 4) & _64_BITS
        yield state


def _murmur3(words: tuple[int, ...], state: int) -> int:
    for word in words:
        state = _rotate_left(
            state ^ (_rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593), 13
        )
        state = (state * 5 + 0xE6546B64) & _32_BITS
    state ^= 4 * len(words)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = ((state ^ (state >> shift)) * factor) & _32_BITS
    return state


def _rotate_left(word: int, n_bits: int) -> int:
    word &= _32_BITS
    return (word << n_bits | word >> (32 - n_bits)) & _32_BITS
