"""Find each row's reachable leaves by intersecting bitsets instead of traversing the trees."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from treelab.functions.routing import Router, lookup

# Per-task memory limit for all bitsets combined.
MAX_BYTES = 2**24

# Bitset cost grows with leaf count and traversal cost with depth, so larger trees are traversed.
MAX_NODES_PER_TREE = 2**12

# Bytes processed per chunk, sized to roughly fit in the CPU cache.
_PIECE_BYTES = 2**17


class LeafBitsets:
    """One bitset per feature and bin code, marking the leaves whose decision path allows it."""

    def __init__(self, router: Router):
        self._leaves = np.flatnonzero(router.is_leaf)
        self._all = _pack_bits(np.ones((1, len(self._leaves)), bool))
        self._sets = [self._of_feature(router, i) for i in range(len(router.n_codes))]

    @staticmethod
    def suit(router: Router) -> bool:
        """Return whether the bitsets fit in memory and should be faster than tree traversal."""
        n_bytes = sum(router.n_codes) * int(router.is_leaf.sum()) // 8
        return (
            n_bytes <= MAX_BYTES
            and router.n_nodes <= MAX_NODES_PER_TREE * router.n_trees
        )

    def reachable(
        self, codes: np.ndarray, free: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same (row, leaf) pairs as `Router.reachable`, sorted by row and then leaf."""
        chunk_size = max(_PIECE_BYTES // self._all.nbytes, 1)
        matches = []
        n_bits = self._all.nbytes * 8
        for start in range(0, max(codes.shape[1], 1), chunk_size):
            chunk = codes[:, start : start + chunk_size]
            intersection = self._all.repeat(chunk.shape[1], axis=0)
            for feature_no, bitsets in enumerate(self._sets):
                if feature_no not in free:
                    intersection &= bitsets.take(chunk[feature_no], axis=0, mode="clip")
            set_bits = _find_set_bits(intersection)
            row = set_bits // n_bits
            matches.append((row + start, lookup(self._leaves, set_bits - row * n_bits)))
        rows, leaves = zip(*matches)
        return np.concatenate(rows), np.concatenate(leaves)

    def _of_feature(self, router: Router, feature_no: int) -> np.ndarray:
        codes = np.arange(router.n_codes[feature_no])
        chunk_size = max(MAX_BYTES // 4 // router.n_nodes, 1)
        chunks = np.split(codes, codes[chunk_size::chunk_size])
        masks = (
            router.admits({feature_no: chunk}, len(chunk))[self._leaves]
            for chunk in chunks
        )
        return np.concatenate([_pack_bits(mask.T) for mask in masks])


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean mask into 64-bit words."""
    padded = np.pad(mask, [(0, 0), (0, -mask.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1)).view(np.uint64)


def _find_set_bits(words: np.ndarray) -> np.ndarray:
    """Return the positions of set bits in a sparse bitset, skipping zero words and zero bytes."""
    word_indices = np.flatnonzero(words != 0)
    word_bytes = lookup(words, word_indices).view(np.uint8)
    nonzero_indices = np.flatnonzero(word_bytes != 0)
    byte_indices = lookup(word_indices, nonzero_indices >> 3) * 8 + (
        nonzero_indices & 7
    )
    bit_indices = np.flatnonzero(
        np.unpackbits(lookup(word_bytes, nonzero_indices)).view(bool)
    )
    return lookup(byte_indices, bit_indices >> 3) * 8 + (bit_indices & 7)
