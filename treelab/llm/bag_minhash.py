"""BagMinHash signatures and exact weighted Jaccard similarity for bags of word shingles.

A bag (multiset) is a sorted array of 64-bit shingle hashes with one entry per occurrence. The
similarity of two bags is the sum of the per-shingle minimum counts over the sum of the maximums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from treelab.llm.arrays import hash64, offsets, run_starts, segment_indices
from treelab.llm.words import hash_sequences, hash_words

COLUMNS_PER_BATCH = 512


def shingle_bags(texts: Sequence[bytes], n_words: int) -> list[np.ndarray]:
    """Build a bag per text, lowercasing A-Z. Short or empty texts are padded to one shingle."""
    words, lengths = hash_words(texts, lower=True)
    padding = np.maximum(n_words - lengths, 0)
    words = np.insert(words, np.repeat(offsets(lengths)[1:], padding), 0)
    shingles = hash_sequences(words, np.arange(len(words) - n_words + 1), n_words)
    bounds = offsets(lengths + padding)
    return [
        np.sort(shingles[start : end - n_words + 1])
        for start, end in zip(bounds, bounds[1:])
    ]


def compute_signatures(bags: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute `n_hashes` values per bag, whose collision probability equals the bags' similarity.

    Implements BagMinHash (Ertl, 2018) with integer counts as the weight levels. Each level of each
    shingle is a rate-1 Poisson process whose points are assigned to random signature components,
    and a component's value is its earliest arrival time. Levels are merged into tiers 1, 2, 3-4,
    5-8 and so on. Each tier runs as one process at the combined rate of its levels. Random
    bisection assigns each point to one level, and the point is accepted if the shingle's count
    reaches that level. A count of w therefore needs log w processes, and a process stops once its
    time exceeds every value in its bag's signature.
    """
    bag_ids, _ = segment_indices(list(map(len, bags)))
    shingles = np.concatenate(bags)
    starts = run_starts(np.stack([bag_ids, shingles.view(np.int64)]))
    counts = np.diff(starts, append=len(shingles))
    shingle_idx, tiers = segment_indices(np.frexp(counts - 1)[1] + 1)
    levels_below = (1 << tiers) >> 1
    seeds = hash64(shingles[starts[shingle_idx]] + tiers.view(np.uint64))
    bag_ids = bag_ids[starts[shingle_idx]]
    rates = np.maximum(levels_below, 1)
    residual_counts = counts[shingle_idx] - levels_below

    signatures = np.full((len(bags), n_hashes), np.inf)
    active = np.arange(len(seeds))
    elapsed = np.zeros(len(seeds))
    n_drawn = 0
    while len(active):
        steps = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        draws = hash64(seeds[active] + steps[:, None])
        interarrival_times = (
            -np.log(((draws >> 12).view(np.int64) + 0.5) / 2**52) / rates[active]
        )
        times = elapsed + np.cumsum(interarrival_times, axis=0)
        draws = (hash64(draws) >> 1).view(np.int64)
        slots = bag_ids[active] * n_hashes + ((draws >> 32) * n_hashes >> 31)
        is_accepted = (draws & (rates[active] - 1)) < residual_counts[active]
        np.minimum.at(signatures.ravel(), slots[is_accepted], times[is_accepted])
        is_active = times[-1] < signatures.max(axis=1)[bag_ids[active]]
        active = active[is_active]
        elapsed = times[-1][is_active]
        n_drawn = n_drawn + len(steps)
    # Round to float32 to drop the low-order bits, where log() results can differ between CPUs.
    return signatures.astype(np.float32)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each band to a 64-bit key."""
    band_size = signatures.shape[1] // n_bands
    bits = hash64(signatures.view(np.uint32).ravel())
    keys = hash_sequences(bits, np.arange(0, len(bits), band_size), band_size).reshape(
        -1, n_bands
    )
    return (keys + np.arange(n_bands, dtype=np.uint64)).view(np.int64)


def pairwise_jaccard(bags: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of exact pairwise weighted Jaccard similarities."""
    sizes = np.array(list(map(len, bags)))
    bag_ids, doc_freqs = _shared_items(bags, sizes)
    starts = offsets(doc_freqs)[:-1]
    # Collapse items that occur in the same bags (e.g. a shared passage) into one weighted column.
    posting_hashes = np.add.reduceat(hash64(np.arange(len(bags))).take(bag_ids), starts)
    _, unique_idx, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )
    intersections = np.zeros((len(bags), len(bags)))
    for start in range(0, len(unique_idx), COLUMNS_PER_BATCH):
        batch = unique_idx[start : start + COLUMNS_PER_BATCH]
        columns, positions = segment_indices(doc_freqs[batch])
        incidence = np.zeros((len(bags), len(batch)))
        incidence[bag_ids[starts[batch][columns] + positions], columns] = 1
        intersections += (
            incidence * weights[start : start + COLUMNS_PER_BATCH]
        ) @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _shared_items(
    bags: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated posting lists (bag ids) and their lengths for items in multiple bags."""
    items = np.concatenate(list(map(numbered, bags)))
    bag_ids = np.repeat(np.arange(len(bags), dtype=np.int32), sizes).take(
        np.argsort(items)
    )
    items.sort()
    doc_freqs = np.diff(run_starts(items[None]), append=len(items))
    return bag_ids[np.repeat(doc_freqs > 1, doc_freqs)], doc_freqs[doc_freqs > 1]


def numbered(bag: np.ndarray) -> np.ndarray:
    """Convert a bag to a set by adding each shingle's occurrence index to its hash."""
    _, occurrences = segment_indices(np.diff(run_starts(bag[None]), append=len(bag)))
    return bag + occurrences.view(np.uint64)
