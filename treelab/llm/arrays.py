"""Small numpy idioms that the tasks share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Scramble integers, one to one, into evenly spread unsigned 64-bit hashes."""
    bits = values.astype(np.uint64)
    bits += _STEP
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The given places of the last axis, unchecked, which is about twice as fast as indexing."""
    return values.take(places, axis=-1, mode="clip")


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, and where the last one ends."""
    ends = np.zeros(len(lengths) + 1, dtype=np.int64)
    ends[1:] = lengths
    return np.cumsum(ends, out=ends)


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of such segments: the number of its segment, and its place in it."""
    segments = np.repeat(np.arange(len(lengths)), lengths)
    return segments, np.arange(len(segments)) - offsets(lengths)[segments]


def run_starts(columns: np.ndarray) -> np.ndarray:
    """Where each run of equal tuples starts; `columns` has one array per part of the tuple."""
    is_start = np.zeros(columns.shape[1], dtype=bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_ids(starts: np.ndarray, n_elements: int) -> np.ndarray:
    """The number of each element's run, given `run_starts`."""
    steps = np.zeros(n_elements, dtype=np.int64)
    steps[starts[1:]] = 1
    return np.cumsum(steps, out=steps)


def radix_argsort(columns: np.ndarray) -> np.ndarray:
    """The stable ascending order of tuples of non-negative integers, one array per part.

    A radix sort with very wide digits: each pass sorts plain numbers that have the digit in their
    high bits and the place in their low bits, which numpy does several times faster than `argsort`.
    """
    places = order = np.arange(columns.shape[1])
    place_bits = len(places).bit_length()
    for digits in _radix_digits(columns, 63 - place_bits):
        keys = digits if order is places else take_unchecked(digits, order)
        keys <<= place_bits
        keys |= places
        keys.sort()
        keys &= 2**place_bits - 1
        order = keys if order is places else take_unchecked(order, keys)
    return order


def _radix_digits(columns: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The bits of all parts end to end, cut into digits of `width` bits from the lowest up."""
    digits, n_filled = 0, 0
    for values in columns[::-1]:
        n_left = int(values.max(initial=0)).bit_length()
        while n_left > (room := width - n_filled):
            yield digits | (values & np.int64(2**room - 1)) << n_filled
            values = values >> room
            n_left = n_left - room
            digits = 0
            n_filled = 0
        digits = digits | values << np.int64(n_filled)
        n_filled = n_filled + n_left
    if n_filled:
        yield digits


def group_order(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order that brings equal group numbers together, those numbers, and their offsets."""
    narrow = groups.astype(np.min_scalar_type(groups.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    starts = run_starts(take_unchecked(narrow, order)[None])
    return order, groups[order[starts]].astype(np.int64), np.append(starts, len(order))
