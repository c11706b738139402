"""SQL expressions for bitmaps that store integer keys in 64-bit words, one bit per key.

Sequential keys are dense, so a task can aggregate dozens of rows into one word before a shuffle.
Sparse keys take one word each, which is no worse than shuffling the keys themselves.
"""

from __future__ import annotations

from treelab.functions.expressions import quoted


def word_index(key: str) -> str:
    """Return SQL for the index of the bitmap word that holds the key."""
    return f"shiftright(bigint({quoted(key)}), 6)"


def bitmap_word_agg(key: str) -> str:
    """Return SQL that aggregates keys with the same `word_index` into one bitmap word."""
    return f"bit_or(shiftleft(1L, {_bit_index(key)}))"


def rank_in_word(key: str, word: str) -> str:
    """Return SQL that counts the keys less than or equal to `key` in its bitmap `word`."""
    return f"bit_count(shiftleft({word}, 63 - {_bit_index(key)}))"


def _bit_index(key: str) -> str:
    return f"int({quoted(key)} & 63)"
