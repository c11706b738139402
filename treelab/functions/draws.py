"""SQL expressions for deterministic pseudorandom values derived from a row's key and a seed.

`rand()` and `sample()` depend on row order within a partition, so a task retry or a different file
layout can move a record between the training and test sets. Hashing the key avoids this.
"""

from __future__ import annotations

from treelab.functions.expressions import quoted

# Prime multiplier that spreads consecutive IDs across the 100 buckets of a key-based split.
BUCKET_MULTIPLIER = 7919


def random_bits(key: str, seed: int) -> str:
    """Hash the key and seed to a uniformly distributed 64-bit integer."""
    return f"xxhash64({int(seed)}L, {quoted(key)})"


def random_fraction(key: str, seed: int) -> str:
    """Hash the key and seed to a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(key, seed)}, 11) / {2**53}D)"


def key_bucket(key: str) -> str:
    """Map an integer key to a bucket from 0 to 99, using arithmetic any engine can reproduce."""
    return f"int(pmod({quoted(key)}, 100) * {BUCKET_MULTIPLIER} % 100)"
