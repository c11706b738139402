"""Size-balanced sharding by range partitioning on sampled splitters, using only SQL functions.

Records are ordered by a hashed key. A size-weighted sample of keys gives quantile boundaries, the
resulting ranges are measured exactly, and every oversized range is resampled and split. A shard is
a sequence of consecutive ranges, so no task ever sorts a whole shard. Planning only collects one
summary row per range and a few sampled keys per new range.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import constant_array
from treelab.llm.documents import text_bytes
from treelab.llm.tables import TempTableScope, stored

RECORD_HEADER_BYTES = 8

# Minimum subranges per shard boundary in an oversized range, and sampled keys per subrange.
SUBRANGES_PER_BOUNDARY = 32
SAMPLES_PER_SUBRANGE = 8

# A single task sorts each range, so larger ranges are split even if they cross no shard boundary.
MAX_RANGE_BYTES = 2**30
MAX_RANGE_ROWS = 4_000_000

_KEY_FIELDS = ("family", "member", "row_no")
_MIN_LONG = -(2**63)

Key = tuple[int, int, int]


@dataclass(frozen=True)
class _KeyRange:
    """Statistics for the range between two splitters; `before` is the size of all prior ranges."""

    number: int
    size: int
    n_rows: int
    largest: int
    first: Key
    last: Key
    before: int

    @property
    def is_one_family(self) -> bool:
        return self.first[0] == self.last[0]


def document_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a header."""
    return F.length(text_bytes()).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    records: DataFrame,
    n_shards: int,
    size: Column,
    family: Column,
    member: Column,
    tolerance: float = 0.005,
) -> DataFrame:
    """Assign each `record` (a struct of all input columns) a `shard` and a sequential `slot` in it.

    A shard's total `size` differs from the mean by at most the relative `tolerance` or the size of
    the largest record, whichever is greater. Records with the same `family` are adjacent, and share
    a shard unless together they exceed that margin or the per-task range limits. If `member` is
    unique, the result is independent of file layout. Null is a regular family or member value,
    duplicate rows get separate slots, and a size that is null or below 1 is treated as 1. With very
    few records, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key_cols = F.xxhash64(family), F.xxhash64(member), F.monotonically_increasing_id()
    keyed_df = stored(
        records.select(
            F.struct(
                *(col.alias(name) for col, name in zip(key_cols, _KEY_FIELDS))
            ).alias("key"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.struct("*").alias("record"),
        )
    )
    splitters: set[Key] = set()
    while True:
        ranged_df = keyed_df.withColumn("range_no", _range_index(sorted(splitters)))
        ranges = _collect_range_stats(ranged_df)
        oversized = dict(_find_oversized_ranges(ranges, n_shards, tolerance))
        if not oversized:
            return _assign_shards(ranged_df, ranges, n_shards)
        splitters.update(
            _sample_splitters(ranged_df, oversized, n_ranges=len(splitters) + 1)
        )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents to `<path>/shard=N` as `slot` and `record` columns. `path` must not exist."""
    columns = document_size(), text_bytes(), F.col("doc_id")
    with TempTableScope() as scope:
        sharded_df = scope.adopt(assign_shards, docs, n_shards, *columns)
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def _range_index(splitters: Sequence[Key]) -> Column:
    """Count the splitters less than or equal to the row's key, using binary search."""
    key_type = f"struct<{', '.join(f'{name}: bigint' for name in _KEY_FIELDS)}>"
    bounds = constant_array(
        (dict(zip(_KEY_FIELDS, key)) for key in splitters), key_type
    )
    steps = constant_array(
        (2**bit for bit in range(len(splitters).bit_length())[::-1]), "int"
    )
    merge_expr = (
        f"if(try_element_at({bounds}, passed + step) <= key, passed + step, passed)"
    )
    return F.expr(f"aggregate({steps}, 0, (passed, step) -> {merge_expr})")


def _collect_range_stats(ranged_df: DataFrame) -> list[_KeyRange]:
    """Collect statistics for each non-empty range, in key order."""
    stats_df = ranged_df.groupBy("range_no").agg(
        F.sum("size"), F.count("*"), F.max("size"), F.min("key"), F.max("key")
    )
    rows = sorted(stats_df.collect())
    offsets = accumulate((row[1] for row in rows), initial=0)
    return [_KeyRange(*row, offset) for row, offset in zip(rows, offsets)]


def _find_oversized_ranges(
    ranges: Sequence[_KeyRange], n_shards: int, tolerance: float
) -> Iterator[tuple[_KeyRange, int]]:
    """Yield each range too large for a shard boundary or a single task, with its subrange count."""
    total_size = sum(key_range.size for key_range in ranges)
    margin = tolerance * total_size / n_shards
    family_margin = max([margin, *(key_range.largest for key_range in ranges)])
    for key_range in ranges:
        first_shard = key_range.before * n_shards // total_size
        last_shard = ((key_range.before + key_range.size) * n_shards - 1) // total_size
        n_tasks = max(
            key_range.size / MAX_RANGE_BYTES, key_range.n_rows / MAX_RANGE_ROWS
        )
        exceeds_margin = key_range.size > (
            family_margin if key_range.is_one_family else margin
        )
        if key_range.n_rows > 1 and (
            n_tasks > 1 or (exceeds_margin and last_shard > first_shard)
        ):
            yield key_range, max(
                SUBRANGES_PER_BOUNDARY * (last_shard - first_shard),
                math.ceil(2 * n_tasks),
            )


def _sample_splitters(
    ranged_df: DataFrame, subrange_counts: Mapping[_KeyRange, int], n_ranges: int
) -> Iterator[Key]:
    """Yield splitters at the quantiles of a size-weighted sample of each given range's keys."""
    rates = [0.0] * n_ranges
    is_one_member = [False] * n_ranges
    for key_range, count in subrange_counts.items():
        rates[key_range.number] = SAMPLES_PER_SUBRANGE * count / key_range.size
        is_one_member[key_range.number] = key_range.first[:2] == key_range.last[:2]
    # Row numbers depend on the file layout, so use them only as a last-resort tiebreaker.
    row_no = f"if({constant_array(is_one_member, 'boolean')}[range_no], key.row_no, 0)"
    sampled_df = ranged_df.selectExpr(
        "range_no",
        "size",
        f"struct(key.family, key.member, {row_no} AS row_no) AS key",
        f"{constant_array(rates, 'double')}[range_no] AS rate",
    ).filter(f"pmod(xxhash64(key, {n_ranges}), {2**53}) < size * rate * {2**53}")
    weighted_df = sampled_df.groupBy("range_no", "key").agg(
        F.expr("sum(greatest(size, 1 / rate))")
    )
    samples = defaultdict(list)
    for range_no, key, weight in sorted(weighted_df.collect()):
        samples[range_no].append((tuple(key), weight))
    for key_range, count in subrange_counts.items():
        # Always include the last key so that each iteration splits every oversized range.
        for key in {
            *_weighted_quantiles(samples[key_range.number], count),
            tuple(key_range.last),
        }:
            yield from _bounding_splitters(key, key_range)


def _weighted_quantiles(
    sample: Sequence[tuple[Key, float]], n_subranges: int
) -> Iterator[Key]:
    cum_weights = list(accumulate(weight for _, weight in sample))
    for i in range(1, n_subranges if sample else 0):
        yield sample[bisect_left(cum_weights, cum_weights[-1] * i / n_subranges)][0]


def _bounding_splitters(key: Key, part: _KeyRange) -> list[Key]:
    """Return splitters that bound the key's family or, in a single-family range, its member."""
    family, member, _ = key
    if not part.is_one_family:
        return [(family, _MIN_LONG, _MIN_LONG), (family, ~_MIN_LONG, ~_MIN_LONG)]
    if part.first[1] != part.last[1]:
        return [(family, member, _MIN_LONG), (family, member, ~_MIN_LONG)]
    return [key]


def _assign_shards(
    ranged_df: DataFrame, ranges: Sequence[_KeyRange], n_shards: int
) -> DataFrame:
    """Assign each range to the shard containing its midpoint, and number the rows of each shard."""
    total_size = sum(key_range.size for key_range in ranges)
    n_ranges = ranges[-1].number + 1 if ranges else 0
    shards = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    row_counts = [0] * n_shards
    for key_range in ranges:
        shard = (2 * key_range.before + key_range.size) * n_shards // (2 * total_size)
        shards[key_range.number], slot_offsets[key_range.number] = (
            shard,
            row_counts[shard],
        )
        row_counts[shard] += key_range.n_rows
    index_in_range = "row_number() OVER (PARTITION BY range_no ORDER BY key) - 1"
    return ranged_df.selectExpr(
        "record",
        f"{constant_array(shards, 'int')}[range_no] AS shard",
        f"{constant_array(slot_offsets, 'bigint')}[range_no] + {index_in_range} AS slot",
    )
