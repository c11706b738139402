"""Sequence packing by best-fit decreasing, with an optimality bound per partition.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual
feasible functions give a lower bound on its number of sequences; a partition that meets its bound
is optimal and is left unchanged. The others are combined into small groups, which repack the pieces
of their underfilled sequences and keep the result if it uses fewer sequences. Groups are reassigned
each round.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.llm.tables import TempTableScope, hash_bucket, stored
from treelab.llm.tasks import ColumnBatch, Record, map_groups

PIECES_PER_PARTITION = 2**15

# The highest order of the Fekete-Schepers functions evaluated for the lower bound.
MAX_BOUND_ORDER = 20

_PLACEMENT_SCHEMA = (
    "piece_no long, length long, sequence_id long, offset long, "
    "partition long, n_sequences long, lower_bound long"
)

# A piece is a (length, id) pair, and a bin holds the pieces of one sequence.
Piece = tuple[int, int]
Bin = list[Piece]


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_rounds: int = 4,
) -> DataFrame:
    """Bin-pack the rows of `pieces` by `length` into sequences of at most `capacity` tokens.

    Returns `record` (a struct of all input columns), `sequence_id`, the contiguous `offset` within
    the sequence, and the row's `partition` with its `n_sequences` and the `lower_bound` for any
    packing of its pieces. Their difference is the optimality gap left after `max_rounds` rounds of
    repacking. Duplicate rows are packed as separate pieces. Raises ValueError if a length is null,
    below 1 or above `capacity`.
    """
    length = F.col("length").cast("long")
    piece_id = F.monotonically_increasing_id().alias("piece_no")
    indexed = stored(pieces.select(F.struct("*").alias("record"), length, piece_id))
    is_valid = length.between(1, capacity)
    n_pieces, n_valid = indexed.select(F.count("*"), F.count_if(is_valid)).first()
    if n_valid < n_pieces:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    n_partitions = n_pieces // partition_pieces + 1
    partitioned = indexed.drop("record").withColumn(
        "partition", hash_bucket(n_partitions, "piece_no")
    )
    with TempTableScope() as temp_tables:
        placements = map_groups(
            partitioned,
            ["partition"],
            partial(_pack_partition, capacity),
            _PLACEMENT_SCHEMA,
        )
        has_gap = F.col("n_sequences") > F.col("lower_bound")
        for round_idx in range(max_rounds):
            placements = temp_tables.store(placements)
            n_with_gap = (
                placements.filter(has_gap).select("partition").distinct().count()
            )
            if n_with_gap < 2:
                break
            group_id = hash_bucket(n_with_gap // 2, "partition", F.lit(round_idx))
            grouped = placements.filter(has_gap).withColumn("group", group_id)
            repacked = map_groups(
                grouped,
                ["group"],
                partial(_repack_partitions, capacity),
                _PLACEMENT_SCHEMA,
            )
            placements = placements.filter(~has_gap).unionByName(repacked)
        placements = stored(placements.drop("length"))
    return indexed.join(placements, "piece_no").drop("piece_no", "length")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's `ids`, `doc_ids` and `lengths` from packed `tokenize_and_chunk` rows."""
    piece = F.struct("offset", "record.doc_id", "record.length", "record.ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(all.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "all.doc_id AS doc_ids",
        "all.length AS lengths",
    )


def best_fit_decreasing(pieces: Sequence[Piece], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the bin with the least free space that still fits it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for piece in sorted(pieces, reverse=True):
        idx = bisect_left(residuals, piece[0])
        if idx == len(residuals):
            residual, best_bin = capacity, []
            bins.append(best_bin)
        else:
            residual = residuals[idx]
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        best_bin.append(piece)
        residual -= piece[0]
        if not bins_by_residual[residual]:
            insort(residuals, residual)
        bins_by_residual[residual].append(best_bin)
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual feasible function rescales lengths so that any set that fit in a bin still does, so the
    rescaled total also gives a bound. This evaluates the identity and the step functions of Fekete
    and Schepers (2001), each composed with every threshold t: lengths below t count as zero, and
    lengths above `capacity` - t count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    scalings = [(sizes, capacity)]
    for order in range(1, MAX_BOUND_ORDER + 1):
        quotients, remainders = np.divmod(sizes * (order + 1), capacity)
        scalings.append(
            (
                np.where(remainders == 0, sizes * order, quotients * capacity),
                order * capacity,
            )
        )
    best_bound = 0
    for scaled_sizes, scaled_capacity in scalings:
        prefix_sums = np.cumsum(counts * scaled_sizes)
        medium_totals = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        best_bound = max(
            best_bound,
            (n_large + (medium_totals + scaled_capacity - 1) // scaled_capacity).max(),
        )
    return int(best_bound)


def _pack_partition(capacity: int, rows: Iterator[Record]) -> Iterator[ColumnBatch]:
    rows = list(rows)
    bins = best_fit_decreasing(
        [(row["length"], row["piece_no"]) for row in rows], capacity
    )
    yield _placements_with_bound(rows[0]["partition"], bins, capacity)


def _repack_partitions(capacity: int, rows: Iterator[Record]) -> Iterator[ColumnBatch]:
    """Repack a partition group's underfilled bins and, if fewer result, assign them round-robin."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["partition"], row["sequence_id"]].append(
            (row["length"], row["piece_no"])
        )
    bins_by_partition = defaultdict(list)
    full_bins = defaultdict(list)
    underfilled_bins = []
    for (partition, _), pieces in sorted(sequences.items()):
        pieces.sort(reverse=True)
        bins_by_partition[partition].append(pieces)
        is_full = sum(length for length, _ in pieces) == capacity
        (full_bins[partition] if is_full else underfilled_bins).append(pieces)
    repacked = best_fit_decreasing(
        [piece for pieces in underfilled_bins for piece in pieces], capacity
    )
    for idx, (partition, bins) in enumerate(bins_by_partition.items()):
        if len(repacked) < len(underfilled_bins):
            bins = full_bins[partition] + repacked[idx :: len(bins_by_partition)]
        if bins:
            yield _placements_with_bound(partition, bins, capacity)


def _placements_with_bound(
    partition: int, bins: Sequence[Bin], capacity: int
) -> ColumnBatch:
    """Build a partition's placements, using each sequence's first piece id as its unique id."""
    lengths, piece_ids = zip(*(piece for pieces in bins for piece in pieces))
    bin_offsets = (
        accumulate((length for length, _ in pieces[:-1]), initial=0) for pieces in bins
    )
    return {
        "piece_no": piece_ids,
        "length": lengths,
        "sequence_id": [pieces[0][1] for pieces in bins for _ in pieces],
        "offset": [offset for offsets in bin_offsets for offset in offsets],
        "partition": np.full(len(lengths), partition),
        "n_sequences": np.full(len(lengths), len(bins)),
        "lower_bound": np.full(len(lengths), lower_bound(lengths, capacity)),
    }
