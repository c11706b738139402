"""Bin training rows, draw each tree's bootstrap sample, and pack both into blocks.

A record takes about one byte per feature and one per tree. The bootstrap and threshold samples are
drawn per partition and in row order, with the seeds that Spark ML would use. Sampling goes through
Spark's Java API because PySpark's samplers use different random number generators.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from treelab.functions.expressions import quoted
from treelab.functions.feature_draws import to_int32, threshold_seed
from treelab.functions.histograms import Bins
from treelab.operators.classifier import FeatureSlot
from treelab.operators.counting import aggregate_by_numeric_value
from treelab.operators.training_rows import MAX_PARTITION_ROWS, partition_count

# Packed codes (bin code * n_classes + label) with shape (rows, features), and sample weights
# (the number of times each row was drawn) with shape (trees, rows).
Block = tuple[np.ndarray, np.ndarray]

# Rows aggregated per block, sized to roughly fit the CPU cache. Must be a power of two.
BLOCK_ROWS = 2**15

# A task holds all of a partition's bootstrap draws in memory at once, at one byte each.
MAX_PARTITION_DRAWS = 2**27

# Smaller datasets rarely have enough duplicates to justify the deduplication shuffle.
MIN_MERGED_ROWS = 1_000_000

_MIN_THRESHOLD_ROWS = 10_000

_BLOCKS_PER_PARTITION = 32

# Row ID = partition ID * _PLACES_PER_PARTITION + row offset within the partition.
_PLACE = "monotonically_increasing_id()"
_PLACES_PER_PARTITION = 2**33


def can_pack(n_rows: int, n_trees: int) -> bool:
    """Return whether a partition's bootstrap draws fit in a task. Always true up to 134 trees."""
    return n_rows * n_trees <= MAX_PARTITION_DRAWS * partition_count(n_rows)


def find_bins(
    rows: DataFrame,
    n_rows: int,
    slots: Sequence[FeatureSlot],
    n_classes: int,
    n_bins: int,
    seed: int,
) -> list[Bins]:
    """Compute the bins for each feature."""
    continuous = [slot.field for slot in slots if not slot.n_categories]
    thresholds = (
        _find_thresholds(rows, n_rows, continuous, n_bins, seed) if continuous else {}
    )
    max_unordered_categories = (n_bins // 2 + 1).bit_length() if n_classes > 2 else 0
    return [
        (
            Bins(
                slot.n_categories,
                all_subsets=1 < slot.n_categories <= max_unordered_categories,
            )
            if slot.n_categories
            else Bins(len(thresholds[slot.field]) + 1, thresholds[slot.field])
        )
        for slot in slots
    ]


def pack_forest_blocks(
    rows: DataFrame,
    n_rows: int,
    bins: Sequence[Bins],
    n_classes: int,
    n_trees: int,
    seed: int,
) -> RDD[Block]:
    """Pack `rows` into blocks with bootstrap sample weights for each tree.

    `rows` must contain the feature columns followed by the label column.
    """
    n_partitions = rows.rdd.getNumPartitions()
    block_rows = BLOCK_ROWS
    make_batch = partial(_to_record_batch, n_partitions, block_rows)

    def pack_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, (pair_ids,) in _split_by_span(
            _decode_sampled_pairs(batches, n_trees), block_rows * n_trees
        ):
            row_count = (pair_ids[-1] - start) // n_trees + 1
            weights = np.bincount(
                pair_ids - start, minlength=row_count * n_trees
            ).astype(np.uint8)
            yield make_batch(
                start // n_trees, "draws", weights.reshape(row_count, n_trees).T
            )

    def unpack_block(row: Row) -> Block:
        packed = _unpack_codes(row.labelled, bins, n_classes)
        weights = np.frombuffer(row.draws, np.uint8).reshape(n_trees, -1)
        # Trim the weights: a partition's last 256-pair chunk may extend past its last row.
        return packed, weights[:, : len(packed)]

    codes_df = _pack_codes(rows, n_partitions, bins, n_classes)
    weights_df = _bootstrap(rows, n_trees, seed).mapInArrow(
        pack_weights, "block_no int, draws binary"
    )
    codes_df, weights_df = (
        _repartition_blocks(df, n_rows, n_partitions) for df in (codes_df, weights_df)
    )
    return codes_df.hint("merge").join(weights_df, "block_no").rdd.map(unpack_block)


def pack_tree_blocks(
    rows: DataFrame, n_rows: int, bins: Sequence[Bins], n_classes: int
) -> RDD[Block]:
    """Pack `rows` into blocks for a single tree, giving every row a sample weight of 1."""
    n_partitions = rows.rdd.getNumPartitions()

    def unpack_block(row: Row) -> Block:
        packed = _unpack_codes(row.labelled, bins, n_classes)
        return packed, np.ones((1, len(packed)), np.uint8)

    codes_df = _pack_codes(rows, n_partitions, bins, n_classes)
    return _repartition_blocks(codes_df, n_rows, n_partitions).rdd.map(unpack_block)


def merge_duplicate_rows(blocks: RDD[Block]) -> RDD[Block]:
    """Deduplicate rows with identical bin codes and label, summing their sample weights.

    Histograms are unaffected. Rows are also combined before the shuffle, so frequent rows do not
    cause skew.
    """
    n_tasks = blocks.getNumPartitions()
    block_rows = BLOCK_ROWS

    def combine_and_partition(
        partition: Iterable[Block],
    ) -> Iterator[tuple[int, Block]]:
        for batch in batched(partition, _BLOCKS_PER_PARTITION):
            packed, weights = _deduplicate_rows(batch)
            partition_ids = (_hash_rows(packed) % n_tasks).astype(
                np.min_scalar_type(n_tasks)
            )
            end_offsets = np.bincount(partition_ids).cumsum()
            for partition_id, indexes in enumerate(
                np.split(partition_ids.argsort(kind="stable"), end_offsets)
            ):
                if len(indexes):
                    yield partition_id, (
                        packed[indexes],
                        _downcast_counts(weights.take(indexes, axis=1)),
                    )

    def merge_partition(keyed_blocks: Iterable[tuple[int, Block]]) -> Iterator[Block]:
        if partition_blocks := [block for _, block in keyed_blocks]:
            packed, weights = _deduplicate_rows(partition_blocks)
            for start in range(0, len(packed), block_rows):
                row_slice = slice(start, start + block_rows)
                yield packed[row_slice], _downcast_counts(weights[:, row_slice])

    return (
        blocks.mapPartitions(combine_and_partition)
        .partitionBy(n_tasks, int)
        .mapPartitions(merge_partition)
    )


def _pack_codes(
    rows: DataFrame, n_partitions: int, bins: Sequence[Bins], n_classes: int
) -> DataFrame:
    """Return one row per block with its `block_no` and serialized packed codes (`labelled`)."""
    block_rows = BLOCK_ROWS
    code_dtype = _code_dtype(bins, n_classes)

    def pack_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = ([column.to_numpy() for column in batch.columns] for batch in batches)
        for start, (_, *features, labels) in _split_by_span(tables, block_rows):
            if not all(np.isfinite(values).all() for values in features):
                raise ValueError("a feature is not a finite number")
            codes = [
                (
                    values
                    if feature_bins.thresholds is None
                    else feature_bins.thresholds.searchsorted(values)
                )
                for values, feature_bins in zip(features, bins)
            ]
            packed = (
                np.column_stack(codes).astype(np.int64) * n_classes + labels[:, None]
            )
            yield _to_record_batch(
                n_partitions, block_rows, start, "labelled", packed.astype(code_dtype)
            )

    indexed_df = rows.selectExpr(f"{_PLACE} AS _place", "*")
    return indexed_df.mapInArrow(pack_codes, "block_no int, labelled binary")


def _code_dtype(bins: Sequence[Bins], n_classes: int) -> np.dtype:
    return np.min_scalar_type(
        max(feature_bins.n_codes for feature_bins in bins) * n_classes
    )


def _unpack_codes(buffer: bytes, bins: Sequence[Bins], n_classes: int) -> np.ndarray:
    return np.frombuffer(buffer, _code_dtype(bins, n_classes)).reshape(-1, len(bins))


def _to_record_batch(
    n_partitions: int, block_rows: int, first_place: int, name: str, values: np.ndarray
) -> pa.RecordBatch:
    partition_id, offset = divmod(first_place, _PLACES_PER_PARTITION)
    block_id = pa.array(
        [offset // block_rows * n_partitions + partition_id], pa.int32()
    )
    return pa.record_batch({"block_no": block_id, name: [values.tobytes()]})


def _repartition_blocks(
    blocks_df: DataFrame, n_rows: int, n_partitions: int
) -> DataFrame:
    """Repartition by `block_no`. Counts are integers, so partitioning does not affect the trees."""
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_partitions, n_cores * math.ceil(n_rows / MAX_PARTITION_ROWS / n_cores)
    )
    return blocks_df.repartitionById(n_tasks, "block_no")


def _deduplicate_rows(blocks: Sequence[Block]) -> Block:
    """Return the sorted distinct rows of `blocks` with their summed sample weights."""
    packed = np.concatenate([rows for rows, _ in blocks])
    order = np.lexsort(packed.T[::-1])
    packed = packed.take(order, axis=0)
    is_group_start = np.append(True, (packed[1:] != packed[:-1]).any(axis=1))
    group_ids = np.empty_like(order)
    group_ids[order] = is_group_start.cumsum() - 1
    weights_by_tree = zip(*(weights for _, weights in blocks))
    weight_sums = [
        _downcast_counts(np.bincount(group_ids, np.concatenate(weights)))
        for weights in weights_by_tree
    ]
    return packed[is_group_start], np.stack(weight_sums)


def _hash_rows(packed: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(packed), np.uint64)
    for column in packed.T:
        hashes = (hashes + column) * np.uint64(0x9E3779B97F4A7C15)
    return hashes >> np.uint64(32)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _bootstrap(rows: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """Sample (row, tree) pairs with replacement, returning one binary `value` per partition.

    Each draw is stored as the low byte of its pair ID, which is enough because the IDs increase in
    small steps. Sending one row per draw to Python would take three times as long.
    """
    spark = rows.sparkSession
    jvm_spark = spark._jvm.org.apache.spark
    class_tags = spark._jvm.scala.reflect.ClassTag
    encoders = jvm_spark.sql.Encoders
    # Each row emits the 256-pair chunks that start within its own range of pair IDs.
    n_chunks_expr = f"int(({n_trees} + 255 - pmod(-place * {n_trees}, 256)) DIV 256)"
    chunks_df = rows.selectExpr(f"{_PLACE} AS place").selectExpr(
        f"explode(array_repeat(0, {n_chunks_expr}))"
    )
    low_bytes_df = spark.range(256, numPartitions=1).selectExpr(
        "tinyint(if(id < 128, id, id - 256))"
    )
    low_bytes_rdd = spark._jsc.parallelize(
        getattr(low_bytes_df._jdf, "as")(encoders.BYTE()).collectAsList(), 1
    )
    pairs_rdd = (
        getattr(chunks_df._jdf, "as")(encoders.INT()).javaRDD().cartesian(low_bytes_rdd)
    )
    sampled_rdd = pairs_rdd.sampleByKey(True, {0: 1.0}, seed + 1).rdd()
    sampled_bytes = (
        jvm_spark.api.java.JavaPairRDD.fromRDD(
            sampled_rdd, class_tags.Int(), class_tags.Byte()
        )
        .values()
        .rdd()
    )
    partition_samples = spark._jsparkSession.createDataset(
        sampled_bytes.glom(), encoders.BINARY()
    )
    return DataFrame(partition_samples.toDF(), spark).selectExpr(_PLACE, "value")


def _decode_sampled_pairs(
    batches: Iterable[pa.RecordBatch], n_trees: int
) -> Iterator[list[np.ndarray]]:
    """Decode `_bootstrap` output into batches of pair IDs (row ID * `n_trees` + tree ID)."""
    for batch in batches:
        for first_row_id, value in zip(*batch.columns):
            low_bytes = np.frombuffer(value.as_buffer(), np.uint8)
            last_id = first_row_id.as_py() * n_trees
            for start in range(0, len(low_bytes), BLOCK_ROWS):
                deltas = np.diff(
                    low_bytes[start : start + BLOCK_ROWS],
                    prepend=np.uint8(last_id % 256),
                )
                pair_ids = last_id + deltas.cumsum(dtype=np.int64)
                last_id = int(pair_ids[-1])
                yield [pair_ids]


def _split_by_span(
    tables: Iterable[list[np.ndarray]], span: int
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Regroup columnar batches into key ranges of width `span`, yielding (range start, columns).

    The first column is the key and must be ascending. Ranges start at multiples of `span`.
    """

    def iter_slices() -> Iterator[tuple[int, list[np.ndarray]]]:
        for columns in tables:
            while len(columns[0]):
                range_start = int(columns[0][0]) // span * span
                end = columns[0].searchsorted(range_start + span)
                yield range_start, [column[:end] for column in columns]
                columns = [column[end:] for column in columns]

    for range_start, group in groupby(iter_slices(), itemgetter(0)):
        yield range_start, [
            np.concatenate(parts) for parts in zip(*(columns for _, columns in group))
        ]


def _find_thresholds(
    rows: DataFrame, n_rows: int, fields: Sequence[str], n_bins: int, seed: int
) -> dict[str, np.ndarray]:
    """Compute each field's split thresholds from a sample of `rows`.

    The target sample size is `n_bins` squared, with a minimum of `_MIN_THRESHOLD_ROWS`.
    """
    spark = rows.sparkSession
    sample_df = rows.select(*map(quoted, fields))
    fraction = min(max(to_int32(n_bins**2), _MIN_THRESHOLD_ROWS) / n_rows, 1.0)
    if fraction < 1:
        sampled_rdd = sample_df._jdf.javaRDD().sample(
            False, fraction, threshold_seed(seed)
        )
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, sample_df._jdf.schema()),
            spark,
        )

    def compute_field_thresholds(counts: pa.Table) -> pa.Table:
        values = counts["value"].to_numpy()
        weights = counts["n"].to_numpy()
        thresholds = _equal_frequency_thresholds(
            values, weights, fraction * n_rows, n_bins
        )
        return pa.table(
            {"field_name": counts["field_name"][:1], "thresholds": [thresholds]}
        )

    counts_by_field = (
        aggregate_by_numeric_value(sample_df, fields, n="count(*)")
        .filter("value != 0")
        .groupBy("field_name")
    )
    threshold_rows = counts_by_field.applyInArrow(
        compute_field_thresholds, "field_name string, thresholds array<double>"
    ).collect()
    return {
        name: np.array(dict(threshold_rows).get(name, []), float) for name in fields
    }


def _equal_frequency_thresholds(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints that split `values` into approximately equal-frequency bins.

    Any part of `total_weight` not covered by `weights` is assigned to the value zero.
    """
    if total_weight - weights.sum() > sys.float_info.epsilon * weights.sum() * 100:
        values = np.append(values, 0)
        weights = np.append(weights, total_weight - weights.sum())
    order = values.argsort()
    midpoints = (values[order[:-1]] + values[order[1:]]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cum_weights = weights[order].cumsum().tolist()
    target = total_weight / n_bins
    split_indexes = []
    for i in range(len(midpoints)):
        if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
            split_indexes.append(i)
            target += total_weight / n_bins
    return midpoints[split_indexes]
