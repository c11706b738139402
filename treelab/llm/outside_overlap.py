"""Compute the fraction of each bag's items that also occur in other components.

This fraction is an upper bound on the bag's similarity to any bag in another component. It prunes,
in linear time, the many texts that share a bucket only because they contain a common passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from treelab.llm.arrays import offsets, run_ids, run_starts
from treelab.llm.bag_minhash import numbered
from treelab.llm.parcels import (
    BUCKET_BATCH_SCHEMA,
    deserialize_entries,
    serialize_by_bucket,
)
from treelab.llm.tables import hash_bucket
from treelab.llm.tasks import ColumnBatch, Record, map_groups

# An item, the min and max ids of the components containing it in one block, and that block's id.
_OCCURRENCE_DTYPE = np.dtype(
    [("item", "u8"), ("lowest", "i8"), ("highest", "i8"), ("block", "i4")]
)


def cross_component_overlap(bags: DataFrame, n_blocks: int) -> DataFrame:
    """Return, for each `node`, the `share` of its `bag` that also occurs in another `component`.

    `bags` must be materialized. Each block emits an item only once, so common items cause no skew.
    """
    blocks = bags.withColumn("slot", hash_bucket(n_blocks, "node"))
    map_buckets = partial(map_groups, keys=["slot"], n_groups=n_blocks)
    occurrences = map_buckets(
        blocks, step=partial(_emit_occurrences, n_blocks), schema=BUCKET_BATCH_SCHEMA
    )
    shared_items = map_buckets(
        occurrences, step=_emit_shared_items, schema=BUCKET_BATCH_SCHEMA
    )
    combined = blocks.unionByName(shared_items, allowMissingColumns=True)
    return map_buckets(
        combined, step=_compute_overlap, schema="node long, share double"
    )


def _emit_occurrences(n_slots: int, block: Iterator[Record]) -> Iterator[ColumnBatch]:
    block = list(block)
    items, sizes = _flatten_bags(block)
    components = np.repeat([row["component"] for row in block], sizes)
    _, *columns = _component_ranges(items, components, components)
    occurrences = np.rec.fromarrays(
        [*columns, np.full_like(columns[1], block[0]["slot"])], _OCCURRENCE_DTYPE
    )
    yield serialize_by_bucket(occurrences, occurrences["item"] % n_slots)


def _emit_shared_items(parcels: Iterator[Record]) -> Iterator[ColumnBatch]:
    occurrences = deserialize_entries(parcels, _OCCURRENCE_DTYPE)
    inverse, _, min_ids, max_ids = _component_ranges(
        occurrences["item"], occurrences["lowest"], occurrences["highest"]
    )
    shared = occurrences[(min_ids < max_ids)[inverse]]
    yield serialize_by_bucket(shared["item"], shared["block"])


def _compute_overlap(rows: Iterator[Record]) -> Iterator[ColumnBatch]:
    block, shared_batches = [], []
    for row in rows:
        (shared_batches if row["bag"] is None else block).append(row)
    items, sizes = _flatten_bags(block)
    cumulative_shared = offsets(
        np.isin(items, deserialize_entries(shared_batches, np.uint64))
    )[offsets(sizes)]
    yield {
        "node": [row["node"] for row in block],
        "share": np.diff(cumulative_shared) / sizes,
    }


def _flatten_bags(block: Sequence[Record]) -> tuple[np.ndarray, list[int]]:
    bags = [numbered(np.frombuffer(row["bag"], dtype=np.uint64)) for row in block]
    return np.concatenate(bags), list(map(len, bags))


def _component_ranges(
    items: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the inverse indices, the distinct items, and their min and max component ids."""
    order = np.argsort(items)
    inverse = np.empty(len(items), dtype=np.int64)
    starts = run_starts(items[None, order])
    inverse[order] = run_ids(starts, len(items))
    min_ids = np.minimum.reduceat(min_ids[order], starts)
    return (
        inverse,
        items[order[starts]],
        min_ids,
        np.maximum.reduceat(max_ids[order], starts),
    )
