"""Batch many small entries for a shuffle, with one row per source block and target bucket."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from treelab.llm.arrays import group_order
from treelab.llm.tasks import ColumnBatch, Record

BUCKET_BATCH_SCHEMA = "slot long, entries binary"


def serialize_by_bucket(entries: np.ndarray, bucket_ids: np.ndarray) -> ColumnBatch:
    """Serialize the entries into one binary row per non-empty bucket."""
    order, bucket_ids, bounds = group_order(bucket_ids)
    buffers = [
        None,
        pa.py_buffer(bounds * entries.itemsize),
        pa.py_buffer(entries.take(order)),
    ]
    batches = pa.Array.from_buffers(pa.large_binary(), len(bucket_ids), buffers)
    return {"slot": bucket_ids, "entries": batches.cast(pa.binary())}


def deserialize_entries(batches: Iterable[Record], dtype: np.dtype) -> np.ndarray:
    """Deserialize the entries of all batches into a single array."""
    return np.frombuffer(b"".join(batch["entries"] for batch in batches), dtype=dtype)
