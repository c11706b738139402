"""Streaming the rows of a partition or group through Python without loading all into memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]
ColumnBatch = dict[str, Any]
PartitionFunc = Callable[[Iterator[Record]], Iterable[ColumnBatch]]


def map_partitions(
    frame: DataFrame, step: PartitionFunc, schema: str | StructType
) -> DataFrame:
    """Stream each partition's rows through `step`, which yields batches of result columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in step(row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return frame.mapInArrow(process_partition, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    step: PartitionFunc,
    schema: str | StructType,
    order: Sequence[str] = (),
    n_groups: int | None = None,
) -> DataFrame:
    """Stream the rows of each group through `step`, sorted by `order` with nulls first.

    If `n_groups` is set, the single key must be in [0, `n_groups`) and is used as the partition id,
    so each group runs in its own task.
    """

    def process_groups(rows: Iterator[Record]) -> Iterator[ColumnBatch]:
        for _, group in groupby(rows, itemgetter(*keys)):
            yield from step(group)

    if n_groups:
        partitioned = frame.repartitionById(n_groups, frame[keys[0]].cast("int"))
    else:
        partitioned = frame.repartition(*keys)
    return map_partitions(
        partitioned.sortWithinPartitions(*keys, *order), process_groups, schema
    )


def iter_text_blocks(rows: Iterable[Record], max_bytes: int) -> Iterator[ColumnBatch]:
    """Batch rows with binary `text` into columnar blocks, flushing once `max_bytes` is reached."""
    block, n_bytes = [], 0
    for row in rows:
        block.append(row)
        # Add a fixed per-row overhead so that empty texts also count toward the limit.
        n_bytes += len(row["text"]) + 64
        if n_bytes >= max_bytes:
            yield rows_to_columns(*block)
            block, n_bytes = [], 0
    if block:
        yield rows_to_columns(*block)


def rows_to_columns(*rows: Record) -> ColumnBatch:
    """Convert one or more rows to a column batch."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def release_free_memory() -> None:
    """Release this process's freed memory to the operating system.

    The Arrow and libc allocators both retain freed memory, and Spark reuses Python workers across
    tasks, so it would otherwise count against the executor for the rest of the session.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))
