"""Exact deduplication using a tree merge of sorted runs of digests.

Each input partition sorts its text fingerprints and range-partitions them into *lanes*, equal-width
buckets of the digest space. Within each lane, the partitions form a binomial tree of radix
`fan_in`: in round r, a run moves to the partition id with its r-th digit cleared and is merged with
the other runs sent there. Each merge keeps one entry per text, so even a text with a billion copies
causes no skew, and a lane's final merge only processes the texts in that lane.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.llm.arrays import run_starts
from treelab.llm.documents import select_id_and_text, join_documents
from treelab.llm.tables import salted_join, get_shuffle_partitions, stored
from treelab.llm.tasks import (
    ColumnBatch,
    Record,
    rows_to_columns,
    map_groups,
    map_partitions,
    iter_text_blocks,
)

ENTRIES_PER_BUCKET = 250_000
ENTRIES_PER_RUN = 100_000
BLOCK_BYTES = 8 * 2**20

# Big-endian, so that a bytewise sort orders entries by fingerprint and then by precedence.
_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "V48"),
        ("no_id", "?"),
        ("id", ">u8"),
        ("row_no", ">i8"),
        ("copies", ">i8"),
    ]
)

# XOR masks that map signed ids to unsigned sort keys, so that the id to keep sorts first.
_ID_SORT_MASKS = {"smallest": np.uint64(2**63), "largest": np.uint64(2**63 - 1)}

_RUN_SCHEMA = "lane long, holder long, entries binary"


def exact_duplicate_groups(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = False,
    fan_in: int = 4,
) -> DataFrame:
    """Assign each row to a group with identical text and identify the row to keep.

    Returns `doc_id`, `text_hash` (distinguishes rows sharing an id), `keep_id`, `group_size`,
    `kept` and `digest` (SHA-256 of the text after any case folding). `ignore_case` folds A-Z only.
    Exactly one row per group is `kept`, even if that row is itself duplicated. A null id is kept
    only if its group has no non-null id.
    """
    if keep not in _ID_SORT_MASKS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    fingerprints = map_partitions(
        select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text")),
        partial(_add_fingerprints, ignore_case),
        "doc_id long, text_hash long, fingerprint binary",
    )
    origin_cols = {
        "holder": F.spark_partition_id(),
        "row_no": F.monotonically_increasing_id(),
    }
    rows = stored(fingerprints.withColumns(origin_cols))
    duplicate_groups = stored(
        _tree_merge_duplicates(rows, _ID_SORT_MASKS[keep], fan_in)
    )
    return salted_join(
        rows, duplicate_groups, "fingerprint", "left", "group_size"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_row, row_no) = row_no AS kept",
        "substring(fingerprint, 1, 32) AS digest",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate documents using `exact_duplicate_groups`, preserving all columns."""
    kept_keys = (
        exact_duplicate_groups(docs, **options)
        .filter("kept")
        .select("doc_id", "text_hash")
    )
    return join_documents(docs, kept_keys).select("document.*")


def _tree_merge_duplicates(
    rows: DataFrame, id_flip: np.uint64, fan_in: int
) -> DataFrame:
    """Return the row to keep and the group size for each duplicated text."""
    n_rows, max_partition_id = rows.selectExpr(
        "count(*)", "coalesce(max(holder), 0)"
    ).first()
    n_lanes = max(get_shuffle_partitions(rows), math.ceil(n_rows / ENTRIES_PER_BUCKET))
    runs = map_partitions(
        rows.drop("text_hash"),
        partial(_build_initial_runs, n_lanes, id_flip),
        _RUN_SCHEMA,
    )
    stride = fan_in
    while stride <= max_partition_id:
        reassigned_runs = runs.withColumn(
            "holder", F.col("holder") - F.col("holder") % stride
        )
        runs = map_groups(reassigned_runs, ["lane", "holder"], _merge_runs, _RUN_SCHEMA)
        stride *= fan_in
    schema = "fingerprint binary, keep_id long, keep_row long, group_size long"
    return map_groups(runs, ["lane"], partial(_merge_at_root, id_flip), schema)


def _add_fingerprints(
    ignore_case: bool, rows: Iterator[Record]
) -> Iterator[ColumnBatch]:
    for block in iter_text_blocks(rows, BLOCK_BYTES):
        texts = map(bytes.lower, block["text"]) if ignore_case else block["text"]
        yield block | {"fingerprint": list(map(_fingerprint, texts))}


def _fingerprint(text: bytes) -> bytes:
    """Return the SHA-256 digest, plus length and an independent checksum to detect collisions."""
    return (
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8)
        + xxhash.xxh3_64_digest(text)
    )


def _build_initial_runs(
    n_lanes: int, id_flip: np.uint64, rows: Iterator[Record]
) -> Iterator[ColumnBatch]:
    for batch in batched(rows, ENTRIES_PER_RUN):
        block = rows_to_columns(*batch)
        entries = np.ones(len(batch), dtype=_ENTRY_DTYPE)
        entries["fingerprint"] = block["fingerprint"]
        entries["no_id"] = [doc_id is None for doc_id in block["doc_id"]]
        entries["id"] = (
            np.array([doc_id or 0 for doc_id in block["doc_id"]]).view("u8") ^ id_flip
        )
        entries["row_no"] = block["row_no"]
        partition_ids = np.array(block["holder"])
        for partition_id in np.unique(partition_ids):
            run = _merge_entries(entries[partition_ids == partition_id].tobytes())
            prefixes = np.ndarray(len(run), ">u4", run, strides=run.strides).astype(
                np.int64
            )
            lanes = prefixes * n_lanes >> 32
            starts = run_starts(lanes[None])
            yield {
                "lane": lanes[starts],
                "holder": np.full(len(starts), partition_id),
                "entries": [
                    lane_run.tobytes() for lane_run in np.split(run, starts[1:])
                ],
            }


def _merge_runs(runs: Iterator[Record]) -> Iterator[ColumnBatch]:
    runs = list(runs)
    entries = _merge_entries(b"".join(run["entries"] for run in runs))
    yield rows_to_columns(runs[0] | {"entries": entries.tobytes()})


def _merge_entries(runs: bytes) -> np.ndarray:
    """Merge concatenated runs, keeping the first entry per fingerprint and summing its `copies`."""
    # The stable sort is Timsort, which detects the presorted runs and only has to merge them.
    entries = np.sort(
        np.frombuffer(runs, f"S{_ENTRY_DTYPE.itemsize}"), kind="stable"
    ).view(_ENTRY_DTYPE)
    starts = run_starts(entries["fingerprint"][None])
    unique_entries = entries[starts]
    unique_entries["copies"] = np.add.reduceat(entries["copies"], starts)
    return unique_entries


def _merge_at_root(id_flip: np.uint64, runs: Iterator[Record]) -> Iterator[ColumnBatch]:
    entries = _merge_entries(b"".join(run["entries"] for run in runs))
    entries = entries[entries["copies"] > 1]
    yield {
        "fingerprint": entries["fingerprint"].tolist(),
        "keep_id": pa.array(
            (entries["id"] ^ id_flip).view(np.int64), mask=entries["no_id"]
        ),
        "keep_row": entries["row_no"].astype(np.int64),
        "group_size": entries["copies"].astype(np.int64),
    }
