"""Cross-document passage deduplication using difference-cover anchors.

A difference cover modulo a period contains a pair of residues for every possible difference. So
regardless of the offset between two copies of a passage, both align on a cover position within one
period. Only the short n-grams at these positions, the *anchors*, are hashed and compared across the
corpus. An anchor that occurs in multiple documents is extended in both directions to all the full
windows that contain it, and those windows are compared by 128-bit fingerprints.

No candidate pairs are generated: each entry is compared only with the min and max id for its hash.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.llm.arrays import hash64, offsets, run_starts, segment_indices
from treelab.llm.documents import select_id_and_text
from treelab.llm.parcels import (
    BUCKET_BATCH_SCHEMA,
    deserialize_entries,
    serialize_by_bucket,
)
from treelab.llm.tables import TempTableScope, get_shuffle_partitions, stored
from treelab.llm.tasks import (
    ColumnBatch,
    Record,
    rows_to_columns,
    map_groups,
    map_partitions,
    iter_text_blocks,
)
from treelab.llm.words import hash_sequences, hash_words

TASK_BYTES = 8 * 2**20

# A location in the corpus. The tag is a hash of id and text that distinguishes rows sharing an id.
_LOCATION_DTYPE = np.dtype([("doc_id", "i8"), ("tag", "i4"), ("position", "i4")])
_ANCHOR_DTYPE = np.dtype(
    [("hash", "u8", (1,)), ("is_repeat", "?"), ("place", _LOCATION_DTYPE)]
)
_WINDOW_DTYPE = np.dtype(
    [("hash", "u8", (2,)), ("is_repeat", "?"), ("place", _LOCATION_DTYPE)]
)

# An entry's bucket depends on its block, so blocks must be deterministic across task retries.
_SORT_COLUMNS = ("tag", "doc_id")

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text binary"
)

_WORD_AND_SPACE = re.compile(rb"\S+\s*")

MarkedStep = Callable[[ColumnBatch, list[np.ndarray]], ColumnBatch]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int = 7,
    task_bytes: int = TASK_BYTES,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, `removed` (end-exclusive ranges of word indices) and
    `text`, the remaining words joined by single spaces. Words are not normalized, and windows are
    matched against the original input. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching but still returned.

    With `keep_layout`, only a removed word's trailing whitespace is dropped. All other line breaks
    and indentation are preserved, and a text with no removed words is returned unchanged.

    `period` only affects performance: a longer one gives fewer but shorter, less selective anchors.
    A task processes about `task_bytes` of text at a time and needs roughly 20 times that in memory.
    """
    if not 1 <= period <= window:
        raise ValueError("period must be from 1 to the window's length")
    texts = select_id_and_text(docs).withColumn("tag", F.hash("doc_id", "text"))
    n_bytes = texts.select(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(get_shuffle_partitions(docs), n_bytes // task_bytes)
    search = _PassageSearch(
        window, period, difference_cover(period), n_buckets, task_bytes
    )
    with TempTableScope() as scope:
        texts_with_id = texts.filter("doc_id IS NOT NULL")
        anchors = map_partitions(
            texts_with_id.sortWithinPartitions(*_SORT_COLUMNS),
            search.anchors,
            BUCKET_BATCH_SCHEMA,
        )
        shared_anchors = scope.store(search.repeats(anchors, _ANCHOR_DTYPE))
        windows = search.revisit(
            texts_with_id, shared_anchors, search.extend, BUCKET_BATCH_SCHEMA
        )
        duplicates = stored(search.repeats(windows, _WINDOW_DTYPE))
    result = search.revisit(
        texts, duplicates, partial(search.cut, keep_layout), _RESULT_SCHEMA
    )
    return result.withColumn("text", F.col("text").cast("string"))


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small difference cover modulo `period`, which is minimal for periods up to 21."""
    if period > 21:
        stride = int(period**0.5)
        multiples = (offset % period for offset in range(0, period + stride, stride))
        return tuple(sorted({*range(stride), *multiples}))
    candidates = (
        (0, *rest) for n in range(period) for rest in combinations(range(1, period), n)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


@dataclass(frozen=True)
class _PassageSearch:
    """Passage search stages. Hashes and documents are both partitioned into `n_slots` buckets."""

    window: int
    period: int
    cover: tuple[int, ...]
    n_slots: int
    task_bytes: int

    @property
    def anchor_length(self) -> int:
        """The maximum word count that fits in a window at each of its first `period` positions."""
        return self.window - self.period + 1

    def anchors(self, rows: Iterator[Record]) -> Iterator[ColumnBatch]:
        """Hash the anchors of every text with at least `window` words."""
        for block in iter_text_blocks(rows, self.task_bytes):
            words, lengths = hash_words(block["text"])
            doc_idx, period_idx = segment_indices(
                np.where(lengths >= self.window, lengths // self.period + 1, 0)
            )
            positions = (period_idx[:, None] * self.period + self.cover).ravel()
            doc_idx = np.repeat(doc_idx, len(self.cover))
            in_bounds = positions + self.anchor_length <= lengths[doc_idx]
            doc_idx = doc_idx[in_bounds]
            positions = positions[in_bounds]
            hashes = hash_sequences(
                words, offsets(lengths)[doc_idx] + positions, self.anchor_length
            )
            yield self._send(
                _build_entries(_ANCHOR_DTYPE, block, doc_idx, positions, [hashes])
            )

    def extend(
        self, block: ColumnBatch, shared_anchors: list[np.ndarray]
    ) -> ColumnBatch:
        """Fingerprint every window that contains a shared anchor."""
        texts = [
            text if len(matches) else b""
            for text, matches in zip(block["text"], shared_anchors)
        ]
        words, lengths = hash_words(texts)
        doc_idx, positions = segment_indices(lengths)
        anchors = np.concatenate(
            [
                matches + offset
                for matches, offset in zip(shared_anchors, offsets(lengths))
            ]
        )
        is_start = np.zeros(len(words), dtype=bool)
        for shift in range(self.period):
            is_start[anchors[positions[anchors] >= shift] - shift] = True
        starts = np.flatnonzero(
            is_start & (positions + self.window <= lengths[doc_idx])
        )
        hashes = [hash_sequences(words, starts, self.window, seed) for seed in (1, 2)]
        return self._send(
            _build_entries(
                _WINDOW_DTYPE, block, doc_idx[starts], positions[starts], hashes
            )
        )

    def cut(
        self, keep_layout: bool, block: ColumnBatch, duplicate_starts: list[np.ndarray]
    ) -> ColumnBatch:
        """Remove the windows that start at the given positions from each text."""
        results = []
        for doc_id, text, starts in zip(
            block["doc_id"], block["text"], duplicate_starts
        ):
            words = _WORD_AND_SPACE.findall(text) if keep_layout else text.split()
            is_gap = np.diff(starts, prepend=-np.inf, append=np.inf) > self.window
            span_starts = starts[is_gap[:-1]].tolist()
            span_ends = (starts[is_gap[1:]] + self.window).tolist()
            kept_words = []
            for start, end in zip([0, *span_ends], [*span_starts, len(words)]):
                kept_words += words[start:end]
            counts = {"n_words": len(words), "n_removed": len(words) - len(kept_words)}
            indent = text[: len(text) - len(text.lstrip())]
            cleaned_text = (
                b"".join([indent, *kept_words])
                if keep_layout
                else b" ".join(kept_words)
            )
            text_fields = {
                "removed": list(zip(span_starts, span_ends)),
                "text": cleaned_text,
            }
            results.append({"doc_id": doc_id} | counts | text_fields)
        return rows_to_columns(*results)

    def repeats(self, entry_batches: DataFrame, dtype: np.dtype) -> DataFrame:
        """Return the locations of duplicate entries, bucketed by document."""

        def find_duplicate_locations(group: Iterator[Record]) -> Iterator[ColumnBatch]:
            entries = deserialize_entries(group, dtype)
            locations = entries["place"][
                entries["is_repeat"] | _find_duplicates(entries)[0]
            ]
            yield serialize_by_bucket(locations, locations["tag"] % self.n_slots)

        return map_groups(
            entry_batches,
            ["slot"],
            find_duplicate_locations,
            BUCKET_BATCH_SCHEMA,
            n_groups=self.n_slots,
        )

    def revisit(
        self, texts: DataFrame, locations: DataFrame, step: MarkedStep, schema: str
    ) -> DataFrame:
        """Apply `step` to blocks of `texts`, with each text's sorted positions from `locations`."""
        bucketed = texts.withColumn("slot", F.pmod("tag", F.lit(self.n_slots)))
        combined = bucketed.unionByName(locations, allowMissingColumns=True)
        return map_groups(
            combined,
            ["slot"],
            partial(self._marked, step),
            schema,
            _SORT_COLUMNS,
            self.n_slots,
        )

    def _marked(
        self, step: MarkedStep, group: Iterator[Record]
    ) -> Iterator[ColumnBatch]:
        positions, empty = {}, np.zeros(0, dtype=np.int64)
        for is_location, rows in groupby(group, lambda row: row["tag"] is None):
            if is_location:
                positions = _group_positions_by_document(
                    deserialize_entries(rows, _LOCATION_DTYPE)
                )
                continue
            for block in iter_text_blocks(rows, self.task_bytes):
                doc_keys = zip(block["doc_id"], block["tag"])
                yield step(
                    block, [positions.get(doc_key, empty) for doc_key in doc_keys]
                )

    def _send(self, entries: np.ndarray) -> ColumnBatch:
        """Bucket entries by hash and serialize them for the shuffle.

        If a hash occurs in multiple documents of the block, only the entries with the smallest id
        go to its bucket. The rest are known duplicates and are bucketed by tag to avoid skew.
        """
        entries["is_repeat"], is_later = _find_duplicates(entries)
        shuffle_keys = entries["hash"][:, 0].copy()
        shuffle_keys[is_later] = hash64(entries["place"]["tag"][is_later])
        return serialize_by_bucket(entries, shuffle_keys % self.n_slots)


def _build_entries(
    dtype: np.dtype,
    block: ColumnBatch,
    doc_idx: np.ndarray,
    positions: np.ndarray,
    hashes: list,
) -> np.ndarray:
    entries = np.zeros(len(doc_idx), dtype=dtype)
    entries["hash"] = np.stack(hashes, axis=1)
    entries["place"]["doc_id"] = np.array(block["doc_id"])[doc_idx]
    entries["place"]["tag"] = np.array(block["tag"])[doc_idx]
    entries["place"]["position"] = positions
    return entries


def _find_duplicates(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: duplicate entries, and entries whose hash also occurs with a smaller id.

    The masks are identical for windows. An anchor is also flagged as a duplicate in its first
    document, because later documents must be compared against that document's windows.
    """
    hashes = np.ascontiguousarray(entries["hash"].T)
    order = np.argsort(hashes[0]) if len(hashes) == 1 else np.lexsort(hashes)
    starts = run_starts(hashes.take(order, axis=1))
    ids = entries["place"]["doc_id"][order]
    sizes = np.diff(starts, append=len(order))
    is_later, is_earlier = np.zeros((2, len(order)), dtype=bool)
    is_later[order] = ids > np.repeat(np.minimum.reduceat(ids, starts), sizes)
    if entries.dtype == _ANCHOR_DTYPE:
        is_earlier[order] = ids < np.repeat(np.maximum.reduceat(ids, starts), sizes)
    return is_later | is_earlier, is_later


def _group_positions_by_document(
    locations: np.ndarray,
) -> dict[tuple[int, int], np.ndarray]:
    doc_keys = np.stack([locations["doc_id"], locations["tag"]])
    order = np.lexsort(doc_keys)
    doc_keys = doc_keys[:, order]
    positions = locations["position"][order].astype(np.int64)
    starts = run_starts(doc_keys)
    unique_keys = zip(*doc_keys[:, starts].tolist())
    return dict(zip(unique_keys, map(np.sort, np.split(positions, starts[1:]))))
