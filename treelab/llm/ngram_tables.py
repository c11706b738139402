"""Distributed n-gram counting and lookup over partitioned tables.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would be several
times the size of the text. Instead, each row holds a whole *part*: a block of documents or a table
partition. Parts exchange packets of deduplicated n-grams, so each part sends an n-gram only once,
regardless of its frequency.

Each part sends to at most `fan_out` destinations, which keeps packets large at any partition count.
With more partitions than that, packets are first routed to a *span* (a range of partitions). As in
a tree aggregation, a *relay* merges several senders' packets for one span and forwards the result
to narrower spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.llm import ngrams
from treelab.llm.arrays import group_order, take_unchecked
from treelab.llm.tables import TempTableScope, hash_bucket
from treelab.llm.tasks import (
    ColumnBatch,
    Record,
    PartitionFunc,
    map_groups,
    map_partitions,
)

REPLY_BATCH_SIZE = 64

_PACKET_SCHEMA = "part long, sender long, n_grams long, packet binary"
_PARTITION_COUNTS_SCHEMA = (
    "part long, entries binary, n_grams long, n_rare array<long>, "
    "frequent array<struct<gram: array<long>, count: long>>"
)

# Chosen to avoid the seeds used by the hash tables within a partition.
_CONTEXT_SEED, _WORD_SEED = 1001, 1002

NgramExtractor = Callable[[Record], np.ndarray]
NgramCounter = Callable[[Record], tuple[np.ndarray, np.ndarray]]
LookupFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramPartitioner:
    """Assigns n-grams to table partitions.

    N-grams are hash-partitioned by context (all words but the last). To limit skew, each frequent
    context in `split` is salted by last word across the number of partitions given in `spreads`.
    """

    n_parts: int
    fan_out: int
    split: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of_words(cls, n_parts: int, fan_out: int) -> NgramPartitioner:
        """Create a unigram partitioner, which salts the empty context across all partitions."""
        return cls(
            n_parts, fan_out, np.zeros((0, 1), dtype=np.int64), np.array([n_parts])
        )

    @property
    def order(self) -> int:
        """The number of words in an n-gram."""
        return len(self.split) + 1

    @property
    def spans(self) -> list[int]:
        """The number of partitions per span at each routing stage, ending with 1."""
        n_stages = next(n for n in count(1) if self.fan_out**n >= self.n_parts)
        return [
            math.ceil(self.n_parts ** (1 / n_stages)) ** n
            for n in reversed(range(n_stages))
        ]

    def deal(self, grams: np.ndarray, span: int) -> Iterator[tuple[int, np.ndarray]]:
        """Group `grams` by span, returning (span id, indices) for each non-empty span in order."""
        part_ids = ngrams.hash_to_slots(grams[:-1], self.n_parts, _CONTEXT_SEED)
        context_idx = ngrams.NgramIndex(self.split).find(grams[:-1])
        skewed_idx = np.flatnonzero(context_idx >= 0)
        n_salts = self.spreads[context_idx[skewed_idx]]
        salts = ngrams.hash_to_slots(
            take_unchecked(grams[-1:], skewed_idx), n_salts, _WORD_SEED
        )
        part_ids[skewed_idx] = (part_ids[skewed_idx] + salts) % self.n_parts
        order, span_ids, bounds = group_order(part_ids // span)
        return zip(span_ids.tolist(), np.split(order, bounds[1:-1]))

    def with_relays(self, packets: DataFrame, span: int, n_senders: int) -> DataFrame:
        """Assign each packet a `relay` in its span. Each relay gets about one sender's volume."""
        n_relays = math.ceil(n_senders * span / self.n_parts) or 1
        return packets.withColumn("relay", hash_bucket(n_relays, "sender"))


@dataclass(frozen=True)
class NgramTable:
    """A lookup table with one row per partition.

    `open_part` builds a lookup function from a row. A lookup returns `n_values` values per n-gram.
    """

    rows: DataFrame
    layout: NgramPartitioner
    open_part: Callable[[Record], LookupFn]
    n_values: int = 1


def count_ngrams(
    blocks: DataFrame,
    count_fn: NgramCounter,
    partitioner: NgramPartitioner,
    max_rare: int,
    min_frequent: int,
) -> DataFrame:
    """Aggregate the blocks' sorted n-gram counts into one row per partition, including empty ones.

    Each row has the packed `entries` (decoded by `read_counts`), their number (`n_grams`), a
    histogram of counts 1 to `max_rare` (`n_rare`), and the `frequent` n-grams with their counts.
    """

    def emit_counts(rows: Iterator[Record]) -> Iterator[ColumnBatch]:
        for block in rows:
            yield _send(
                block["part"], partitioner, partitioner.spans[0], *count_fn(block)
            )

    def merge_and_forward(span: int, group: Iterator[Record]) -> Iterator[ColumnBatch]:
        group = list(group)
        yield _send(group[0]["relay"], partitioner, span, *_merge_counts(group))

    def finalize_partition(group: Iterator[Record]) -> Iterator[ColumnBatch]:
        group = list(group)
        grams, counts = _merge_counts(group)
        frequent = np.flatnonzero(counts >= min_frequent)
        yield {
            "part": [group[0]["part"]],
            "entries": [_pack_ngrams(grams, counts)],
            "n_grams": [len(counts)],
            "n_rare": [
                np.bincount(counts[counts <= max_rare], minlength=max_rare + 1)[1:]
            ],
            "frequent": [
                list(zip(grams[:, frequent].T.tolist(), counts[frequent].tolist()))
            ],
        }

    packets = map_partitions(blocks, emit_counts, _PACKET_SCHEMA)
    for span, next_span in zip(partitioner.spans, partitioner.spans[1:]):
        routed = partitioner.with_relays(packets, span, blocks.count())
        packets = map_groups(
            routed,
            ["part", "relay"],
            partial(merge_and_forward, next_span),
            _PACKET_SCHEMA,
        )
    empty_packet = F.lit(
        _pack_ngrams(np.zeros((partitioner.order + 1, 0), dtype=np.int64))
    )
    placeholders = blocks.sparkSession.range(partitioner.n_parts).select(
        "id", empty_packet
    )
    packets = packets.select("part", "packet").union(placeholders)
    return map_groups(
        packets,
        ["part"],
        finalize_partition,
        _PARTITION_COUNTS_SCHEMA,
        n_groups=partitioner.n_parts,
    )


def read_counts(entries: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a partition's entries into its sorted n-grams and their counts."""
    matrix = ngrams.unpack(entries)
    return ngrams.delta_decode(matrix[:-1]), matrix[-1].copy()


def lookup_ngrams(
    queries: DataFrame,
    extract_ngrams: NgramExtractor,
    table: NgramTable,
    build_result: Callable[..., ColumnBatch],
    schema: str,
    materialize: Callable[[DataFrame], DataFrame],
    stage: int = 0,
) -> DataFrame:
    """Look up the n-grams of each row of `queries` and `materialize` the output of `build_result`.

    `queries` must already be materialized. `build_result` receives a row, its n-grams and one array
    per value, aligned with the n-grams. Replies contain only values, in request order, so the
    n-grams are never shuffled back.
    """
    partitioner = table.layout
    n_values = table.n_values
    span = partitioner.spans[stage]

    def emit_requests(rows: Iterator[Record]) -> Iterator[ColumnBatch]:
        for row in rows:
            yield _send(
                row["part"],
                partitioner,
                span,
                ngrams.count_occurrences(extract_ngrams(row))[0],
            )

    def merge_replies(rows: Iterator[Record]) -> Iterator[ColumnBatch]:
        row = next(rows)
        query_grams = extract_ngrams(row)
        unique_grams, inverse = ngrams.distinct(query_grams)
        values = np.empty((n_values, unique_grams.shape[1]))
        for (_, indices), reply in zip(
            partitioner.deal(unique_grams, span), rows, strict=True
        ):
            reply_values = ngrams.unpack_floats(reply["packet"]).reshape(n_values, -1)
            for target, source in zip(values, reply_values):
                target[indices] = source
        yield build_result(row, query_grams, *take_unchecked(values, inverse))

    with TempTableScope() as temp_tables:
        requests = map_partitions(queries, emit_requests, _PACKET_SCHEMA)
        if span == 1:
            serve = partial(_serve_lookups, table.open_part)
            reply_packets = _cogroup_packets(
                requests, table.rows, serve, _PACKET_SCHEMA, partitioner.n_parts
            )
            replies = temp_tables.store(reply_packets)
        else:
            relays = temp_tables.store(
                _group_requests_by_relay(
                    partitioner.with_relays(requests, span, queries.count())
                )
            )
            replies = lookup_ngrams(
                relays,
                _get_relay_ngrams,
                table,
                _split_relay_replies,
                _PACKET_SCHEMA,
                temp_tables.store,
                stage + 1,
            )
            temp_tables.release(relays)
        return materialize(_cogroup_packets(replies, queries, merge_replies, schema))


def _cogroup_packets(
    packets: DataFrame,
    parts: DataFrame,
    func: PartitionFunc,
    schema: str,
    n_parts: int | None = None,
) -> DataFrame:
    """Apply `func` to each row of `parts` followed by that part's packets, ordered by sender."""
    combined = parts.unionByName(packets, allowMissingColumns=True)
    return map_groups(
        combined, ["part"], func, schema, order=["sender"], n_groups=n_parts
    )


def _serve_lookups(
    open_part: Callable[[Record], LookupFn], rows: Iterator[Record]
) -> Iterator[ColumnBatch]:
    part = next(rows)
    lookup = open_part(part)
    for requests in batched(rows, REPLY_BATCH_SIZE):
        yield _build_replies(
            part["part"], requests, map(lookup, map(_unpack_request, requests))
        )


def _group_requests_by_relay(requests: DataFrame) -> DataFrame:
    """Collect `requests` into one row per relay, which looks them up on behalf of their senders."""
    request_list = F.collect_list(F.struct("sender", "n_grams", "packet")).alias(
        "requests"
    )
    relays = requests.groupBy(F.col("part").alias("span_no"), "relay").agg(request_list)
    return relays.withColumn("part", F.monotonically_increasing_id())


def _get_relay_ngrams(relay: Record) -> np.ndarray:
    return np.hstack(list(map(_unpack_request, relay["requests"])))


def _split_relay_replies(
    relay: Record, _: np.ndarray, *values: np.ndarray
) -> ColumnBatch:
    ends = np.cumsum([request["n_grams"] for request in relay["requests"]])
    return _build_replies(
        relay["span_no"], relay["requests"], np.hsplit(np.stack(values), ends[:-1])
    )


def _send(
    sender: int,
    partitioner: NgramPartitioner,
    span: int,
    grams: np.ndarray,
    *payloads: np.ndarray,
) -> ColumnBatch:
    """Serialize sorted n-grams and their aligned `payloads` into one packet per target span."""
    span_indices = dict(partitioner.deal(grams, span))
    return {
        "part": list(span_indices),
        "sender": [sender] * len(span_indices),
        "n_grams": list(map(len, span_indices.values())),
        "packet": [
            _pack_ngrams(*(take_unchecked(arr, idx) for arr in (grams, *payloads)))
            for idx in span_indices.values()
        ],
    }


def _build_replies(
    sender: int, requests: Sequence[Record], values: Iterable[np.ndarray]
) -> ColumnBatch:
    return {
        "part": [request["sender"] for request in requests],
        "sender": [sender] * len(requests),
        "n_grams": [request["n_grams"] for request in requests],
        "packet": list(map(ngrams.pack_floats, values)),
    }


def _pack_ngrams(grams: np.ndarray, *payloads: np.ndarray) -> bytes:
    return ngrams.pack([*ngrams.delta_encode(grams), *payloads])


def _unpack_request(request: Record) -> np.ndarray:
    return ngrams.delta_decode(ngrams.unpack(request["packet"]))


def _merge_counts(packets: Sequence[Record]) -> tuple[np.ndarray, np.ndarray]:
    return ngrams.sum_counts(
        *map(np.hstack, zip(*(read_counts(row["packet"]) for row in packets)))
    )
