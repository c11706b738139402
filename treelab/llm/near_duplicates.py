"""Near-duplicate detection by weighted Jaccard: BagMinHash, LSH banding and exact verification.

1. Documents with identical shingle bags are deduplicated into one *node*.
2. Nodes whose signatures match in a band share an LSH bucket. A bucket's highest-degree node is its
   *leader*, and all buckets with the same leader form a *candidate group*.
3. Each group is split into blocks of bounded size. One task verifies a block plus the leader and
   emits at most one edge per node. This resolves small groups and large clusters of duplicates.
4. In groups with multiple blocks, a node remains a candidate only if enough of its shingles occur
   in other components to allow another edge. Blocks of these nodes are compared pairwise, except
   within the group's largest component.

Any two nodes that share a bucket are therefore verified, already connected, or proven dissimilar.
Bucket sizes are not capped and candidate pairs are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.llm import bag_minhash
from treelab.llm.components import connected_components, map_to_components
from treelab.llm.documents import select_id_and_text, join_documents
from treelab.llm.outside_overlap import cross_component_overlap
from treelab.llm.tables import TempTableScope, hash_bucket, salted_join, stored
from treelab.llm.tasks import (
    ColumnBatch,
    Record,
    map_groups,
    map_partitions,
    iter_text_blocks,
)

BLOCK_BYTES = 2**18

# The first pass reads each node once at any block size, so it can use smaller, more even blocks.
FIRST_PASS_SPLIT = 4


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, LSH and block size settings for near-duplicate detection.

    Two texts of similarity s share no band with probability (1 - s**band_rows)**n_bands, or 3 in a
    million at 0.8. Blocks are limited to roughly `block_nodes` nodes or `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    block_nodes: int = 512
    block_shingles: int = 2**19

    def blocks_for(self, load: Column) -> Column:
        """Return the number of blocks needed for nodes with this total `load`."""
        return F.ceil(load / self.block_shingles)


def near_duplicate_clusters(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Assign each row to a cluster: its connected component in the similarity graph.

    Returns `doc_id`, `text_hash` (distinguishes rows that share an id), `class_id` (the cluster's
    smallest id), `class_size` and `kept`, which is true for exactly one row with that id. A null id
    is kept only if its cluster has no other. ASCII case and whitespace type are ignored. Texts
    shorter than a shingle match only on identical words, so null and blank texts form one cluster.
    """
    texts = select_id_and_text(docs)
    with TempTableScope() as scratch:
        signatures = map_partitions(
            texts.withColumn("text_hash", F.xxhash64("text")),
            partial(_compute_minhashes, settings),
            "doc_id long, text_hash long, bag_digest binary, load long, buckets array<long>",
        )
        rows = scratch.store(
            signatures.withColumn("row_no", F.monotonically_increasing_id())
        )
        nodes = scratch.store(_deduplicate_bags(rows))
        groups = _build_candidate_groups(nodes, scratch)
        candidates = nodes.join(groups, "node", "semi").select(
            "doc_id", "text_hash", "node"
        )
        candidate_texts = join_documents(texts, candidates).select(
            "node", "document.text"
        )
        bags = map_partitions(
            candidate_texts,
            partial(_compute_shingle_bags, settings),
            "node long, bag binary",
        )
        components = _verified_components(
            groups, scratch.store(bags), settings, scratch
        )
        return stored(_assign_clusters(rows, nodes, components, scratch))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per cluster, as chosen by `near_duplicate_clusters`, with all its columns."""
    representatives = (
        near_duplicate_clusters(docs, settings)
        .filter("kept")
        .select("doc_id", "text_hash")
    )
    return join_documents(docs, representatives).select("document.*")


def _compute_minhashes(
    settings: NearDuplicateSettings, rows: Iterator[Record]
) -> Iterator[ColumnBatch]:
    for block in iter_text_blocks(rows, BLOCK_BYTES):
        bags = bag_minhash.shingle_bags(block["text"], settings.shingle_words)
        signatures = bag_minhash.compute_signatures(
            bags, settings.n_bands * settings.band_rows
        )
        sizes = np.array(list(map(len, bags)))
        yield block | {
            "bag_digest": list(map(xxhash.xxh3_128_digest, bags)),
            "load": np.maximum(sizes, settings.block_shingles // settings.block_nodes),
            "buckets": list(bag_minhash.band_keys(signatures, settings.n_bands)),
        }


def _compute_shingle_bags(
    settings: NearDuplicateSettings, rows: Iterator[Record]
) -> Iterator[ColumnBatch]:
    for block in iter_text_blocks(rows, BLOCK_BYTES):
        bags = bag_minhash.shingle_bags(block["text"], settings.shingle_words)
        yield {"node": block["node"], "bag": [bag.tobytes() for bag in bags]}


def _first_row(*columns: str) -> Column:
    """Aggregate to the row with the smallest id (nulls last), as a struct named `first`."""
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", *columns)
    return F.min(row).alias("first")


def _deduplicate_bags(rows: DataFrame) -> DataFrame:
    """Return one node per distinct bag, using its first row's `row_no` as the node id."""
    first = _first_row("row_no", "load", "buckets")
    bags = rows.groupBy("bag_digest").agg(first, F.count("*").alias("copies"))
    return bags.select("bag_digest", "copies", "first.*").withColumnRenamed(
        "row_no", "node"
    )


def _build_candidate_groups(nodes: DataFrame, scratch: TempTableScope) -> DataFrame:
    """Return `leader`, `node` and `load` for each candidate group member, including the leader."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = scratch.store(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    degree = F.sum(F.col("count") - 1).over(Window.partitionBy("node")).alias("reach")
    members = salted_join(entries, shared_buckets, "bucket", n_rows="count")
    members = scratch.store(members.select("bucket", "node", degree))
    leader = F.max(F.struct("reach", "node"))["node"].alias("leader")
    leaders = scratch.store(
        members.groupBy("bucket").agg(leader, F.count("*").alias("count"))
    )
    assignments = salted_join(members, leaders, "bucket", n_rows="count").select(
        "leader", "node"
    )
    groups = scratch.store(
        assignments.distinct().join(nodes.select("node", "load"), "node")
    )
    scratch.release(shared_buckets, members, leaders)
    return groups


def _verified_components(
    groups: DataFrame,
    bags: DataFrame,
    settings: NearDuplicateSettings,
    scratch: TempTableScope,
) -> DataFrame:
    """Verify the candidate groups and return the connected `component` of each `node` in them."""
    n_blocks = settings.blocks_for(F.sum("load") * FIRST_PASS_SPLIT).alias("n_blocks")
    block_counts = groups.groupBy("leader").agg(n_blocks)
    groups = scratch.store(salted_join(groups, block_counts, "leader"))
    blocks = F.when(
        F.col("node") == F.col("leader"), F.expr("sequence(0, n_blocks - 1)")
    )
    blocks = blocks.otherwise(F.array(hash_bucket(F.col("n_blocks"), "node")))
    tiles = groups.select("leader", "node", F.explode(blocks).alias("tile"))
    initial_components = connected_components(
        _find_similarity_edges(tiles, bags, settings.threshold), scratch
    )
    singletons = bags.select("node", F.col("node").alias("component"))
    components = scratch.store(
        map_to_components(singletons, "component", initial_components)
    )

    unresolved = groups.filter("n_blocks > 1 AND node != leader").drop("n_blocks")
    unresolved = scratch.store(
        _filter_unresolved_groups(unresolved.join(components, "node"))
    )
    if unresolved.isEmpty():
        return components
    candidates = _cross_component_candidates(unresolved, bags, settings, scratch)
    unresolved = scratch.store(unresolved.join(candidates, "node"))
    edges = _find_similarity_edges(
        _build_comparison_tiles(unresolved, settings), bags, settings.threshold
    )
    edges = map_to_components(
        map_to_components(edges, "node", components), "other", components
    )
    merged_components = connected_components(
        edges.filter("node != other").distinct(), scratch
    )
    return map_to_components(components, "component", merged_components)


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of candidate groups that still span multiple components."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    unresolved = (
        members.groupBy("leader")
        .agg(is_mixed, F.count("*").alias("count"))
        .filter("is_mixed")
    )
    return salted_join(members, unresolved, "leader", n_rows="count").select(
        members.columns
    )


def _cross_component_candidates(
    members: DataFrame,
    bags: DataFrame,
    settings: NearDuplicateSettings,
    scratch: TempTableScope,
) -> DataFrame:
    """Return nodes that share enough shingles with other components to allow an edge to one."""
    node_bags = scratch.store(members.drop("leader").distinct().join(bags, "node"))
    n_blocks = node_bags.select(settings.blocks_for(F.sum("load"))).first()[0]
    return (
        cross_component_overlap(node_bags, n_blocks)
        .filter(F.col("share") >= settings.threshold)
        .drop("share")
    )


def _build_comparison_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles that compare each node outside its group's largest component to the whole group.

    Those nodes fill the first blocks and the largest component the rest. A tile is a block pair.
    """
    loads = members.groupBy("leader", "component").agg(F.sum("load").alias("load"))
    plans = loads.groupBy("leader").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        settings.blocks_for(F.sum("load") - F.max("load")).alias("n_outside"),
        settings.blocks_for(F.max("load")).alias("n_inside"),
    )
    n_outside = F.col("n_outside")
    n_inside = F.col("n_inside")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outside + hash_bucket(n_inside, "node"))
    block = block.otherwise(hash_bucket(n_outside, "node"))
    n_pairs = F.when(in_largest, n_outside).otherwise(n_outside + n_inside)
    planned = salted_join(members, plans.filter(n_outside > 0), "leader")
    replicated = planned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_pairs - 1))
    )
    tile = F.greatest(block, "partner") * n_outside + F.least(block, "partner")
    return replicated.select("leader", "node", tile.alias("tile"))


def _find_similarity_edges(
    tiles: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    verify = partial(_verify_tile, threshold)
    return map_groups(
        tiles.join(bags, "node"), ["leader", "tile"], verify, "node long, other long"
    )


def _verify_tile(threshold: float, tile: Iterator[Record]) -> Iterator[ColumnBatch]:
    """Link each node to the smallest node in its connected component within the tile."""
    bags = {row["node"]: np.frombuffer(row["bag"], dtype=np.uint64) for row in tile}
    nodes = np.array(sorted(bags))
    is_similar = (
        bag_minhash.pairwise_jaccard([bags[node] for node in nodes]) >= threshold
    )
    roots = np.full(len(nodes), -1)
    for root in range(len(nodes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (roots < 0))
    is_non_root = nodes[roots] != nodes
    if is_non_root.any():
        yield {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}


def _assign_clusters(
    rows: DataFrame, nodes: DataFrame, components: DataFrame, scratch: TempTableScope
) -> DataFrame:
    """Assign clusters. Most rows are singletons, so only the rest are aggregated and joined back."""
    nodes = nodes.drop("buckets", "load", "no_id").join(components, "node", "left")
    grouped = nodes.filter("component IS NOT NULL OR copies > 1")
    grouped = scratch.store(
        grouped.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = grouped.groupBy("component").agg(
        _first_row("node"), F.sum("copies").alias("size")
    )
    bags = grouped.select("component", "bag_digest", "copies")
    bags = scratch.store(salted_join(bags, clusters, "component"))
    rows = rows.select("doc_id", "text_hash", "row_no", "bag_digest")
    return salted_join(rows, bags, "bag_digest", "left", n_rows="copies").selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "coalesce(first.node, row_no) = row_no AS kept",
    )
