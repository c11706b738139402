"""Exact top-k inner product search, using selection on global score histograms.

Queries and candidates are partitioned into blocks, and a task multiplies one block of each. Instead
of shuffling scores, the task emits a histogram per query over that query's score interval. The
summed histograms identify the bin containing the k-th score, which becomes the next interval. Once
the bin width is 1 the k-th score is known, and a final pass returns the rows at or above it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.llm.arrays import segment_indices
from treelab.llm.tables import TempTableScope, hash_bucket, stored
from treelab.llm.tasks import ColumnBatch

HISTOGRAM_BITS = 10

# Target number of vectors per block, reduced if the block would exceed the component limit.
BLOCK_VECTORS = 4096
BLOCK_COMPONENTS = 2**21
QUERIES_PER_BATCH = 256

# Up to this squared norm, scores and their differences fit in 64 bits.
MAX_SQUARED_NORM = 2.0**60

_SCORE_SENTINEL = -(2**62)

TileFunc = Callable[[pa.Table, np.ndarray, np.ndarray], ColumnBatch]


def quantise(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if x is null, non-finite or too large."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have a `vec_id` and an integer `vector`. The score is the exact inner product, ties
    go to the smaller id, and candidates with the query's own id are excluded. Shorter vectors are
    zero-padded. Duplicate rows are treated as separate queries or candidates. A row is dropped
    if its id, its vector or a component is null, or its squared norm exceeds `MAX_SQUARED_NORM`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with TempTableScope() as scope:
        queries, candidates = scope.store(_filter_valid_vectors(queries)), scope.store(
            _filter_valid_vectors(candidates)
        )
        tiling = _Tiling.plan(queries, candidates)
        # The interval [low, low + 2**bits) contains the k-th score and `needed` of the top k rows.
        bits = tiling.score_bits + 1
        low = F.lit(-(2**tiling.score_bits)).cast("long")
        searches = queries.withColumns({"low": low, "needed": F.lit(k).cast("long")})
        while bits:
            bin_bits = max(bits - HISTOGRAM_BITS, 0)
            step = partial(_build_histograms, bits, bin_bits)
            counts = tiling.scan(searches, step, "row_no long, bin long, count long")
            searches, bits = (
                scope.store(_narrow_score_intervals(searches, counts, bin_bits)),
                bin_bits,
            )
        schema = "row_no long, query_id long, vec_id long, score long"
        rank_window = Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
        ranked = tiling.scan(searches, _select_top_candidates, schema).select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return stored(ranked.filter(F.col("rank") <= k))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return (
        typed.withColumn(
            "norm", F.expr("aggregate(vector, 0D, (sum, x) -> sum + 1D * x * x)")
        )
        .filter(F.col("vec_id").isNotNull() & (F.col("norm") <= MAX_SQUARED_NORM))
        .withColumn("row_no", F.monotonically_increasing_id())
    )


@dataclass(frozen=True)
class _Tiling:
    """Block partitioning of queries and candidates. Absolute scores are at most 2**score_bits."""

    candidates: DataFrame
    n_query_blocks: int
    n_candidate_blocks: int
    width: int
    score_bits: int

    @classmethod
    def plan(cls, queries: DataFrame, candidates: DataFrame) -> _Tiling:
        agg_exprs = (
            "count(*)",
            "coalesce(max(size(vector)), 0)",
            "coalesce(max(norm), 0)",
        )
        stats = (df.selectExpr(*agg_exprs).first() for df in (queries, candidates))
        counts, widths, norms = zip(*stats)
        width = max(*widths, 1)
        block_vectors = min(BLOCK_VECTORS, math.ceil(BLOCK_COMPONENTS / width))
        n_blocks = (count // block_vectors + 1 for count in counts)
        # The Cauchy-Schwarz bound, with a margin for rounding error in the norms.
        max_score = math.ceil(1.001 * math.sqrt(math.prod(norms)))
        return cls(candidates, *n_blocks, width, max_score.bit_length())

    def scan(self, searches: DataFrame, step: TileFunc, schema: str) -> DataFrame:
        """Score all queries against all candidates and apply `step` to each batch of scores."""
        n_blocks = {
            "query_block": self.n_query_blocks,
            "candidate_block": self.n_candidate_blocks,
        }

        def group_by_tile(rows: DataFrame, block_col: str, other_block_col: str):
            other_blocks = F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(n_blocks[other_block_col] - 1))
            )
            bucketed = rows.withColumn(
                block_col, hash_bucket(n_blocks[block_col], "row_no")
            )
            return bucketed.withColumn(other_block_col, other_blocks).groupBy(*n_blocks)

        # Doubles multiply faster, and are exact while every partial sum stays below 2**53.
        number_type = np.float64 if self.score_bits <= 53 else np.int64
        score_tile = partial(_score_tile, step, self.width, number_type)
        tiles = group_by_tile(searches, "query_block", "candidate_block").cogroup(
            group_by_tile(self.candidates, "candidate_block", "query_block")
        )
        return tiles.applyInArrow(
            lambda left, right: pa.concat_tables(score_tile(left, right)), schema
        )


def _score_tile(
    step: TileFunc,
    width: int,
    number_type: type,
    searches: pa.Table,
    candidates: pa.Table,
) -> Iterator[pa.Table]:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    matrix = _to_matrix(candidates, width, number_type)
    for offset in range(0, max(len(searches), 1), QUERIES_PER_BATCH):
        batch = searches.slice(offset, QUERIES_PER_BATCH)
        scores = (_to_matrix(batch, width, number_type) @ matrix.T).astype(np.int64)
        scores[_to_column_vector(batch, "vec_id") == ids] = _SCORE_SENTINEL
        yield pa.table(step(batch, ids, scores))


def _to_matrix(rows: pa.Table, width: int, number_type: type) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), width), dtype=number_type)
    matrix[segment_indices(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _to_column_vector(searches: pa.Table, name: str) -> np.ndarray:
    return searches[name].to_numpy()[:, None]


def _build_histograms(
    bits: int, bin_bits: int, searches: pa.Table, _: np.ndarray, scores: np.ndarray
) -> ColumnBatch:
    """Count scores by query and bin.

    Bins below this tile's local k-th score are pruned, since they cannot contain the global one.
    """
    n_bins = 2 ** (bits - bin_bits)
    bins = (scores - _to_column_vector(searches, "low")) >> bin_bits
    flat_bins = (bins + n_bins * np.arange(len(bins))[:, None])[
        (bins >= 0) & (bins < n_bins)
    ]
    counts = np.bincount(flat_bins, minlength=len(bins) * n_bins).reshape(
        len(bins), n_bins
    )
    n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bins = np.nonzero(
        (counts > 0) & (n_higher < _to_column_vector(searches, "needed"))
    )
    row_nos = searches["row_no"].to_numpy()[query_idx]
    return {"row_no": row_nos, "bin": bins, "count": counts[query_idx, bins]}


def _narrow_score_intervals(
    searches: DataFrame, counts: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each query's interval to the lowest bin that contains one of its top k scores."""
    bin_window = Window.partitionBy("row_no").orderBy(F.desc("bin"))
    running_count = F.sum("count").over(bin_window)
    histograms = (
        counts.groupBy("row_no", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "higher": running_count - F.col("count"),
                "next": F.lead("bin").over(bin_window),
            }
        )
    )
    kth_bins = searches.join(histograms, "row_no").filter(
        "higher < needed AND (higher + count >= needed OR next IS NULL)"
    )
    low = F.col("low") + F.shiftleft("bin", bin_bits)
    needed = F.col("needed") - F.col("higher")
    return kth_bins.withColumns({"low": low, "needed": needed}).select(searches.columns)


def _select_top_candidates(
    searches: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> ColumnBatch:
    """Return the candidates above the k-th score, plus up to `needed` ties in id order."""
    kth_score = _to_column_vector(searches, "low")
    is_tied = scores == kth_score
    is_tied &= is_tied.cumsum(axis=1) <= _to_column_vector(searches, "needed")
    query_idx, candidate_idx = np.nonzero((scores > kth_score) | is_tied)
    return {
        "row_no": searches["row_no"].to_numpy()[query_idx],
        "query_id": searches["vec_id"].to_numpy()[query_idx],
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }
