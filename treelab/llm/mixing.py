"""Temperature mixing of sources. Built from SQL functions alone.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mix and 0
makes all sources equal. The exponent is bisected until the mix has the wanted entropy, unless the
smallest source would then be repeated too often. Each source is cut into blocks by hash, and read
in a new permutation of its blocks in every epoch until its token budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.llm.documents import document_key, word_count
from treelab.llm.tables import stored

# Every source has at least so many blocks, and the largest source's have at most so many tokens.
MIN_BLOCKS = 1024
TOKENS_PER_BLOCK = 2**23

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixSettings:
    """What the mix should look like.

    `target_entropy` is in bits. Without it, the target lies `evenness` of the way from the natural
    entropy to that of equal weights. No source is read more than `max_epochs` times. The mix has
    `token_budget` tokens, or as many as the input.
    """

    target_entropy: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    token_budget: int | None = None
    seed: int = 0


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """`mix_sources` by the `source` column, counting a text as its words and one end token."""
    return mix_sources(
        docs, F.col("source"), word_count() + 1, document_key(), settings
    )


def mix_sources(
    records: DataFrame,
    source: Column,
    tokens: Column,
    key: Column,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """One row for every time that a record is read in the mix.

    Returns `record` (a struct of all input columns), `n_tokens`, the source's `weight`, `epoch`,
    `token_offset` (the source's tokens read before it) and `progress`, from 0 to 1: sorting by it
    interleaves the sources at their weights. A source misses its budget by at most half a record.

    The draw depends on `key` and the seed, not on the file layout. Null is a source or key like any
    other, repeated rows are records of their own, and tokens that are null or below 1 count as 1.
    """
    table = stored(
        records.select(
            F.struct(source.cast("string").alias("name")).alias("source"),
            F.greatest(tokens.cast("long"), F.lit(1)).alias("n_tokens"),
            F.xxhash64(key, F.lit(settings.seed)).alias("draw"),
            F.struct("*").alias("record"),
        )
    )
    sizes = _source_size_histogram(table)
    budget = settings.token_budget
    budget = (
        sum(size * count for size, count in sizes.items()) if budget is None else budget
    )
    exponent = solve_exponent(sizes, budget, settings)
    weight = F.pow("source_tokens", exponent) / (_normaliser(sizes, exponent) or 1)

    n_blocks = max(MIN_BLOCKS, math.ceil(max(sizes, default=0) / TOKENS_PER_BLOCK))
    blocked = table.withColumn("block", F.pmod("draw", F.lit(n_blocks)))
    reads = blocked.join(
        _plan_block_reads(blocked, weight, budget, settings.seed), ["source", "block"]
    )
    shuffled = Window.partitionBy("source", "block", "epoch").orderBy(
        F.xxhash64("draw", "epoch"), "n_tokens"
    )
    placed = reads.withColumn(
        "token_offset", F.col("start") + _exclusive_cumsum("n_tokens", shuffled)
    )
    middle = F.col("token_offset") + F.col("n_tokens") / 2
    progress = (middle / F.col("budget")).alias("progress")
    return placed.filter(middle <= F.col("budget")).select(
        "record", "n_tokens", "weight", "epoch", "token_offset", progress
    )


def solve_exponent(
    sizes: Mapping[int, int], budget: int, settings: MixSettings
) -> float:
    """The largest exponent that reaches the target entropy, raised as the epoch limit demands.

    `sizes` maps a number of tokens to the number of sources that have so many.
    """
    if not sizes:
        return 1.0

    def entropy(exponent: float) -> float:
        total = _normaliser(sizes, exponent)
        weights = ((size**exponent / total, count) for size, count in sizes.items())
        return -math.fsum(
            count * weight * math.log2(weight) for weight, count in weights
        )

    def most_epochs(exponent: float) -> float:
        return budget * min(sizes) ** (exponent - 1) / _normaliser(sizes, exponent)

    if most_epochs(1.0) > settings.max_epochs:
        raise ValueError(
            f"{budget:,} tokens take more than {settings.max_epochs} epochs"
        )
    target = settings.target_entropy
    if target is None:
        natural = entropy(1.0)
        highest = math.log2(sum(sizes.values()))
        target = natural + settings.evenness * (highest - natural)
    return max(
        _bisect_exponent(lambda exponent: entropy(exponent) < target),
        _bisect_exponent(lambda exponent: most_epochs(exponent) <= settings.max_epochs),
    )


def _bisect_exponent(holds: Callable[[float], bool]) -> float:
    """Where between 0 and 1 a condition starts to hold; 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _normaliser(sizes: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sizes.items())


def _source_size_histogram(table: DataFrame) -> dict[int, int]:
    """The number of sources by size. However many sources, N tokens make under sqrt(2N) sizes."""
    totals = table.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    return dict(totals.groupBy("size").count().collect())


def _plan_block_reads(
    blocked: DataFrame, weight: Column, budget: int, seed: int
) -> DataFrame:
    """One row for each block and epoch whose `start`, in tokens, is within its source's budget."""
    blocks = (
        blocked.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn(
            "source_tokens", F.sum("block_tokens").over(Window.partitionBy("source"))
        )
        .withColumns(
            {"weight": weight, "budget": F.round(weight * budget).cast("long")}
        )
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int(budget div source_tokens)))")
        )
    )
    permuted = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64("source", "epoch", F.lit(seed), "block"), "block"
    )
    start = F.col("epoch") * F.col("source_tokens") + _exclusive_cumsum(
        "block_tokens", permuted
    )
    return blocks.withColumn("start", start).filter("start < budget")


def _exclusive_cumsum(name: str, order: Window) -> Column:
    return F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        name
    )
