"""Partition and sort encoded rows deterministically for Spark ML.

Spark ML seeds its random number generator per partition and samples in row order. Rows are
therefore hash-partitioned, with a partition count that depends only on the row count, and sorted by
value. Adjacent rows then also take the same branches, which speeds up forest training by a third.

Every row has `REPEATS`, the number of records it represents, and optionally its record's `KEY`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import (
    column_list,
    constant_array,
    aliased_columns,
    quoted,
    value_at,
)
from treelab.operators.counting import aggregate_by_numeric_value
from treelab.operators.running import running_totals
from treelab.sources.literal_rows import TooManyRowsError, collect_bounded
from treelab.sources.shared_folder import checkpointed

KEY, REPEATS = "_key", "_repeats"

MAX_PARTITION_ROWS = 1_000_000

# Row limit for using a single partition. The partition count doubles when the row count quadruples.
_SINGLE_PARTITION_ROWS = 4_000

# Number of candidate quantiles computed per bin when choosing bin centres.
_QUANTILES_PER_BIN = 32


def partition_count(n_rows: int) -> int:
    """Return the number of training partitions for `n_rows`, regardless of cluster size."""
    exponent = math.ceil(math.log(max(n_rows / _SINGLE_PARTITION_ROWS, 1), 4))
    return max(2**exponent, math.ceil(n_rows / MAX_PARTITION_ROWS))


def explode_repeats(df: DataFrame, n_records: int) -> DataFrame:
    """Expand to one row per record, spreading duplicates across partitions to avoid skew."""
    n_partitions = partition_count(n_records)
    value_columns = _value_columns(df)
    if KEY in df.columns:
        return _sort_within_partitions(df.repartition(n_partitions, KEY).drop(KEY))
    # Without a key, count duplicate rows and distribute their copies round-robin.
    offset_expr = f"explode(sequence(0, least({REPEATS}, {n_partitions}) - 1)) AS _turn"
    offsets_df = _sum_repeats(df).selectExpr("*", offset_expr)
    start_partition = f"pmod(xxhash64({column_list(value_columns)}), {n_partitions})"
    partitioned_df = offsets_df.repartitionById(
        n_partitions, F.expr(f"int(({start_partition} + _turn) % {n_partitions})")
    )
    n_copies = f"({REPEATS} - _turn + {n_partitions - 1}) DIV {n_partitions}"
    copies_expr = f"explode(array_repeat(1L, int({n_copies}))) AS {REPEATS}"
    return _sort_within_partitions(
        partitioned_df.selectExpr(*map(quoted, value_columns), copies_expr)
    )


def merge_repeated_rows(
    df: DataFrame, continuous: Sequence[str], max_bins: int
) -> tuple[DataFrame, int]:
    """Merge duplicates into weighted rows and return them with their row count.

    If a continuous feature has more than `max_bins` distinct values, each is first mapped to the
    nearest of up to `max_bins` quantiles over all records. Split thresholds lie midway between two
    quantiles, so they separate the binned values exactly as they do the original ones.
    """
    df = checkpointed(_sum_repeats(df))
    centres = {name: _bin_centres(df, name, max_bins) for name in continuous}
    binned_columns = {
        name: F.expr(_nearest_centre_sql(name, values))
        for name, values in centres.items()
        if values
    }
    if binned_columns:
        df = checkpointed(_sum_repeats(df.withColumns(binned_columns)))
    n_rows = df.count()
    partitioned_df = df.repartition(
        partition_count(n_rows), F.xxhash64(*map(quoted, df.columns))
    )
    return _sort_within_partitions(partitioned_df), n_rows


def pad_rows(df: DataFrame, n_missing: int) -> DataFrame:
    """Append `n_missing` zero-weight rows, which do not affect any split.

    Spark ML requires at least as many rows as a feature has categories, and a fixed index may list more.
    """
    if n_missing <= 0:
        return df
    min_values_df = df.agg(
        *aliased_columns(**{name: f"min({quoted(name)})" for name in df.columns})
    )
    return df.union(
        min_values_df.withColumn(
            REPEATS, F.explode(F.array_repeat(F.lit(0), n_missing))
        )
    )


def distributed_quantiles(counts_df: DataFrame, n_quantiles: int) -> list[float]:
    """Compute exact, evenly spaced quantiles of a field in which each `value` occurs `n` times."""
    ranges_df = running_totals(counts_df, ["field_name"], ["value"], ["n"]).selectExpr(
        "value",
        f"floor(n_before / n_total * {n_quantiles}) AS first",
        f"floor((n_before + n) / n_total * {n_quantiles}) AS end",
    )
    quantile_ranges = sorted(ranges_df.filter("first < end").collect())
    return [value for value, start, end in quantile_ranges for _ in range(start, end)]


def local_quantiles(counts: pa.Table, n_quantiles: int) -> list[float]:
    """Compute the same result as `distributed_quantiles` on the driver, avoiding its shuffles."""
    counts = counts.sort_by("value")
    cumulative_counts = np.cumsum(counts["n"].to_numpy())
    end_indexes = (cumulative_counts / cumulative_counts[-1] * n_quantiles).astype(int)
    return np.repeat(
        counts["value"].to_numpy(), np.diff(end_indexes, prepend=0)
    ).tolist()


def _value_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (KEY, REPEATS)]


def _sum_repeats(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, _value_columns(df))).agg(
        F.sum(REPEATS).alias(REPEATS)
    )


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(*map(quoted, df.columns))


def _bin_centres(df: DataFrame, field: str, max_bins: int) -> list[float]:
    """Return up to `max_bins` exact weighted quantiles, or an empty list if no binning is needed."""
    counts_df = aggregate_by_numeric_value(df, [field], n=f"sum({REPEATS})")
    n_quantiles = max_bins * _QUANTILES_PER_BIN
    try:
        local_counts = collect_bounded(counts_df, n_quantiles, "values")
    except TooManyRowsError:
        quantiles = distributed_quantiles(counts_df, n_quantiles)
    else:
        quantiles = (
            local_quantiles(local_counts, n_quantiles)
            if len(local_counts) > max_bins
            else []
        )
    # A frequent value spans many quantiles, so deduplicating them leaves room for a smaller stride.
    candidates = (
        sorted(set(quantiles[n // 2 :: n])) for n in range(1, _QUANTILES_PER_BIN + 1)
    )
    return next(centres for centres in candidates if len(centres) <= max_bins)


def _nearest_centre_sql(field: str, centres: Sequence[float]) -> str:
    bin_edges = constant_array(
        ((low + high) / 2 for low, high in pairwise(centres)), "double"
    )
    bin_index = f"size(filter({bin_edges}, _border -> _border < {quoted(field)}))"
    return value_at(bin_index, centres, "double")
