"""Train/test splitting.

Each split adds a `side` column, 'train' or 'test', derived from the record's key. The two sets are
therefore disjoint and exhaustive without a set difference, and deterministic across runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from treelab.functions.draws import key_bucket, random_bits, random_fraction
from treelab.functions.expressions import index_of, aliased_columns, quoted, value_at
from treelab.operators.joins import skew_aware_join
from treelab.sources.shared_folder import checkpointed

# `quota_split` finds its exact cutoff by counting records in 2^16 hash buckets (`_lot`).
LOT_BITS = 16


def random_split(rows: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Assign each record to the training set with probability `fraction`."""
    _validate_fractions(fraction)
    return rows.selectExpr(
        "*", _split_side_sql(f"{random_fraction(key, seed)} < {fraction}")
    )


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    fractions: Mapping[str | int, float],
    seed: int,
) -> DataFrame:
    """Assign records to training with a per-label probability. Unlisted labels go to test."""
    _validate_fractions(*fractions.values())
    fraction = value_at(
        index_of(label, map(str, fractions)), fractions.values(), "double"
    )
    return rows.selectExpr(
        "*", _split_side_sql(f"{random_fraction(key, seed)} < {fraction}")
    )


def keyed_split(rows: DataFrame, key: str, train_percent: int) -> DataFrame:
    """Add a `bucket` (0-99) from the integer key; buckets below `train_percent` go to training."""
    _validate_fractions(train_percent / 100)
    bucket = key_bucket(key)
    return rows.selectExpr(
        "*", f"{bucket} AS bucket", _split_side_sql(f"{bucket} < {train_percent}")
    )


def quota_split(
    rows: DataFrame, key: str, label: str, train_percent: int, seed: int
) -> DataFrame:
    """Assign exactly `train_percent` of each label's records to training (rounded down, minimum 1).

    Records with the lowest seeded key hashes are selected. Per-bucket counts identify the bucket
    containing each label's cutoff, so only that bucket is sorted, regardless of class size.
    """
    _validate_fractions(train_percent / 100)
    key_hash = random_bits(key, seed)
    label_window = f"PARTITION BY {quoted(label)}"
    bucketed = rows.selectExpr("*", f"shiftright({key_hash}, {64 - LOT_BITS}) AS _lot")
    bucket_counts = bucketed.groupBy(quoted(label), "_lot").agg(
        *aliased_columns(_size="count(*)")
    )
    cutoffs = (
        bucket_counts.selectExpr(
            "*",
            f"sum(_size) OVER ({label_window} ORDER BY _lot) - _size AS _earlier",
            f"greatest(1, sum(_size) OVER ({label_window}) * {int(train_percent)} DIV 100) AS _quota",
        )
        .filter("_earlier < _quota AND _quota <= _earlier + _size")
        .selectExpr(quoted(label), "_lot AS _last_lot", "_quota - _earlier AS _places")
    )
    joined = skew_aware_join(bucketed, checkpointed(cutoffs), [label])

    columns = list(map(quoted, rows.columns))
    rank = f"row_number() OVER ({label_window} ORDER BY {key_hash}, {quoted(key)})"
    non_boundary = joined.filter("_lot != _last_lot").selectExpr(
        *columns, _split_side_sql("_lot < _last_lot")
    )
    boundary = joined.filter("_lot = _last_lot").selectExpr(
        *columns, _split_side_sql(f"{rank} <= _places")
    )
    return non_boundary.unionByName(boundary)


def row_difference(rows: DataFrame, other: DataFrame, absent: str) -> DataFrame:
    """Compute EXCEPT ALL and EXCEPT DISTINCT in one aggregation, using null-safe equality.

    Returns each distinct row that occurs more often in `rows` than in `other`, with the count
    difference in `n_remaining`. The column named by `absent` is true if the row is not in `other`.

    String columns are concatenated to reduce shuffle size. Spark gives each column an 8-byte slot
    and pads each string; this overhead exceeds the size of short values and compresses poorly.
    """
    tagged = rows.selectExpr("*", "1 AS _sign").unionByName(
        other.selectExpr("*", "-1 AS _sign")
    )
    columns = list(map(quoted, rows.columns))
    string_cols = [quoted(name) for name, dtype in tagged.dtypes if dtype == "string"]
    group_keys = [
        *aliased_columns(_texts=_concat_escaped_sql(string_cols)),
        *(name for name in columns if name not in string_cols),
    ]
    aggregates = aliased_columns(n_remaining="sum(_sign)", **{absent: "min(_sign) = 1"})
    difference = tagged.groupBy(*group_keys).agg(*aggregates).filter("n_remaining > 0")
    unpack_exprs = (
        f"{_part('_texts', index)} AS {name}" for index, name in enumerate(string_cols)
    )
    return difference.selectExpr("*", *unpack_exprs).select(
        *columns, "n_remaining", quoted(absent)
    )


def _concat_escaped_sql(columns: Sequence[str]) -> str:
    """Build SQL that joins percent-escaped strings with commas, encoding null as a single `%`."""
    escaped = [
        f"nvl(replace(replace({column}, '%', '%25'), ',', '%2C'), '%')"
        for column in columns
    ]
    return f"concat_ws(',', {', '.join(escaped)})" if columns else "''"


def _part(packed_col: str, index: int) -> str:
    """Build SQL that decodes the value at a zero-based index of `_concat_escaped_sql` output.

    Avoids `split`, which would alter bytes that aren't valid UTF-8.
    """
    escaped = (
        f"substring_index(substring_index({packed_col}, ',', {index + 1}), ',', -1)"
    )
    return f"replace(replace(nullif({escaped}, '%'), '%2C', ','), '%25', '%')"


def _split_side_sql(is_training: str) -> str:
    return f"if({is_training}, 'train', 'test') AS side"


def _validate_fractions(*fractions: float) -> None:
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"a training share must lie within 0 and 1, not {fractions}")
