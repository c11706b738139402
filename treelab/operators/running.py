"""Running totals and row numbers over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions import bitmaps
from treelab.functions.expressions import column_list, aliased_columns, quoted
from treelab.operators.joins import null_safe_join
from treelab.sources.shared_folder import checkpointed

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each group, sorted by the `order_by` expressions.

    Each column `c` in `sums` produces `c_before`, its sum over preceding rows, and `c_total`, its
    sum over the group. Each column in `maxima` produces `c_before`, its maximum over preceding rows.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned into
    evenly sized slices, windows run within each slice, and only per-slice subtotals are exchanged.
    Range boundaries are sampled, so the slices are checkpointed to keep them stable.
    """
    range_partitioned = df.repartitionByRange(
        *map(quoted, group_by), *map(F.expr, order_by)
    )
    sliced = checkpointed(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    offsets = F.broadcast(_compute_slice_offsets(sliced, group_by, sums, maxima))
    partitioned_by_slice = sliced.repartitionById(
        sliced.rdd.getNumPartitions(), "_slice"
    )

    window = (
        f"PARTITION BY {column_list(group_by)}, _slice ORDER BY {', '.join(order_by)}"
    )
    sum_exprs = [
        f"coalesce(sum({c}) OVER ({window} {frame}), 0) + coalesce(_{c}_{suffix}, 0) AS {c}_{suffix}"
        for c in sums
        for suffix, frame in (("before", _PRECEDING_FRAME), ("total", _UNBOUNDED_FRAME))
    ]
    max_exprs = [
        f"greatest(max({c}) OVER ({window} {_PRECEDING_FRAME}), _{c}_before) AS {c}_before"
        for c in maxima
    ]
    joined = null_safe_join(partitioned_by_slice, offsets, [*group_by, "_slice"])
    return joined.selectExpr(*map(quoted, df.columns), *sum_exprs, *max_exprs)


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each sorted group as `output_col`."""
    numbered = running_totals(
        df.selectExpr("*", "1 AS _row"), group_by, order_by, ["_row"]
    )
    return numbered.selectExpr(*map(quoted, df.columns), f"_row_before AS {output_col}")


def rank_selected_rows(
    selected: DataFrame,
    rows: DataFrame,
    group_by: Sequence[str],
    key: str,
    output_col: str,
) -> DataFrame:
    """For a small set of `selected` rows, add each one's one-based rank among its group's `rows`.

    Rows are ordered by their unique integer `key`. Only bitmaps of the keys are shuffled.
    """
    word_index = aliased_columns(_word_no=bitmaps.word_index(key))
    bitmap_words = rows.groupBy(*map(quoted, group_by), *word_index).agg(
        *aliased_columns(_word=bitmaps.bitmap_word_agg(key), _size="count(*)")
    )
    word_offsets = running_totals(bitmap_words, group_by, ["_word_no"], ["_size"])
    joined = null_safe_join(
        selected.select("*", *word_index),
        word_offsets,
        [*group_by, "_word_no"],
        "inner",
    )
    rank_expr = f"_size_before + {bitmaps.rank_in_word(key, '_word')}"
    return joined.selectExpr(
        *map(quoted, selected.columns), f"{rank_expr} AS {output_col}"
    )


def _compute_slice_offsets(
    sliced: DataFrame,
    group_by: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """For groups spanning multiple slices, compute each slice's offsets from the others' subtotals."""
    subtotals = sliced.groupBy(*map(quoted, group_by), "_slice").agg(
        *aliased_columns(
            **{c: f"sum({c})" for c in sums}, **{c: f"max({c})" for c in maxima}
        )
    )
    window = f"PARTITION BY {column_list(group_by)} ORDER BY _slice"
    offsets = subtotals.selectExpr(
        *map(quoted, group_by),
        "_slice",
        f"count(*) OVER ({window} {_UNBOUNDED_FRAME}) AS _n_slices",
        *(f"sum({c}) OVER ({window} {_PRECEDING_FRAME}) AS _{c}_before" for c in sums),
        *(
            f"sum({c}) OVER ({window} {_UNBOUNDED_FRAME}) - {c} AS _{c}_total"
            for c in sums
        ),
        *(
            f"max({c}) OVER ({window} {_PRECEDING_FRAME}) AS _{c}_before"
            for c in maxima
        ),
    )
    return offsets.filter("_n_slices > 1").drop("_n_slices")
