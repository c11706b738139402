"""Calibrate binary classifier probabilities with exact isotonic regression.

A calibration map is a table of steps, each mapping scores from `low` to `high` to a calibrated
`value`. The map is linearly interpolated between steps and constant outside their range.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import aliased_columns, quoted
from treelab.operators.joins import skew_aware_join
from treelab.sources.shared_folder import checkpointed

# Number of adjacent slices (range partitions of the scores) merged in each pass.
SLICES_PER_MERGE = 64

# Number of equal-width bins for the range join between scores and calibration map segments.
LOOKUP_CELLS = 1024

_STEP_SCHEMA = "model_name string, slice int, low double, high double, n_entries long, n_positive long"


def fit_isotonic(scores: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares map from `score1` to `indexed_label` per `model_name`.

    Adjacent violators can be pooled in any order, so each range partition is pooled independently
    first. Only the few resulting steps are then merged with those of adjacent partitions.
    """
    score_counts = scores.groupBy(
        "model_name", *aliased_columns(low="score1", high="score1")
    ).agg(
        *aliased_columns(n_entries="count(*)", n_positive="count_if(indexed_label = 1)")
    )
    range_partitioned = score_counts.repartitionByRange("model_name", "low")
    steps = checkpointed(range_partitioned.withColumn("slice", F.spark_partition_id()))
    max_slice_id = steps.select(F.max("slice")).first()[0] or 1
    steps = steps.groupBy("model_name", "slice").applyInArrow(
        _pool_adjacent_violators, _STEP_SCHEMA
    )
    while max_slice_id:
        max_slice_id //= SLICES_PER_MERGE
        merged_slices = steps.withColumn(
            "slice", F.expr(f"int(slice DIV {SLICES_PER_MERGE})")
        )
        steps = merged_slices.groupBy("model_name", "slice").applyInArrow(
            _pool_adjacent_violators, _STEP_SCHEMA
        )
    positive_rate = aliased_columns(value="n_positive / n_entries")
    return steps.select("model_name", "low", "high", "n_entries", *positive_rate)


def apply_calibration(scores: DataFrame, calibration_maps: DataFrame) -> DataFrame:
    """Add `calibrated_score1` to rows with `score1` in [0, 1]; null if the model has no map."""
    knots = calibration_maps.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS at"
    )
    window = "OVER (PARTITION BY model_name ORDER BY at)"
    segments = knots.selectExpr(
        "*",
        f"if(lag(at) {window} IS NULL, 0, at) AS first",
        f"lead(at, 1, 2D) {window} AS end",
        f"coalesce(lead(value) {window} - value, 0) AS rise",
    )
    bin_ids = f"sequence(floor(first * {LOOKUP_CELLS}), floor(least(end, 1) * {LOOKUP_CELLS}))"
    segment_struct = "struct(first, at, end, value, rise) AS _piece"
    binned_segments = checkpointed(
        segments.selectExpr(
            "model_name", f"explode({bin_ids}) AS _cell", segment_struct
        )
    )
    binned_scores = scores.selectExpr("*", f"floor(score1 * {LOOKUP_CELLS}) AS _cell")
    joined = skew_aware_join(
        binned_scores, binned_segments, ["model_name", "_cell"]
    ).filter("_piece IS NULL OR score1 >= _piece.first AND score1 < _piece.end")
    interpolation_weight = "greatest(score1 - _piece.at, 0) / (_piece.end - _piece.at)"
    calibrated = (
        f"_piece.value + _piece.rise * ({interpolation_weight}) AS calibrated_score1"
    )
    return joined.selectExpr(*map(quoted, scores.columns), calibrated)


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until their positive rates are strictly increasing."""
    steps, blocks = steps.sort_by("low"), []
    columns = (steps[name].to_pylist() for name in ("high", "n_entries", "n_positive"))
    for start_index, (high, n_entries, n_positive) in enumerate(zip(*columns)):
        while blocks and n_positive * blocks[-1][2] <= blocks[-1][3] * n_entries:
            start_index, _, prev_entries, prev_positive = blocks.pop()
            n_entries = n_entries + prev_entries
            n_positive = n_positive + prev_positive
        blocks.append((start_index, high, n_entries, n_positive))
    start_indices, *pooled_columns = map(list, zip(*blocks))
    start_rows = steps.select(["model_name", "slice", "low"]).take(start_indices)
    names = [*start_rows.column_names, "high", "n_entries", "n_positive"]
    return pa.table([*start_rows.columns, *pooled_columns], names)
