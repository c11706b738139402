"""Stateful deduplication and prediction pairing for streams.

Duplicates can arrive arbitrarily late, so there is no watermark and state is retained for every
key. The state is an aggregation of the batch timestamps at which each key was seen. Unlike
`dropDuplicates` or a stream-stream join, an aggregation combines duplicates before the shuffle,
so a heavily duplicated row does not cause task skew. Run these streams in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelab.functions.expressions import constant_text, aliased_columns, quoted

# In a streaming query this is the micro-batch timestamp, which stays the same on replay.
BATCH_TIME = "current_timestamp()"


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, emitting one row in the micro-batch where each key first appears."""
    value_aggs = {
        name: f"first({quoted(name)})" for name in stream_df.columns if name not in keys
    }
    grouped = stream_df.selectExpr("*", f"{BATCH_TIME} AS _batch").groupBy(
        *map(quoted, keys)
    )
    state_df = grouped.agg(
        *aliased_columns(**value_aggs, _is_new="min(_batch) = max(_batch)")
    )
    return state_df.filter("_is_new").select(*map(quoted, stream_df.columns))


def compute_prediction_pair_deltas(
    log_df: DataFrame, surrogate_name: str, forest_name: str
) -> DataFrame:
    """Compute record count deltas by `scored_on` and the two models' predictions.

    A surrogate entry is counted immediately, with a null `forest_prediction` if the matching
    forest entry has not arrived. When it arrives, a `change` of -1 retracts the unmatched count
    and a `change` of +1 counts the matched pair.
    """
    is_surrogate, is_forest = (
        f"model_name = {constant_text(n)}" for n in (surrogate_name, forest_name)
    )
    predictions_df = log_df.filter(
        f"({is_surrogate} OR {is_forest}) AND prediction IS NOT NULL"
    )

    state_aggs = {"scored_on": f"max(if({is_surrogate}, date(scored_at), NULL))"}
    is_new_exprs = {}
    for side, condition in (("surrogate", is_surrogate), ("forest", is_forest)):
        state_aggs[f"{side}_prediction"] = f"max(if({condition}, prediction, NULL))"
        state_aggs[f"{side}_first"] = f"min(if({condition}, _batch, NULL))"
        state_aggs[f"{side}_last"] = f"max(if({condition}, _batch, NULL))"
        is_new_exprs[f"{side}_is_new"] = (
            f"{side}_first <=> {BATCH_TIME} AND {side}_last <=> {BATCH_TIME}"
        )
    grouped = predictions_df.selectExpr("*", f"{BATCH_TIME} AS _batch").groupBy(
        "record_id"
    )
    state_df = grouped.agg(*aliased_columns(**state_aggs)).filter(
        "surrogate_prediction IS NOT NULL"
    )

    deltas_df = state_df.select("*", *aliased_columns(**is_new_exprs)).selectExpr(
        "scored_on",
        "surrogate_prediction",
        """stack(2,
            forest_prediction, int(surrogate_is_new OR forest_is_new),
            NULL, -int(forest_is_new AND NOT surrogate_is_new)
        ) AS (forest_prediction, change)""",
    )
    return deltas_df.filter("change != 0")
