"""Exactly-once streaming sinks for stored tables.

Each table records its last committed batch number, so replaying a batch after a failure is
idempotent. Checkpoints are stored in the output folder alongside the tables.

By default, a sink processes all available input and returns the stored rows; rerunning it resumes
from the checkpoint. Set `every` to a trigger interval such as '1 minute' to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from treelab.functions.expressions import aliased_columns
from treelab.session import run_concurrently
from treelab.sources.outputs import OutputFolder, StoredTable

# State grows with the number of keys, so use RocksDB to keep it on executor disk, not on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_stream(
    output: OutputFolder,
    stream_df: DataFrame,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Apply each table's transform to every micro-batch and append the result to that table.

    Each transform recomputes the batch, so a stateful stream supports only one transform.
    """
    tables = {
        name: output.table(name, transform(stream_df).schema)
        for name, transform in transforms.items()
    }

    def append_batch(batch: DataFrame, batch_no: int) -> None:
        append_tasks = [
            partial(
                _write_batch_idempotently,
                table,
                table.append,
                transforms[name](batch),
                batch_no,
            )
            for name, table in tables.items()
        ]
        run_concurrently(batch.sparkSession, append_tasks)

    _run_streaming_query(output, "-".join(transforms), stream_df, append_batch, every)
    return {name: table.read() for name, table in tables.items()}


def write_running_totals(
    output: OutputFolder,
    table_name: str,
    stream_df: DataFrame,
    keys: Sequence[str],
    sum_exprs: Mapping[str, str],
    derived_exprs: Mapping[str, str] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep running totals by `keys`. `sums` are additive aggregates; `derived` builds on them."""

    def aggregate(df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(*aliased_columns(**agg_exprs))
            .select("*", *aliased_columns(**(derived_exprs or {})))
        )

    table = output.table(table_name, aggregate(stream_df, sum_exprs).schema)

    def update_totals(batch: DataFrame, batch_no: int) -> None:
        combined_df = aggregate(batch, sum_exprs).union(table.read())
        table.replace(
            aggregate(combined_df, {name: f"sum({name})" for name in sum_exprs}),
            batch_no=batch_no,
        )

    _run_streaming_query(
        output,
        table_name,
        stream_df,
        partial(_write_batch_idempotently, table, update_totals),
        every,
    )
    return table.read()


def upsert_stream(
    output: OutputFolder,
    table_name: str,
    stream_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest row per `key`, ordered by `order_cols`, regardless of arrival order."""
    table = output.table(table_name, stream_df.schema)

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        table.upsert(batch, key, order_cols, batch_no)

    _run_streaming_query(
        output,
        table_name,
        stream_df,
        partial(_write_batch_idempotently, table, upsert_batch),
        every,
    )
    return table.read()


def _write_batch_idempotently(
    table: StoredTable,
    write: Callable[[DataFrame, int], None],
    batch: DataFrame,
    batch_no: int,
) -> None:
    if table.last_batch() == batch_no:
        # A replayed batch must still be evaluated for the state store to commit its updates.
        batch.write.save(format="noop", mode="append")
    else:
        write(batch, batch_no)


def _run_streaming_query(
    output: OutputFolder,
    checkpoint_name: str,
    stream_df: DataFrame,
    write: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(output.spark):
        query = writer.start(
            checkpointLocation=f"{output.path}/_progress/{checkpoint_name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
