"""Helpers for creating a Spark session, running actions concurrently and caching DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def start_session(master: str | None = None) -> SparkSession:
    """Get or create the session for a CLI run. Other configuration comes from `spark-submit`."""
    builder = SparkSession.builder.appName("treelab").config(
        "spark.ui.enabled", "false"
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle.

    The actions inherit the caller's job group and scheduler pool.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Eagerly cache the DataFrames and unpersist them when the context exits.

    Partitions lost with an executor are recomputed. Previously cached DataFrames stay cached.
    """
    newly_cached = [
        frame.persist() for frame in frames if frame.storageLevel == StorageLevel.NONE
    ]
    try:
        run_concurrently(
            frames[0].sparkSession,
            [partial(_materialize, frame) for frame in newly_cached],
        )
        yield
    finally:
        for frame in newly_cached:
            frame.unpersist()


def _materialize(frame: DataFrame) -> None:
    """Materialize `frame` with a no-op write, which takes one job where `count()` takes three."""
    frame.select().write.save(format="noop", mode="append")
