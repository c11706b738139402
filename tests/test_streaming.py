"""Test that streaming jobs match batch results regardless of arrival order and restarts."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, collect_tuples
from treelab.definitions import sql_definition
from treelab.sources import outputs
from treelab.sources.inputs import SCHEMAS
from treelab.sources.manifests import Manifests
from treelab.streaming import jobs, sinks

INPUTS = {
    jobs.stream_census_ingest: "census_lines",
    jobs.stream_request_scoring: "census_requests",
    jobs.stream_latest_score_upsert: "census_requests",
    jobs.stream_daily_accuracy: "score_log",
    jobs.stream_surrogate_agreement: "score_log",
}


class FileStreamSource:
    """A data directory that receives one table's rows in random order, one file at a time."""

    def __init__(self, source_dir: str, target_dir: Path, table: str, n_files: int):
        self.data_dir = str(target_dir)
        self._target = target_dir / f"{table}.parquet"
        self._target.mkdir(parents=True)
        for name in SCHEMAS.keys() - {table}:
            shutil.copytree(
                f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet"
            )
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        self._waiting = [
            rows.take(shuffled_indices[i::n_files]) for i in range(n_files)
        ]

    def deliver(self) -> Path:
        """Write the next file under a name Spark ignores, then rename it once it is complete."""
        pq.write_table(self._waiting.pop(), self._target / "_incoming")
        return (self._target / "_incoming").rename(
            self._target / f"{len(self._waiting)}.parquet"
        )


def count_nonempty_batches(query) -> int:
    return sum(progress.numInputRows > 0 for progress in query.recentProgress)


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.fixture(autouse=True)
def few_state_stores(setting):
    with setting("spark.sql.shuffle.partitions", "3"):
        yield


@pytest.mark.parametrize("job", INPUTS)
def test_stream_is_idempotent_across_restarts_and_batch_replay(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, job
):
    monkeypatch.setattr(outputs, "MERGE_FOLDERS", 3)
    source = FileStreamSource(awkward_dir, tmp_path / "inbox", INPUTS[job], n_files=3)
    sql = sql_definition(job.__name__)
    source.deliver()
    assert_matches_sql(job(spark, source.data_dir, out_dir), source.data_dir, sql)

    def write_then_fail(*args, original_add=Manifests.add):
        original_add(*args)
        raise OSError(
            "a made-up failure between writing a batch and recording it as done"
        )

    source.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Manifests, "add", write_then_fail)
        job(spark, source.data_dir, out_dir)

    source.deliver()
    assert_matches_sql(job(spark, source.data_dir, out_dir), awkward_dir, sql)
    assert_matches_sql(job(spark, source.data_dir, out_dir), awkward_dir, sql)


def test_stream_starts_with_empty_source_dir(spark, awkward_dir, tmp_path, out_dir):
    source = FileStreamSource(awkward_dir, tmp_path / "in[box]", "score_log", n_files=1)
    assert (
        collect_tuples(jobs.stream_daily_accuracy(spark, source.data_dir, out_dir))
        == []
    )
    source.deliver()
    daily_accuracy_df = jobs.stream_daily_accuracy(spark, source.data_dir, out_dir)
    assert_matches_sql(
        daily_accuracy_df, awkward_dir, sql_definition("stream_daily_accuracy")
    )
    assert all(spark.conf.get(name, None) is None for name in sinks.STATE_STORE_CONFIG)


def test_requests_are_not_rescored_after_model_change(
    spark, awkward_dir, tmp_path, out_dir
):
    source = FileStreamSource(
        awkward_dir, tmp_path / "inbox", "census_requests", n_files=2
    )
    for model_name in ("income_forest", "income_deep_tree"):
        source.deliver()
        scored_df = jobs.stream_request_scoring(
            spark, source.data_dir, out_dir, model_name=model_name
        )
    request_ids = pq.read_table(f"{awkward_dir}/census_requests.parquet")[
        "request_id"
    ].to_pylist()
    assert sorted(row.request_id for row in scored_df.collect()) == sorted(
        set(request_ids)
    )


def test_latest_scores_are_readable_between_compactions(
    spark, awkward_dir, tmp_path, out_dir
):
    source = FileStreamSource(
        awkward_dir, tmp_path / "inbox", "census_requests", n_files=2
    )
    for _ in range(2):
        source.deliver()
        jobs.stream_latest_score_upsert(spark, source.data_dir, out_dir)
        latest_df = outputs.OutputFolder(spark, out_dir).read("latest_scores")
        assert_matches_sql(
            latest_df, source.data_dir, sql_definition("stream_latest_score_upsert")
        )


def test_late_file_is_ingested_regardless_of_age(spark, awkward_dir, tmp_path, out_dir):
    source = FileStreamSource(
        awkward_dir, tmp_path / "inbox", "census_lines", n_files=2
    )
    source.deliver()
    jobs.stream_census_ingest(spark, source.data_dir, out_dir)
    os.utime(source.deliver(), (0, 0))
    files_df = jobs.stream_census_ingest(spark, source.data_dir, out_dir)
    assert_matches_sql(files_df, awkward_dir, sql_definition("stream_census_ingest"))


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward_dir, tmp_path, out_dir
):
    source = FileStreamSource(awkward_dir, tmp_path / "inbox", "score_log", n_files=2)
    job = jobs.stream_surrogate_agreement
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, source.data_dir, out_dir, every="100 milliseconds"
        )
        wait_until(lambda: spark.streams.active or future.done())
        (query,) = spark.streams.active
        try:
            for n_files in (1, 2):
                source.deliver()
                wait_until(lambda n=n_files: count_nonempty_batches(query) == n)
        finally:
            query.stop()
    assert_matches_sql(future.result(), awkward_dir, sql_definition(job.__name__))
