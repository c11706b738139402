"""Test stored tables, the shared folder and DataFrame caching."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import StorageLevel

from treelab import OutputFolder
from treelab.session import cached
from treelab.sources import manifests, outputs
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import get_shared_folder


@pytest.fixture
def table(spark, out_dir):
    return OutputFolder(spark, out_dir).table("numbers")


def ids(df):
    return sorted(row.id for row in df.collect())


def make_mock_session(master, conf):
    """Return a mock SparkSession with no checkpoint directory set."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_read_returns_last_overwrite_and_subsequent_appends(spark, table):
    table.append(spark.range(0, 2))
    initial_folders = table.folders()
    table.replace(spark.range(10, 12))
    table.append(spark.range(20, 21), batch_no=7)
    assert ids(table.read()) == [10, 11, 20] and table.last_batch() == 7
    assert table.superseded() == initial_folders


def test_compaction_merges_only_small_appends(spark, table, monkeypatch):
    monkeypatch.setattr(outputs, "MERGE_FOLDERS", 3)
    monkeypatch.setattr(outputs, "SMALL_FOLDER_BYTES", 10_000)
    table.append(spark.range(-20_000, 0))
    (large_folder,) = table.folders()
    for batch_no in range(8):
        table.append(spark.range(batch_no, batch_no + 1))
        assert large_folder in table.folders() and len(table.folders()) <= 3
    assert ids(table.read()) == list(range(-20_000, 8))


def test_read_returns_latest_row_per_key_after_each_upsert(
    spark, table, out_dir, monkeypatch
):
    monkeypatch.setattr(outputs, "MERGE_FOLDERS", 3)
    expected = {}
    for batch_no, sent_at in enumerate([5, 3, 9, 9, 1, 7]):
        rows = [
            (key, sent_at, f"{key} at {sent_at}")
            for key in (0, batch_no % 3, batch_no % 3)
        ]
        table.upsert(
            create_literal_dataframe(spark, rows, "id int, sent int, note string"),
            "id",
            ["sent"],
        )
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in rows}
        stored_df = OutputFolder(spark, out_dir).read("numbers")
        assert sorted(stored_df.collect()) == sorted(expected.values())
        assert len(table.folders()) < 3


def test_latest_manifest_is_found_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_manifests").mkdir()
    for version in range(3000):
        (tmp_path / "_manifests" / f"{version:08d}.json").write_text(
            f'{{"batch_no": {version}}}'
        )
    exists_spy = Mock(wraps=manifests.exists)
    monkeypatch.setattr(manifests, "exists", exists_spy)
    table = outputs.StoredTable(spark, str(tmp_path))
    assert table.last_batch() == 2999 and exists_spy.call_count < 25
    exists_spy.reset_mock()
    assert table.last_batch() == 2999 and exists_spy.call_count == 1


def test_manifest_log_rejects_conflicting_commit(spark, out_dir):
    first_writer, second_writer = (
        manifests.Manifests(spark, out_dir) for _ in range(2)
    )
    first_writer.add({"writer": 1})
    with pytest.raises(FileExistsError, match="another job"):
        second_writer.add({"writer": 2})
    assert second_writer.latest() == {"writer": 1}


def test_special_partition_values_round_trip(spark, out_dir):
    rows = list(
        enumerate(["", None, "_", "__", "a/b=c", "007", "__HIVE_DEFAULT_PARTITION__"])
    )
    out = OutputFolder(spark, out_dir)
    written_df = out.write(
        "divided",
        create_literal_dataframe(spark, rows, "id int, name string"),
        ["name"],
    )
    assert sorted(written_df.collect()) == sorted(out.read("divided").collect()) == rows


def test_failed_write_leaves_table_unchanged(spark, table, out_dir):
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    assert ids(OutputFolder(spark, out_dir).read("numbers")) == [0, 1, 2]
    assert ids(table.replace(spark.range(1))) == ids(table.read()) == [0]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///made-up/folder"}
    )
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///made-up/folder"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, {}))


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    already_cached_df = spark.range(11).persist()
    scoped_df = spark.range(12)
    with pytest.raises(KeyError), cached(already_cached_df, scoped_df):
        assert scoped_df.storageLevel != StorageLevel.NONE
        raise KeyError
    assert scoped_df.storageLevel == StorageLevel.NONE != already_cached_df.storageLevel
    already_cached_df.unpersist()
