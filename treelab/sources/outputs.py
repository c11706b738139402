"""Crash-safe output tables that are replaced atomically on rerun.

Spark's overwrite mode deletes existing data before writing the new data. Here, each write creates
a new subfolder of plain Parquet, and a manifest lists the subfolders in the current snapshot.
Nothing is ever deleted; `StoredTable.superseded` lists the folders that the owner can clean up.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from treelab.functions.expressions import column_list, aliased_columns, quoted
from treelab.session import run_concurrently
from treelab.sources.folders import list_entry_names, get_folder_size
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.manifests import Manifests
from treelab.sources.shared_folder import generate_unique_path

log = logging.getLogger(__name__)

# Compact small folders once this many accumulate. Larger ones are skipped to bound the cost.
MERGE_FOLDERS = 16
SMALL_FOLDER_BYTES = 64 * 2**20

_WRITE_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]{12}")


class StoredTable:
    """A table that supports overwrite, append and upsert.

    Streaming jobs pass their micro-batch ID as `batch_no` and can check `last_batch` on restart.
    A table with a declared `schema` reads as empty until the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ):
        self.spark, self.path = spark, path
        self._schema, self._format = schema, file_format
        self._manifests = Manifests(spark, path)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch_no: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored data."""
        manifest = self._describe(rows, batch_no, partition_by=list(partition_by))
        manifest["folders"] = self._write(rows, partition_by)
        self._manifests.add(manifest)
        return self._load(manifest, manifest["folders"])

    def append(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Append `rows` to the table."""
        self._add(rows, self._describe(rows, batch_no))

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        batch_no: int | None = None,
    ) -> None:
        """Upsert `rows`, keeping the existing or new row with the highest `order` values per `key`.

        Uses merge-on-read: only new rows are written, and reads deduplicate using the key and
        ordering stored in the manifest.
        """
        manifest = self._describe(rows, batch_no, key=key, order=list(order))
        self._add(get_latest_per_key(rows, key, order), manifest)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if manifest := self._manifests.latest():
            return self._load(manifest, manifest["folders"])
        if self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return create_literal_dataframe(self.spark, [], self._schema)

    def last_batch(self) -> int | None:
        """Return the micro-batch ID of the latest commit, if any."""
        return (self._manifests.latest() or {}).get("batch_no")

    def folders(self) -> list[str]:
        """Return the current snapshot's folders, or an empty list if the table doesn't exist yet."""
        return self._paths((self._manifests.latest() or {}).get("folders", ()))

    def superseded(self) -> list[str]:
        """Return the folders from earlier or failed writes that new readers don't need."""
        n_manifests = self._manifests.count()
        active_paths = self.folders()
        matches = filter(
            None,
            map(_WRITE_NAME_PATTERN.fullmatch, list_entry_names(self.spark, self.path)),
        )
        past_write_paths = self._paths(
            match[0] for match in matches if int(match[1]) < n_manifests
        )
        return sorted(set(past_write_paths) - set(active_paths))

    def _describe(self, rows: DataFrame, batch_no: int | None, **rules) -> dict:
        schema = rows.schema.jsonValue()
        return {"format": self._format, "schema": schema, "batch_no": batch_no, **rules}

    def _add(self, rows: DataFrame, manifest: dict) -> None:
        previous_manifest = self._manifests.latest() or {}
        if previous_manifest.get("partition_by"):
            raise ValueError(
                f"the table in {self.path} is divided, so it can only be replaced"
            )
        folder_sizes = previous_manifest.get("folders", {}) | self._write(rows)
        if to_compact := _select_folders_to_compact(
            folder_sizes, is_keyed="key" in manifest
        ):
            compacted = self._write(self._load(manifest, to_compact).hint("rebalance"))
            folder_sizes = {
                name: size
                for name, size in folder_sizes.items()
                if name not in to_compact
            } | compacted
        self._manifests.add(manifest | {"folders": folder_sizes})

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict[str, int]:
        """Write `rows` to a new folder and return its name mapped to its size in bytes."""
        # Spark stores empty partition values as null, so escape '' as '_' and '_x' as '__x'.
        rows = _regexp_replace_columns(rows, partition_by, r"\A(?=_|\z)", "_")
        name = self._manifests.new_name()
        rows.write.save(
            f"{self.path}/{name}", self._format, partitionBy=list(partition_by) or None
        )
        return {name: get_folder_size(self.spark, f"{self.path}/{name}")}

    def _load(self, manifest: dict, folder_names: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = self._paths(folder_names)
        rows = self.spark.read.load(paths, manifest["format"], schema)
        if partition_columns := manifest.get("partition_by"):
            return _regexp_replace_columns(rows, partition_columns, r"\A_", "").select(
                *map(quoted, schema.names)
            )
        if "key" in manifest and len(paths) > 1:
            return get_latest_per_key(rows, manifest["key"], manifest["order"])
        return rows

    def _paths(self, folder_names: Iterable[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in folder_names]


class OutputFolder:
    """The location of a job's output tables. Defaults to a unique path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or generate_unique_path(spark, "output")
        if not path:
            log.warning("no out_dir was given, so the tables go to %s", self.path)

    def table(
        self, name: str, schema: StructType | None = None, file_format: str = "parquet"
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", schema, file_format)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table and return the stored data."""
        return self.table(name).replace(rows, partition_by)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the stored data by table name.

        `partition_by` optionally maps table names to their partition columns.
        """
        partition_columns = partition_by or {}
        writes = [
            partial(self.write, name, rows, partition_columns.get(name, ()))
            for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))


def get_latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order` values.

    Map-side partial aggregation keeps hot keys cheap.
    """
    value_columns = [
        column for column in rows.columns if column != key and column not in order
    ]
    aggregations = aliased_columns(
        latest=f"max(struct({column_list([*order, *value_columns])}))"
    )
    latest_df = rows.groupBy(quoted(key)).agg(*aggregations)
    return latest_df.select(quoted(key), "latest.*").select(*map(quoted, rows.columns))


def _select_folders_to_compact(
    folder_sizes: Mapping[str, int], is_keyed: bool
) -> list[str]:
    """Return the folders that are due for compaction, if any.

    Keyed tables are also fully compacted to drop stale rows, but only after doubling in size.
    This keeps the bytes rewritten proportional to the bytes ingested.
    """
    if (
        is_keyed
        and len(folder_sizes) >= MERGE_FOLDERS
        and sum(folder_sizes.values()) >= 2 * max(folder_sizes.values())
    ):
        return list(folder_sizes)
    small_folders = [
        name for name, size in folder_sizes.items() if size < SMALL_FOLDER_BYTES
    ]
    return small_folders if len(small_folders) >= MERGE_FOLDERS else []


def _regexp_replace_columns(
    rows: DataFrame, columns: Sequence[str], pattern: str, text: str
) -> DataFrame:
    for name in columns:
        if isinstance(rows.schema[name].dataType, StringType):
            rows = rows.withColumn(name, F.regexp_replace(quoted(name), pattern, text))
    return rows
