"""Intermediate tables materialized in the shared folder, and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.sources.shared_folder import generate_unique_path

# Lower bound on the target rows per salt value, and upper bound on the number of salted join keys.
MIN_ROWS_PER_SALT = 200
MAX_SALTED_KEYS = 100_000

# Applied while writing a table: clean up its shuffle files as soon as the write completes, and send
# long texts to Python in small Arrow batches.
_SESSION_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Rows can be several megabytes, so the writer must not wait for 100 rows to check the page size.
# Most values are hashes or packed bytes, which do not benefit from dictionary encoding.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_ACTIVE_SCOPE: ContextVar[TempTableScope | None] = ContextVar("adopter", default=None)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared folder so that it survives executor loss."""
    if scope := _ACTIVE_SCOPE.get():
        return scope.store(frame)
    return _write(frame, generate_unique_path(frame.sparkSession, "table"))


class TempTableScope:
    """Context manager for temporary materialized tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> TempTableScope:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` like `stored`, but delete it when the scope exits."""
        folder = generate_unique_path(frame.sparkSession, "scratch")
        table = _write(frame, folder)
        self._folders[table] = folder
        return table

    def adopt(self, func: Callable[..., DataFrame], *args) -> DataFrame:
        """Call `func` and register the tables it creates via `stored` for cleanup by this scope."""
        token = _ACTIVE_SCOPE.set(self)
        try:
            return func(*args)
        finally:
            _ACTIVE_SCOPE.reset(token)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by `store` without waiting for the scope to exit."""
        for table in tables:
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    with ExitStack() as stack:
        for name, value in _SESSION_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        frame.write.options(**_WRITE_OPTIONS).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash `cols` to a bucket in [0, `n_buckets`). The result is stable across task retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    n_rows: str | None = None,
) -> DataFrame:
    """Join `skewed_df` to `lookup_df`, which has one row per key, salting hot keys to avoid skew.

    A hot key's rows are spread across tasks by a hash of their values. `n_rows` names a column of
    `lookup_df` with each key's row count in `skewed_df`; if omitted, the counts are computed here.
    Only the salted keys are broadcast, and there are at most `MAX_SALTED_KEYS` of them.
    """
    key_counts = (
        lookup_df.select(key, F.col(n_rows).alias("count"))
        if n_rows
        else skewed_df.groupBy(key).count()
    )
    total_rows = key_counts.select(F.sum("count")).scalar()
    rows_per_salt = F.greatest(total_rows / MAX_SALTED_KEYS, F.lit(MIN_ROWS_PER_SALT))
    salt_counts = key_counts.select(
        key, F.ceil(F.col("count") / rows_per_salt).alias("_parts")
    )
    hot_keys = F.broadcast(salt_counts.filter("_parts > 1"))
    n_salts = F.coalesce("_parts", F.lit(1))
    salted_df = skewed_df.join(hot_keys, key, "left").withColumn(
        "_salt", hash_bucket(n_salts, *skewed_df.columns)
    )
    salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn("_salt", salts)
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [key, "_salt"], how)
        .drop("_salt")
    )
