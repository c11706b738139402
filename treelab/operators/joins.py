"""Null-safe joins of lookup tables to large inputs with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import quoted
from treelab.sources.shared_folder import checkpointed

MAX_BROADCAST_BYTES = 64 * 2**20

# A key is salted so that each bucket holds at most this fraction of an average partition.
SALTED_SHARE_OF_PARTITION = 0.25


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left or inner join on same-named columns using null-safe equality."""
    aliases = {name: f"_right_key{position}" for position, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a `null_safe_join` where `rows` is large and skewed.

    `lookup` is broadcast if its estimated size is small enough. Otherwise both sides are shuffled,
    with hot keys salted across several tasks. `lookup` is read twice, so checkpoint it if it is
    expensive to compute.
    """
    n_bytes = lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    if n_bytes <= MAX_BROADCAST_BYTES:
        return null_safe_join(rows, F.broadcast(lookup), on, how)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salting = Salting.measure(rows, on, n_partitions)
    return null_safe_join(
        salting.deal(rows), salting.repeat(lookup), [*on, "_salt"], how
    ).drop("_salt")


@dataclass(frozen=True)
class Salting:
    """Spreads a table's hot keys across partitions using an extra key column, `_salt`.

    `frequent` holds the salt count for each key that needs more than one salt. Each such key fills
    at least a fixed fraction of a partition, so there are only a few per partition regardless of
    table size.
    """

    on: Sequence[str]
    frequent: DataFrame

    @classmethod
    def measure(cls, rows: DataFrame, on: Sequence[str], n_partitions: int) -> Salting:
        """Find the hot keys that would skew a shuffle of `rows` into `n_partitions`."""
        key_counts = rows.groupBy(*map(quoted, on)).agg(F.count("*").alias("_size"))
        n_buckets = n_partitions / SALTED_SHARE_OF_PARTITION
        key_fraction = F.col("_size") / key_counts.select(F.sum("_size")).scalar()
        salt_counts = key_counts.withColumn(
            "_n_salts", F.ceil(key_fraction * n_buckets).cast("int")
        ).drop("_size")
        return cls(on, checkpointed(salt_counts.filter("_n_salts > 1")))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts, deterministically across task retries."""
        return self._salted(rows, "spark_partition_id() % coalesce(_n_salts, 1)")

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        return self._salted(lookup, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = null_safe_join(rows, F.broadcast(self.frequent), self.on)
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop("_n_salts")
