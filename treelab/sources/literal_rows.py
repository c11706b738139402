"""Helpers for transferring a small, bounded number of rows between Python and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooManyRowsError(ValueError):
    """Raised when a table that must fit in a single process exceeds its row limit."""


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from `rows`, which may be empty.

    The data is sent via Arrow and embedded in the query plan, so reading it starts no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def collect_bounded(df: DataFrame, max_rows: int, row_description: str) -> pa.Table:
    """Collect `df` to the driver as an Arrow table.

    Raises `TooManyRowsError` instead of truncating if there are more than `max_rows` rows.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        raise TooManyRowsError(f"there are more than {max_rows:,} {row_description}")
    return arrow_table
