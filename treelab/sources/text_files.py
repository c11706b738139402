"""Readers for CSV files with or without a header."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the files at `path` as one row per line, with `file_name` and `line_text` columns.

    Lines are split on LF, CR or CRLF unless `line_separator` is set.

    Headerless CSV is read this way and parsed by `operators.parsing`. Spark's CSV reader skips
    whitespace-only lines and interprets quotes, so malformed lines couldn't be quarantined verbatim.
    """
    lines_df = spark.read.text(path, lineSep=line_separator)
    return lines_df.selectExpr("_metadata.file_name", "value AS line_text")


def read_lines_by_role(
    spark: SparkSession,
    paths_by_role: Mapping[str, str],
    line_separator: str | None = None,
) -> DataFrame:
    """Read and union the lines from all paths, setting `file_role` to each path's key."""
    dfs = (
        read_lines(spark, path, line_separator).withColumn("file_role", F.lit(role))
        for role, path in paths_by_role.items()
    )
    return reduce(DataFrame.union, dfs)


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all rows.

    Mismatched headers fail the read instead of misaligning columns.
    """
    return spark.read.csv(path, header=True, inferSchema=True, enforceSchema=False)
