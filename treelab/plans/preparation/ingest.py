"""Ingest raw census and credit data into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS
from treelab.functions.cleaning import clean_number
from treelab.operators import parsing
from treelab.operators.profiling import schema_report
from treelab.operators.running import rank_selected_rows
from treelab.plans.records import load_all_census_records
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder
from treelab.sources.text_files import read_csv_with_header, read_lines_by_role


def census_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw training and test records into one cleaned table.

    All records are retained, keyed by `origin` and `record_id`. Unparseable values become null.
    """
    return load_all_census_records(spark, data_dir, CENSUS.columns)


def census_age_slice(spark: SparkSession, data_dir: str, age: float = 25) -> DataFrame:
    """Return the cleaned test records with the given age, for spot checks.

    Ages are compared numerically, so '025' and '2.5e1' both match 25.
    """
    raw = read_input(spark, data_dir, "census_test")
    filtered = raw.filter(
        f"{clean_number(parsing.raw_columns(CENSUS)['age'])} = {float(age)}D"
    )
    return parsing.clean_records(filtered, CENSUS, keep=["record_id"])


def census_csv_ingest(
    spark: SparkSession,
    csv_paths: dict[str, str],
    out_dir: str | None = None,
    line_break: str | None = None,
) -> DataFrame:
    """Parse headerless, 15-column census CSV files into a typed table.

    `csv_paths` maps each `file_role`, such as 'train' or 'test', to a file or directory. Writes
    `records`, partitioned by role, and `quarantine`, which holds each rejected line verbatim with
    its source file and rejection reason. Empty lines are dropped. A rerun overwrites both tables.
    """
    lines = read_lines_by_role(spark, csv_paths, line_break)
    tables = {
        "records": parsing.valid_lines(lines, CENSUS, keep=["file_role"]),
        "quarantine": parsing.rejected_lines(lines, CENSUS),
    }
    return OutputFolder(spark, out_dir).write_all(tables, {"records": ["file_role"]})[
        "records"
    ]


def census_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the census lines that fail to parse, so the source files can be fixed.

    `line_no` is the 1-based line number in the source file. `reason` describes the error, and
    `field_name` identifies the invalid field when a single value caused it.
    """
    lines = read_input(spark, data_dir, "census_lines")
    rejected = parsing.rejected_lines(lines, CENSUS)
    numbered = rank_selected_rows(rejected, lines, ["file_name"], "line_id", "line_no")
    return numbered.select(
        "line_id", "file_name", "line_no", "n_values", "reason", "field_name"
    )


def census_row_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a unique surrogate key to each non-empty census line, including duplicates.

    The ids are read back from the written `rows` table, so they are stable across reads and can be
    used as a join key for results computed at different times.
    """
    lines = read_input(spark, data_dir, "census_lines").select("file_role", "line_text")
    lines_with_ids = parsing.with_row_ids(lines.filter("line_text != ''"))
    return OutputFolder(spark, out_dir).write("rows", lines_with_ids)


def credit_csv_schema_report(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load credit CSV files with a header and report the inferred schema.

    Writes the typed `accounts` table and `schema_report`, which lists each column's inferred type,
    nulls and range to help detect schema drift in the export.
    """
    out = OutputFolder(spark, out_dir)
    accounts = out.write("accounts", read_csv_with_header(spark, csv_path))
    return out.write("schema_report", schema_report(accounts))
