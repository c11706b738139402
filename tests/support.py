"""Helpers for comparing Spark results with expected rows and SQL definitions."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from treelab.definitions import sql_definition
from treelab.spec import FeatureSpec


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql).to_arrow_table()


def cleaned_census(
    data_dir: str, origin: str, required_spec: FeatureSpec | None = None
) -> list[dict]:
    """Return the 'train', 'test' or 'line' records, cleaned using the SQL definition.

    If `required_spec` is given, drop records with a null in any of its columns.
    """
    sql = (
        f"SELECT * FROM ({sql_definition('cleaned_records')}) WHERE origin = '{origin}'"
    )
    required = required_spec.columns if required_spec else ()
    records = run_sql(data_dir, sql).to_pylist()
    return [
        record
        for record in records
        if all(record[name] is not None for name in required)
    ]


def sort_by_frequency(values: Iterable[str]) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def gini(labels: Sequence) -> float:
    return 1 - sum((n / len(labels)) ** 2 for n in Counter(labels).values())


def compute_accuracy(
    records: Sequence[dict], label_col="label", answer="predicted_label"
) -> float:
    return sum(record[label_col] == record[answer] for record in records) / len(records)


def accuracy_over_baseline(
    records: Sequence[dict], label_col="label", answer="predicted_label"
) -> float:
    """Return accuracy minus the majority-class baseline accuracy."""
    majority_count = max(Counter(record[label_col] for record in records).values())
    return compute_accuracy(records, label_col, answer) - majority_count / len(records)


def assert_train_fraction(records: Sequence[dict]) -> None:
    """Assert that the training split is within five standard deviations of its expected size."""
    n_train = sum(record["side"] == "train" for record in records)
    assert abs(n_train - 0.8 * len(records)) <= 2 * math.sqrt(len(records)) + 1


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_tuples(df), zip(*expected.to_pydict().values()))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
