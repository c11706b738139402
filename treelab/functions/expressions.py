"""Helpers for building SQL expression strings.

Projections in this package have dozens of columns. Passing Spark one string per column takes one
JVM call, whereas building the same expression from `Column` objects takes hundreds.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer value lists are hashed into buckets with CRC32, so each lookup searches only one bucket.
MAX_LINEAR_SEARCH_VALUES = 200
VALUES_PER_BUCKET = 16


def quoted(name: str) -> str:
    """Quote a column name so it is safe in SQL even if it contains hyphens, dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def constant_array(values: Iterable, element_type: str = "string") -> str:
    """Return SQL for an array of arbitrary values that Catalyst constant-folds into one literal."""
    escaped_json = (
        json.dumps(list(values)).replace("'", "\\u0027").replace("$", "\\u0024")
    )
    return f"from_json(r'{escaped_json}', 'array<{element_type}>')"


def constant_text(value: str) -> str:
    """Return SQL for a safely escaped string constant."""
    return f"'{value}'" if value.isidentifier() else f"{constant_array([value])}[0]"


def index_of(column: str, values: Iterable[str]) -> str:
    """Return SQL for the zero-based index of a column's value in `values`, or null if not found."""
    key, values = f"string({quoted(column)})", list(values)
    if len(values) <= MAX_LINEAR_SEARCH_VALUES:
        return f"(int(nullif(array_position({constant_array(values)}, {key}), 0)) - 1)"

    buckets = [{} for _ in range(len(values) // VALUES_PER_BUCKET)]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)].setdefault(value, index)
    bucket_no = f"int(crc32(binary({key})) % {len(buckets)})"
    bucket_keys = value_at(
        bucket_no, (list(bucket) for bucket in buckets), "array<string>"
    )
    indexes = value_at(
        bucket_no, (list(bucket.values()) for bucket in buckets), "array<int>"
    )
    return f"get({indexes}, int(array_position({bucket_keys}, {key})) - 1)"


def value_at(index: str, values: Iterable, element_type: str = "string") -> str:
    """Return SQL for the value at `index`, or null if out of range. Inverse of `index_of`."""
    return f"get({constant_array(values, element_type)}, {index})"


def any_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true if any of the columns is null."""
    return (
        "("
        + (" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")
        + ")"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `groupBy` and `agg`."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def select_once(
    df: DataFrame, passthrough: Sequence[str], computed: Mapping[str, str]
) -> DataFrame:
    """Select `passthrough` columns and expensive `computed` columns, evaluating each once per row.

    Catalyst inlines a projection's expressions into every downstream filter that references them.
    It does not do so through a generator, so the expensive columns are emitted by a single-row
    `inline`. Filters on the passthrough columns are still pushed down to the scan.
    """
    struct_fields = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in computed.items()
    )
    return df.selectExpr(
        *map(quoted, passthrough), f"inline(array(struct({struct_fields})))"
    )
