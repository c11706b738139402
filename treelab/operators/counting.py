"""Single-pass aggregations over many fields or many parts of a model.

Both kinds pre-aggregate within each task before the shuffle, so frequent values cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from treelab.functions.expressions import aliased_columns, quoted, value_at


def aggregate_by_value(
    rows: DataFrame, values: Mapping[str, str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Aggregate `measures` grouped by `by`, `field_name` and `value`, including null values.

    `values` maps field names to SQL expressions, which must all have the same type.
    """
    unpivoted = rows.selectExpr(
        "*", f"posexplode(array({', '.join(values.values())})) AS (_field_no, _value)"
    )
    aggregated = unpivoted.groupBy(*map(quoted, by), "_field_no", "_value").agg(
        *aliased_columns(**measures)
    )
    return aggregated.selectExpr(
        *map(quoted, by),
        f"{value_at('_field_no', values)} AS field_name",
        "_value AS value",
        *measures,
    )


def aggregate_by_category(
    rows: DataFrame, fields: Sequence[str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Apply `aggregate_by_value` to `fields` cast to string, renaming `value` to `category`."""
    string_exprs = {name: f"string({quoted(name)})" for name in fields}
    return aggregate_by_value(rows, string_exprs, by, **measures).withColumnRenamed(
        "value", "category"
    )


def aggregate_by_numeric_value(
    rows: DataFrame, fields: Sequence[str], **measures: str
) -> DataFrame:
    """Apply `aggregate_by_value` to `fields` cast to double, excluding null values."""
    double_exprs = {name: f"double({quoted(name)})" for name in fields}
    return aggregate_by_value(rows, double_exprs, **measures).filter(
        "value IS NOT NULL"
    )


def category_counts(
    rows: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_records` for each `field_name` and `category`, including null categories."""
    return aggregate_by_category(rows, fields, by, n_records="count(*)")


def sum_partial_aggregates(
    rows: DataFrame,
    aggregate_batches: Callable[[Iterable[pa.RecordBatch]], pa.Table],
    keys: Sequence[str],
) -> DataFrame:
    """Reduce each partition's Arrow batches to one small table, then sum the results by `keys`.

    The aggregate of an empty input is included, so every key is present even if `rows` is empty.
    """
    zeros = rows.sparkSession.createDataFrame(aggregate_batches([])).coalesce(1)
    partials = rows.mapInArrow(
        lambda batches: iter(aggregate_batches(batches).to_batches()), zeros.schema
    )
    sum_exprs = {name: f"sum({name})" for name in zeros.columns if name not in keys}
    return partials.union(zeros).groupBy(*keys).agg(*aliased_columns(**sum_exprs))
