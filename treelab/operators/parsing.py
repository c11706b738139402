"""Parse raw text into records with named, typed columns.

A headerless CSV file is read as one string column per value, `c0`, `c1`, ..., in the column order
of its `layout`. Every comma is a delimiter; quoting is not supported. A line is valid if it has
one value per column and none of them is null after cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelab.functions.cleaning import (
    clean_label,
    clean_number,
    clean_text,
    is_not_blank,
)
from treelab.functions.expressions import quoted, select_once, value_at
from treelab.spec import FeatureSpec

_N_VALUES_SQL = (
    "octet_length(line_text) - octet_length(replace(line_text, ',', '')) + 1"
)

# Fast path: matching values are never null after cleaning. Others may still be valid, but need
# full validation.
_PLAIN_NUMBER_PATTERN = r" *-?[0-9]{1,18}(?:\.[0-9]*)?"
_PLAIN_TEXT_PATTERN = r" *[^ ,.][^,]*"


def raw_columns(layout: FeatureSpec, prefix: str = "c") -> dict[str, str]:
    """Map each field and the label to its raw positional column name."""
    return {name: f"{prefix}{position}" for position, name in enumerate(layout.columns)}


def clean_field(layout: FeatureSpec, name: str, raw_expr: str) -> str:
    """Return SQL that cleans `raw_expr` according to the type of the named field or label."""
    if name == layout.label:
        return clean_label(raw_expr)
    return (
        clean_text(raw_expr) if name in layout.categorical else clean_number(raw_expr)
    )


def clean_records(
    raw: DataFrame,
    layout: FeatureSpec,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    prefix: str = "c",
) -> DataFrame:
    """Rename, trim and cast the string columns `<prefix>0`, `<prefix>1`, ... without dropping rows.

    Only the `keep` columns and `fields` are read. `fields` defaults to all fields and the label.
    """
    source_cols = raw_columns(layout, prefix)
    clean_exprs = {
        name: clean_field(layout, name, source_cols[name])
        for name in fields or layout.columns
    }
    return select_once(raw, keep, clean_exprs)


def filter_complete_records(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the records that have a label and all features."""
    return records.dropna(subset=list(map(quoted, spec.columns)))


def split_lines(lines: DataFrame, layout: FeatureSpec) -> DataFrame:
    """Split `line_text` into string columns, dropping lines with the wrong number of values."""
    well_formed = lines.filter(f"{_N_VALUES_SQL} = {len(layout.columns)}")
    value_exprs = (
        f"get(_values, {i}) AS {column}"
        for i, column in enumerate(raw_columns(layout).values())
    )
    return _with_split_values(well_formed).selectExpr(
        *map(quoted, lines.columns), *value_exprs
    )


def valid_lines(
    lines: DataFrame, layout: FeatureSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns and cleaned values of the valid lines."""
    return filter_complete_records(
        clean_records(split_lines(lines, layout), layout, keep=keep), layout
    )


def rejected_lines(lines: DataFrame, layout: FeatureSpec) -> DataFrame:
    """Return the non-empty invalid lines unchanged, with `n_values` and a rejection `reason`.

    If the number of values is correct, `field_name` identifies the first invalid field.
    """
    n_columns = len(layout.columns)
    is_numeric = [name in layout.continuous for name in layout.columns]
    line_pattern = ",".join(
        _PLAIN_NUMBER_PATTERN if numeric else _PLAIN_TEXT_PATTERN
        for numeric in is_numeric
    )
    candidates = _with_split_values(
        lines.filter(rf"line_text != '' AND line_text NOT RLIKE r'^{line_pattern}\z'")
    )

    null_checks = " ".join(
        f"WHEN {clean_field(layout, name, f'get(_values, {i})')} IS NULL THEN {i}"
        for i, name in enumerate(layout.columns)
    )
    first_invalid_index = (
        f"CASE WHEN size(_values) != {n_columns} THEN NULL {null_checks} END"
    )
    checked = select_once(
        candidates, candidates.columns, {"_blamed": first_invalid_index}
    )
    is_bad_number = f"{value_at('_blamed', is_numeric, 'boolean')} AND {is_not_blank('get(_values, _blamed)')}"
    return checked.filter(
        f"size(_values) != {n_columns} OR _blamed IS NOT NULL"
    ).selectExpr(
        *map(quoted, lines.columns),
        "size(_values) AS n_values",
        f"""CASE WHEN size(_values) < {n_columns} THEN 'too_few_values'
                 WHEN size(_values) > {n_columns} THEN 'too_many_values'
                 WHEN {is_bad_number} THEN 'bad_number'
                 ELSE 'missing_value' END AS reason""",
        f"{value_at('_blamed', layout.columns)} AS field_name",
    )


def with_row_ids(rows: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique, non-negative ID column without a shuffle.

    The IDs depend on the partitioning, so materialize the result before reading it more than once.
    """
    return rows.selectExpr(f"monotonically_increasing_id() AS {quoted(name)}", "*")


def _with_split_values(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", "split(line_text, ',') AS _values")
