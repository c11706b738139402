"""SQL expressions that clean and cast raw strings without failing on malformed input."""

from __future__ import annotations

# Require at least one digit and only decimal number characters. The cast validates the rest.
NUMBER_PATTERN = r"^[ +.-]*[0-9][ 0-9.eE+-]*\z"


def clean_text(raw: str) -> str:
    """Trim leading spaces and convert empty strings to null. Preserve case and trailing spaces."""
    return f"nullif(ltrim({raw}), '')"


def clean_label(raw: str) -> str:
    """Clean like `clean_text` and remove all periods, since some files end labels with one."""
    return f"nullif(replace(ltrim({raw}), '.', ''), '')"


def clean_number(raw: str) -> str:
    """Parse a finite decimal number as a double, or return null for any other value.

    A plain cast would also accept `NaN`, `Infinity`, `1f`, hexadecimal and surrounding tabs.
    """
    return f"if({raw} RLIKE r'{NUMBER_PATTERN}', {finite_or_null(f'try_cast({raw} AS double)')}, NULL)"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def is_not_blank(raw: str) -> str:
    """Check that the raw value is non-null and contains a non-space character."""
    return f"coalesce(ltrim({raw}) != '', false)"
