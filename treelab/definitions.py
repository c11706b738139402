"""Reference SQL queries that define each job's expected output.

A job's `.sql` file is stored next to its code. It is written for DuckDB, reads the input tables by
name and favors clarity over scalability; the tests validate each job against it. Two header
directives keep the files short:

    -- uses: other_file, some_file as cases     SQL files to include as CTEs
    -- models: income_tree                      model names that populate the `models` CTE
"""

from __future__ import annotations

import re
from pathlib import Path


def sql_definition(name: str) -> str:
    """Return the query in `<name>.sql` with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(reference: str, ctes: dict[str, str]) -> None:
    name, _, alias = reference.partition(" as ")
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        raise LookupError(f"there is no SQL definition of {name!r}")
    sql = path.read_text(encoding="utf-8")
    if models := _parse_header(sql, "models"):
        ctes["models"] = f"SELECT unnest({models}) AS model_name\n"
    for dependency in _parse_header(sql, "uses"):
        _collect_dependencies(dependency, ctes)
    ctes.setdefault(alias or name, sql)


def _parse_header(sql: str, directive: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
