"""Reference implementations of the jobs in plain SQL for DuckDB.

The `sql` folder of each package has one query per result, written for clarity rather than scale.
The tests run them over the input tables and compare the output with that of the Spark jobs.
A query can reference the others by their file names.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_queries() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> set[str]:
    """Return the names of the results that have a reference query."""
    return set(_load_queries())


def _resolve_dependencies(name: str) -> list[str]:
    inputs = [
        table
        for table in _TABLE_NAME_PATTERN.findall(_load_queries()[name])
        if table in _load_queries()
    ]
    return [
        dependency for table in inputs for dependency in _resolve_dependencies(table)
    ] + [name]


def statement(name: str) -> str:
    """Build a single SQL statement for a result that depends only on views of the input tables."""
    ctes = (
        f"{cte_name} AS (\n{_load_queries()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
