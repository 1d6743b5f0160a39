"""Reference implementations of the jobs in plain DuckDB SQL over the same tables, used by the tests to verify output.

Each file is named after the result it computes. A query can reference other queries as tables by listing them in a
``-- uses:`` comment.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    queries = {}
    for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            queries |= _resolve_dependencies(dependency)
    return queries | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
