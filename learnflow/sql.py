"""Reference DuckDB queries that compute each job's expected output from the input tables.

The queries live in a ``sql`` directory next to the code, and tests compare job output against
them. A ``-- uses: a, b`` line includes other queries as CTEs named after their files.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the query in ``<name>.sql``, including all its dependencies as CTEs."""
    queries = _load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Return whether the named reference query exists. Estimates and models have none."""
    return bool(_find_sql_files(name))


def _find_sql_files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))


def _load_with_dependencies(name: str) -> dict[str, str]:
    (path,) = _find_sql_files(name)
    query = path.read_text(encoding="utf-8")
    queries: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(query):
        for dependency in dependencies.split(", "):
            queries |= _load_with_dependencies(dependency)
    return queries | {name: query}
