"""Reference queries for the built-in plans, written in DuckDB SQL over the landed tables.

The queries favour clarity over performance; the tests compare each plan's output with its query.
A query may reference any CTE defined in `shared/`.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by plan name."""
    queries = _read_sql_files(resources.files(__name__))
    return {name: prepend_shared_ctes(query) for name, query in queries.items()}


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on."""
    shared_ctes = _read_sql_files(resources.files(__name__) / "shared")
    cte_sql = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in _resolve_dependencies(query, shared_ctes)
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = sorted(
        (f for f in folder.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _resolve_dependencies(query: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of a query's transitive CTE dependencies in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query) if name in ctes
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(ctes[name], ctes), name]
        )
    )
