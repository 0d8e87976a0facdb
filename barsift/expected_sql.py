"""Reference DuckDB queries over the input tables. Tests compare each job's output with its query result.

Each query is stored in the ``sql`` directory next to its job. A first line of ``-- uses: a, b`` declares the other
queries it depends on.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_load_sql_files())


def resolve_dependencies(name: str) -> dict[str, str]:
    """Return the named query and its transitive dependencies in topological order, dependencies first."""
    query = _load_sql_files()[name]
    first_line = query.partition("\n")[0]
    deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return {
        cte: sql
        for dep in deps
        for cte, sql in resolve_dependencies(dep.strip()).items()
    } | {name: query}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with the named query and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
