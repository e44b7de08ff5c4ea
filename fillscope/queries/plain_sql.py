"""Reference implementations of the queries in DuckDB SQL, for documentation and testing.

``sql/NAME.sql`` implements the query of that name over views named after the data directory's
tables, and is not optimized for scale. A ``-- uses: a, b`` line declares dependencies on other
statements in ``sql`` or ``sql/parts``, which are included as CTEs.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    ctes: dict[str, str] = {}
    _resolve_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add the named statement and its dependencies to ``ctes`` in topological order."""
    if name in ctes:
        return
    (path,) = _SQL_FOLDER.rglob(f"{name}.sql")
    sql = path.read_text()
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _resolve_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
