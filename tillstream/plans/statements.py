"""Reference SQL statements that specify the queries, in the DuckDB dialect.

Statements reference dataset tables by name. An optional first line, ``-- uses: a, b``, declares
dependencies on other statements, which are prepended as common table expressions.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = _read_sql(name).partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if _USES_DIRECTIVE in header
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return any(Path(__file__).parent.glob(f"*/{name}.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})"
        for dep in _resolve_dependencies(name)
    ]
    if not ctes:
        return _read_sql(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_read_sql(name)})"
