"""Reference SQL definitions, in DuckDB's dialect, for validating query results.

Each file in `sql/` is a single SELECT over the input tables and other files. Dependencies are declared
in header lines such as `-- uses: current_marks`. The definitions favour readability over performance.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def _add_with_dependencies(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    while sql.startswith(_USES_PREFIX):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            _add_with_dependencies(dependency.strip(), statements)
    statements[name] = sql


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes a query from views named after the input tables."""
    statements: dict[str, str] = {}
    _add_with_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
