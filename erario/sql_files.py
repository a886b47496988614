"""Load the DuckDB queries that are stored alongside the Spark code and reproduce its results.

A file can declare dependencies with a leading ``-- uses: a, b`` line; those files are then available to it as CTEs.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _collect_dependencies(name: str, queries: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if sql.startswith(_USES_PREFIX):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), queries)
    queries.setdefault(name, sql)


def load_sql(name: str) -> str:
    """Build a self-contained query for ``name.sql`` that reads from views named after the input tables."""
    queries: dict[str, str] = {}
    _collect_dependencies(name, queries)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
