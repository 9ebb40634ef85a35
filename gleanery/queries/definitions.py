"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

`sql/<name>.sql` defines the query of that name over the input tables, and `sql/parts` contains
shared CTEs. A first line of `-- uses: a, b` makes other definitions available as tables, and
`-- uses: a from b` runs `a` on the rows of `b` instead of the staged records.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"
_USES_PREFIX = "-- uses:"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_query_sql(name: str, records_table: str | None = None) -> str:
    """Build one SQL statement for a definition, optionally overriding the staged records table."""
    ctes = {"staged": f"FROM {records_table}"} if records_table else {}
    _add_cte(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    (path,) = _SQL_FOLDER.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    dependencies = (
        sql.splitlines()[0].removeprefix(_USES_PREFIX).split(",")
        if sql.startswith(_USES_PREFIX)
        else []
    )
    for dependency in dependencies:
        dependency_name, _, records_table = dependency.strip().partition(" from ")
        if records_table:
            ctes[dependency_name] = build_query_sql(dependency_name, records_table)
        else:
            _add_cte(dependency_name, ctes)
    ctes[name] = sql
