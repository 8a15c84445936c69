"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

They run the operators and jobs with default settings. Intermediate output is written to a new
directory under ``spark.checkpoint.dir``. The ``sql`` directory holds DuckDB equivalents of many
queries, which the tests use as reference implementations.
"""

from importlib.resources import files

_SQL = files(__name__) / "sql"
_USES = "-- uses: "


def _with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = {}
    for line in sql.splitlines():
        if line.startswith(_USES):
            dependencies |= _with_dependencies(line.removeprefix(_USES))
    return dependencies | {name: sql}


def equivalent_sql(name: str) -> str:
    """Return the SQL for a query, including each ``-- uses: other`` dependency as a CTE."""
    *dependencies, (_, sql) = _with_dependencies(name).items()
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
