"""Reference SQL for cross-checking query results on a second engine.

Each statement is stored in the ``sql`` directory next to its query, uses the DuckDB dialect, and
reads the input tables by name with the default dates. Dependencies on other statements are
declared in a line starting with ``-- uses:``. The Spark jobs never run these statements.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_cross_checks() -> list[str]:
    """List all statement names, including shared CTEs and exact baselines for the estimates."""
    return list(_find_sql_files())


def build_cross_check_sql(name: str) -> str:
    """Build self-contained SQL for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(name, _find_sql_files(), ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_sql_dependencies(
    name: str, sql_files: dict[str, Path], ctes: dict[str, str]
) -> None:
    sql = sql_files[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_sql_dependencies(dependency.strip(), sql_files, ctes)
    ctes.setdefault(name, sql)
