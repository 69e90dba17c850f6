"""Reference implementations of the jobs in DuckDB SQL, used by tests to validate results.

Each statement is a file named after its output, in the `sql` directory next to the job. It reads
input tables by name and declares dependencies on other statements in a `-- uses:` line.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    """Return all statement names, including shared intermediate steps that are not jobs."""
    return set(_find_sql_files())


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in (
                line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            ):
                _collect_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, sql)


def build_statement(name: str) -> str:
    """Build the full query for the named statement, with its dependencies as CTEs."""
    sql_by_name = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
