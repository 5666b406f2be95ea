"""DuckDB SQL equivalents of the queries, for validating results against a second engine.

Each statement is a file in a ``sql`` directory next to the query's code, and references the input tables
by name. A header line such as ``-- uses: a, b as c`` declares dependencies on other statements, which
are included as CTEs. ``as`` aliases a dependency so that it shadows an input table.
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def equivalent_sql(name: str) -> str:
    """Build a single query with the named statement and its transitive dependencies as CTEs."""
    files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str, alias: str | None = None) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(*dependency.strip().split(" as "))
        ctes.setdefault(alias or statement_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
