"""Reference definitions of the queries, written in DuckDB SQL over the input tables.

The `.sql` file next to a query, with the same name, is a simple, unoptimised implementation that the tests
compare the query against. A file may read other files as tables: its `-- uses:` line lists these
dependencies, and `a AS b` substitutes file `a` for `b`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the named file, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str = "") -> None:
        if (alias or file_stem) not in ctes:
            sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(*dependency.split(" AS "))
            ctes[alias or file_stem] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL file with this name exists. Approximate and ML-based queries have none."""
    return name in _SQL_FILES
