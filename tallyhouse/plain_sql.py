"""Reference implementations of each query in plain DuckDB SQL, used as a test oracle and not designed to scale.

The statements live in the ``sql`` folder next to the query's code and can reference each other by name, like views.
They hold money as integer cents, so that halves stay exact under DuckDB's floating-point division.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_find_sql_files())


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies inlined as CTEs, to run over views of the model's tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in _find_sql_files() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nFROM {name}"
    )
