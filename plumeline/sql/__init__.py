"""Reference DuckDB SQL that the tests compare query results against.

Each query's SQL is in a file of the same name in the `sql` directory next to its module. The files
in this directory define shared CTEs, which are added to any statement that references them.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_query_sql(query: Callable) -> str | None:
    """Return the complete SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            path = Path(__file__).with_name(f"{name}.sql")
            if name not in ctes and path.exists():
                definition = path.read_text(encoding="utf-8")
                collect_ctes(definition)
                ctes[name] = definition

    collect_ctes(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
