"""Reference SQL queries for the jobs.

Most jobs have an adjacent `.sql` file that computes the same result in DuckDB, written for clarity
rather than scale. The tests compare each job's output with its reference query. A query may select
from another by using that file's name as a table name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_query(name: str) -> str:
    """Build the named reference query over the input tables, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _read_sql(name))
        if table in _SQL_FILES
    ]
    return [
        *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
        name,
    ]
