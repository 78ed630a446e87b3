"""Reference implementations of the built-in queries in DuckDB SQL.

The statements share no code with the Spark jobs, and the tests compare their results. In a SQL
file, ``${name}`` is a placeholder for the statement or fragment with that name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load the SQL for ``name`` as a single statement over views named after the tables."""
    package_dir = files(__package__)
    sql_file = package_dir / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = package_dir / "fragments" / f"{name}.sql"
    return expand_placeholders(sql_file.read_text(encoding="utf-8").strip())


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``${name}`` in ``sql`` with the named statement or fragment."""
    return re.sub(r"\$\{(\w+)\}", lambda match: statement(match[1]), sql)
