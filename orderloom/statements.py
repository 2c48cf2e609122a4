"""Reference SQL statements that define the expected query results.

A query's statement is the ``.sql`` file of the same name next to its module. It is written for
DuckDB over views named after the tables and favors clarity over scalability, so it serves as both
a specification and a test oracle for the Spark code. ``@include(package/name)`` expands to another
statement from the library, wrapped in parentheses.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"@include\(([\w/]+)\)")


def load_statement(query: Callable) -> str | None:
    """Return a query's reference SQL with includes expanded, or None if SQL cannot express it."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(sql_path) if sql_path.exists() else None


def _expand_includes(sql_path: Path) -> str:
    sql = sql_path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_expand_includes(_SQL_DIR / f'{match[1]}.sql')})", sql
    )
