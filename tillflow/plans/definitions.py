"""Load the reference SQL for a query, written in the DuckDB dialect.

Statements refer to the input tables by name. A `${name}` placeholder expands to the fragment
`shared/<name>.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared")
_FRAGMENT_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(query: Callable) -> str | None:
    """Return the SQL stored next to a query function, or None for a non-deterministic query."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_fragments(_read_sql(path)) if path.exists() else None


def expand_fragments(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with its shared SQL fragment."""
    return _FRAGMENT_PATTERN.sub(
        lambda match: expand_fragments(_read_sql(_SHARED_SQL_DIR / f"{match[1]}.sql")),
        sql,
    )


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()
