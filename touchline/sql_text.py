"""Load the DuckDB reference SQL that the tests compare query results against.

Each package keeps its statements in a ``sql`` folder. ``${name}`` is a placeholder for another statement.
The SQL files exist only in the source tree and are not shipped with the installed package.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named statement and expand its placeholders into subqueries."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)
