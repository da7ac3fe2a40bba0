"""Load the DuckDB SQL equivalent of a named query."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL file. Clustering and approximate queries don't."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Read ``<name>.sql`` and expand its subquery placeholders."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{other}}`` placeholder with the contents of that SQL file as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
