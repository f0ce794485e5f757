"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder, one file per result. They use straightforward
ranked joins and are not optimized for scale; the tests compare the Spark results against
them. A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _list_sql_files()


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement over the input tables."""
    return expand_definitions(_list_sql_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Recursively replace each placeholder with its definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
