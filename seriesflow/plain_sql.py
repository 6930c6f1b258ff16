"""Reference SQL queries that define each job's expected result.

Most jobs have an adjacent `.sql` file with an equivalent DuckDB query, written without regard to
scale. Tests compare the job's output against it. `{{name}}` includes another such file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_find_sql_files())


def expand_includes(query: str) -> str:
    """Replace each `{{name}}` in `query` with the named query, inlined as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load(match[1])})", query)


def load(name: str) -> str:
    """Load the named query with its includes expanded. The query reads the feeds as views."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
