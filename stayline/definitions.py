"""Reference SQL definitions for jobs with deterministic results.

Definitions are stored next to the jobs as ``sql/<job>.sql`` and run on DuckDB, over views named after the input
tables. They favour readability over speed, and the tests check each job against its definition. A definition can
include another, or a shared fragment from ``plans/sql/shared``, by naming it in double braces.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def render_statement(name: str) -> str:
    """Render a definition as a complete SQL statement, expanding includes recursively."""
    (path,) = _PACKAGE.glob(f"*/sql/**/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
