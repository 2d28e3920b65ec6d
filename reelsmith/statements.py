"""DuckDB reference queries that define each job's output, stored alongside the jobs as ``sql/<job>.sql``.

They serve as an executable specification for tests and are not designed to scale. A ``{{name}}``
placeholder expands to another statement or to a shared step in ``sql/steps``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL statement."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def get_statement(name: str) -> str:
    """Load a SQL statement and expand its placeholders. The statement expects views named after the tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
