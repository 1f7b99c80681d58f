"""Load the reference SQL query for each job.

Each query is stored next to the job's module as ``<job>.sql``. Queries target DuckDB and read views
named after the tables. They give tests an independent expected result and are not tuned for scale.
``{{path}}`` includes another job's query, resolved relative to the including file's directory.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(.+?)}}",
        lambda match: _expand_sql_includes(path.parent / f"{match[1]}.sql"),
        sql,
    )
