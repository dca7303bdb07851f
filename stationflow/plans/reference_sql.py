"""DuckDB reference SQL for queries whose result SQL can state, one ``.sql`` file per query beside the jobs.

Each file reads the project's tables as views named after them. ``{{name}}`` stands for the common table expressions of
``sql/shared/name.sql``, which several queries build on. Tests compare the Spark jobs with these.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def complete_sql(text: str) -> str:
    """SQL with its shared parts filled in."""
    return re.sub(r"\{\{(\w+)\}\}", lambda part: read_sql(SQL_DIR / "shared" / f"{part[1]}.sql").strip(), text)


def read_sql(path: Path) -> str:
    return complete_sql(path.read_text(encoding="utf-8"))


def reference_sql_by_query() -> dict[str, str]:
    return {p.stem: read_sql(p) for p in sorted(SQL_DIR.glob("*.sql"))}
