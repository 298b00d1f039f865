"""Expected-result SQL for DuckDB, used to test the jobs.

Each ``sql/<query>.sql`` is the query's result written directly in SQL over
the input tables (registered as views named like the tables). Files that
read the request views continue the ``WITH`` of ``request_views.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "request_views"


def load(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().startswith("--standalone"):
        return body
    return (SQL_DIR / f"{PRELUDE}.sql").read_text() + "\n" + body


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def load_all() -> dict[str, str]:
    return {name: load(name) for name in names()}
