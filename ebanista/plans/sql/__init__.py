"""Reference SQL of the queries, in DuckDB's dialect, over the raw tables.

Each ``<query>.sql`` file states what the query of that name returns, as a
plain SQL statement over the twelve raw tables registered as views under
their own names.  The tests run both and compare them row by row.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of query ``name``."""
    return (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))
