"""Reference SQL: what a query returns, stated in plain SQL over the same
tables (registered as views under their table names).

Each ``sql/<name>.sql`` file defines a ``result`` common table expression;
the stored-state and directory expressions it may use are shared from
``sql/stored.sql`` and ``sql/directory.sql``.  The SQL is written for DuckDB
and serves as an independent statement of each query's semantics, so that
tests can compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED = ("stored", "directory")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem not in _SHARED)


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    shared = ",\n".join(_read(s) for s in _SHARED)
    return f"WITH RECURSIVE\n{shared},\n{_read(name)}\nSELECT * FROM result"
