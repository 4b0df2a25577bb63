"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<name>.sql`` file computes the same rows as the query of that
name, over the landed tables registered as views under their table names.
The tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
