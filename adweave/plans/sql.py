"""Reference SQL (DuckDB dialect) stating exactly what some queries return.

Each ``<name>.sql`` file beside the job modules computes the rows of the query
of that name over the tables registered as views under their own names.  The
tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("reference_sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
