"""Reference SQL (DuckDB dialect) stating what each query with an exact answer returns.

Each ``sql/<query>.sql`` holds the final statement; ``sql/_silver_prelude.sql`` defines the shared
silver and gold tables as common table expressions over the raw tables, registered as views under
their own names. Used by the tests to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def with_shared_tables(statement: str) -> str:
    """``statement`` preceded by the shared silver and gold definitions."""
    return (SQL_DIR / "_silver_prelude.sql").read_text() + "\n" + statement


def reference_sql(name: str) -> str:
    """The full statement for ``name``: shared definitions followed by the query."""
    return with_shared_tables((SQL_DIR / f"{name}.sql").read_text())
