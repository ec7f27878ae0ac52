"""DuckDB statements that state exactly what some jobs return.

Each ``sql/<job>.sql`` reads the raw tables as views named user_reviews,
product_meta and rec_requests. Tests run them next to the Spark jobs and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str:
    """The statement for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
