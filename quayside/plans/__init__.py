"""Runnable depot jobs: each takes ``(spark, base)`` where ``base`` is the folder of the tables."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Independent SQL (DuckDB dialect) stating what job ``name`` returns, over the tables as views."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
