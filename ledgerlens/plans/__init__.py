"""Jobs: each function takes (spark, folder of input tables) and returns a DataFrame.

``sql/`` holds, for jobs whose result SQL can state, an independent DuckDB
statement of what the job returns (one file per job, named after it); the
tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
