"""Reference SQL of the reports, for checking the Spark jobs against an independent engine.

``sql/<name>.sql`` states what the job called ``name`` returns, in SQL that DuckDB runs over
the seven raw sources registered as views under their table names. Queries over the model start
with the shared prelude ``sql/_model.sql``, which defines the dimensions, the fact and the
fact lines with their attributes as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The reference query of job ``name``; model-based queries get the model prelude."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return (SQL_DIR / "_model.sql").read_text() + "\n" + body
