"""Reference SQL of the mart's queries, for checking the Spark jobs.

``mart_base.sql`` defines the mart in plain SQL as named subqueries; each
``<query>.sql`` holds one query's final SELECT over them. The text is written
for DuckDB, reading the source tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "mart_base")


def reference_sql(name: str) -> str:
    """The complete reference statement of one query."""
    base = "\n".join(line for line in (_HERE / "mart_base.sql").read_text().splitlines()
                     if not line.startswith("--"))
    body = (_HERE / f"{name}.sql").read_text().strip()
    upper = body.upper()
    if upper.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {base},\n{body[len('WITH RECURSIVE'):].lstrip()}"
    if upper.startswith("WITH"):
        return f"WITH {base},\n{body[len('WITH'):].lstrip()}"
    return f"WITH {base}\n{body}"
