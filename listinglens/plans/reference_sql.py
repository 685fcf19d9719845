"""DuckDB SQL stating what each query returns, used to test the Spark plans.

Each query's SQL is a file ``sql/<query>.sql`` beside this module, written
against views named after the tables (``flats``, ``advertisement``, ``city``,
``settlement_type``).  Shared common table expressions live in files whose
names start with an underscore; a line ``-- include: _name`` stands for the
content of ``sql/_name.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
INCLUDE = "-- include: "


def reference_sql(name: str) -> str:
    """The SQL of query ``name`` with its shared fragments, and theirs, spliced in."""
    lines = []
    for line in (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").splitlines():
        lines.append(reference_sql(line.removeprefix(INCLUDE).strip()).rstrip() if line.startswith(INCLUDE) else line)
    return "\n".join(lines) + "\n"


def reference_queries() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
