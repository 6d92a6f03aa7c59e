"""Reference SQL for DuckDB, one .sql file per query in the sql folder beside this module.

Each file states what its query returns over the same tables (registered as views named
after the tables). Shared building blocks live in files starting with an underscore and are
put in front of a query's SQL as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Query name to its DuckDB SQL, with shared CTEs expanded."""
    found = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        text = path.read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith("-- uses: "):
                parts = [_read(p.strip()) for p in line.removeprefix("-- uses: ").split(",")]
                text = "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n" + text
        found[path.stem] = text
    return found
