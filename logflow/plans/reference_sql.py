"""Reference SQL for the batch jobs, written for DuckDB over the same Parquet tables.

Each ``sql/<job>.sql`` states what the job of that name returns, in plain SQL
that shares no code with the Spark implementation; tests run both and compare
the results. Shared steps live in ``sql/*.fragment.sql`` as common table
expressions and are prefixed to a query that refers to them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_CTE_NAME = re.compile(r"^(\w+) AS \(", re.MULTILINE)


def _fragments() -> list[tuple[list[str], str]]:
    out = []
    for path in sorted(SQL_DIR.glob("*.fragment.sql")):
        text = path.read_text().strip()
        # Both access-log tables are taken apart alike.
        for log in ("weblog", "visitor") if path.name.startswith("weblog") else ("weblog",):
            named = text.replace("weblog", log)
            out.append((_CTE_NAME.findall(named), named))
    return out


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in SQL_DIR.glob("*.sql") if not p.name.endswith(".fragment.sql"))


def reference_sql(name: str) -> str | None:
    """Self-contained DuckDB SQL for job ``name``, or None when it has none."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    body = path.read_text().strip()
    needed: list[str] = []
    for names, text in reversed(_fragments()):  # a fragment may refer to those before it
        if any(re.search(rf"\b{n}\b", part) for n in names for part in (body, *needed)):
            needed.insert(0, text)
    if not needed:
        return body
    prefix = "WITH " + ",\n".join(needed)
    if body.upper().startswith("WITH "):
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body
