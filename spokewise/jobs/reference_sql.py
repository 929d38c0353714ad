"""Reference SQL that states what some jobs return.

Each ``sql/{job}.sql`` file is a DuckDB query over the landed tables
registered as views under their table names (``rides``, ``station_feed``,
``zones``, ...). The tests run it beside the Spark job and compare results.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


_INCLUDE = re.compile(r"\{cte:(\w+)\}")
_SAME_AS = re.compile(r"^-- same rows as (\w+)(?:, columns (.+?))?\s*$", re.MULTILINE)


def reference_sql(job: str) -> str | None:
    """The SQL of ``job``, with shared CTE fragments (``{cte:NAME}``) filled in."""
    path = _SQL_DIR / f"{job}.sql"
    if not path.exists():
        return None
    same = _SAME_AS.search(path.read_text())
    if same:
        inner = reference_sql(same.group(1))
        if same.group(2):
            return f"SELECT {same.group(2)} FROM ({inner}) AS same_rows"
        return inner
    return _INCLUDE.sub(lambda m: (_SQL_DIR / f"{m.group(1)}.sql").read_text().strip(),
                        path.read_text())


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
