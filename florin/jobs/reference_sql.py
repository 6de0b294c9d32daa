"""Plain-SQL statements of what some jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file states a job's result in portable SQL over views
named like the stored tables. They serve as independent checks of the
Spark plans. A line ``-- include <file>`` stands for the common table
expressions of that file, which several statements share.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda found: (SQL_DIR / found[1]).read_text(), text)


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
