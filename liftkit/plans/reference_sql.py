"""Access to the reference SQL that states what a job returns.

Each ``sql/<job>.sql`` file computes the result of the job of the same name
over views named after the input tables.  The tests run them with DuckDB and
compare the results with the Spark jobs.  ``{other_job}`` in a file stands for
the SQL of that job.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    sql = (SQL_DIR / f"{name}.sql").read_text().rstrip().rstrip(";")
    return re.sub(r"\{(\w+)\}", lambda other: reference_sql(other[1]), sql)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
