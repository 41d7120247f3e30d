"""Reference SQL statements of queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside the job modules is written for DuckDB over the
same tables registered as views under their names; the tests compare each job
with its statement.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    path = os.path.join(_HERE, "sql", f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()
