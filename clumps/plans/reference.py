"""Reference SQL for queries whose result SQL can state exactly.

Each file in ``sql/`` is a DuckDB query over the tables registered as views
under their own names. The test suite runs both the Spark query and its
reference SQL on the same data and compares the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str | None:
    """The reference SQL of a query, or None when there is none."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.isfile(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL, keyed by query name."""
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            out[fname[:-4]] = reference_sql(fname[:-4])
    return out
