"""Reference SQL of named plans, for DuckDB over the same tables.

Each file ``sql/<name>.sql`` states what plan ``<name>`` returns as one DuckDB
query over views named after the stored tables. The SQL is written from the
plan's definition, independently of the Spark code, and serves as its test.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()
