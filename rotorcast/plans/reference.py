"""Reference SQL of the batch jobs, for checking them against another engine.

Each file in ``sql/`` states in plain SQL what one job returns, over views
named after the stored tables. The jobs themselves never run this SQL.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        return fh.read()
