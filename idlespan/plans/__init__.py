"""Ready-made jobs over the shop, supplier, customer and event tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. Many have a DuckDB SQL file
of the same name beside them that states the same result independently; the tests run
both over the same Parquet files and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_statement(name: str) -> str:
    """The SQL file ``<name>.sql`` kept beside the jobs, for DuckDB over views named like the tables."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_statement_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
