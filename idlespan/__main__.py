"""Run one ready-made job and write its result.

    python -m idlespan JOB --tables DIR --output PATH [--format parquet|csv]

``DIR`` holds the input tables as ``<name>.parquet``; the result replaces ``PATH``. The
session is built from the environment's Spark configuration (``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``); on a cluster, submit a script that calls ``main`` with
``spark-submit --py-files`` carrying this package. Jobs that keep state or intermediate
tables put them under ``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from idlespan.plans import calendars, closures, entities, feed, maintenance, shop_daily, shops, transactions
from idlespan.sinks.files import write_csv, write_table

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every ready-made job by name."""
    found: dict[str, Job] = {}
    for module in (shop_daily, feed, transactions, entities, shops, closures, calendars, maintenance):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="idlespan", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--output", required=True, help="where to write the result (replaced)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"idlespan-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.tables)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        write_table(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
