"""Where jobs keep their outputs and state.

Jobs that write tables, cut lineage or keep streaming state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``: every executor and a restarted
driver can reach it, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, from the running session.

    The configured folder comes first: Spark's own folder for a session lies in a random
    subfolder of it, which a restarted driver would not find again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/idlespan/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of job ``name`` over the tables in ``tables_dir``, the same on every run, so that a
    run replaces what the one before it wrote."""
    return f"{shared_dir(spark)}/idlespan/{name}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"
