"""Where jobs put the tables they write.

Jobs that write (loads, history, pipes) place their tables under the shared
folder the cluster names in ``spark.checkpoint.dir``, each run in a fresh
subfolder, so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/wharf-runs/{job}/{uuid.uuid4().hex}"
