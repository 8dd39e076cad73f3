"""Session helpers: shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    Uses the shared folder the cluster names in ``spark.checkpoint.dir``.  Only
    when that is unset (a local session, as in tests) is a fresh local folder
    made and registered as the checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="turnout-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/turnout/{name}-{uuid.uuid4().hex}"
