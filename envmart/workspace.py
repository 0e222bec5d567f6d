"""Where jobs keep the tables they write.

Jobs that land files or maintain tables need a folder every executor can
reach. The cluster names one in ``spark.checkpoint.dir`` (or through
``SparkContext.setCheckpointDir``); every run takes a fresh sub-folder of it,
so runs never overwrite or delete each other's output. A session with a ``local``
master may leave the setting out: it gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path all executors can reach."
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/envmart/{job}-{uuid.uuid4().hex[:12]}"


def table_path(workspace: str, name: str) -> str:
    """Path of table ``name`` inside a workspace."""
    return f"{workspace.rstrip('/')}/{name}"
