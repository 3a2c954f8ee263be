"""Shared folders for tables that jobs write.

Jobs that persist results (imports, quarantines, exports, stream sinks and
checkpoints) write below the cluster's shared checkpoint folder, named by the
session setting ``spark.checkpoint.dir``, unless the caller passes an explicit
location.  A machine-local folder is used only for a local-mode session that
names no checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local runs if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="studytally-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/studytally/{job}-{uuid.uuid4().hex[:12]}"
