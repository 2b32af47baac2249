"""Where jobs write their outputs and lineage cuts.

Outputs and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system or object store), never under a
machine-local temporary folder.  Only a session without that setting, such as a
local test session, gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only when unset.

    ``spark.checkpoint.dir`` is fixed when the application starts; a session
    without it gets a fresh temporary folder registered with ``setCheckpointDir``
    (that covers local test sessions only: on a cluster the setting names a shared
    file system).
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. for a job's written tables."""
    return "/".join([checkpoint_root(spark), "quayside", *parts])
