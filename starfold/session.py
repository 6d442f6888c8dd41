"""Session helpers: building a session and finding a shared work folder.

Jobs that write tables, checkpoints or streaming state need a folder every
executor can reach. The folder comes from the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only a
local-mode session without one gets a fresh folder on the local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "starfold",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the warehouse jobs.

    AQE stays on so Spark can coalesce small shuffle partitions, split skewed
    join partitions and turn a sort-merge join into a broadcast join once the
    real size of a side is known. Times carry no zone, so the session zone is
    pinned to UTC to keep text formatting stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    A cluster must name it with ``spark.checkpoint.dir``. A local-mode session
    without one gets a new folder under the system temp directory, since all
    its tasks run on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="starfold-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder name under the shared root for one job run.

    Each run gets its own folder, so a run never has to clear old output.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, "starfold-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")

