"""Where jobs write: a folder under the cluster's shared checkpoint location.

Jobs never pick a machine-local folder on a cluster. They read
``spark.checkpoint.dir`` from the session; only a local-mode session without
that setting (a laptop, a test) gets a fresh temporary folder, which is then
recorded as the session's checkpoint directory. Each run writes under its own
new sub-folder, so a run never overwrites what another run, or a reader, is
using.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set locally only when unset)."""
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context_dir
    if root:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder; jobs write their state there")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    # Spark adds a per-context sub-folder; later calls read it back, so return that.
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's published outputs (snapshots, manifests, state tables)."""
    return f"{shared_root(spark)}/tidemark/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{job_root(spark, job)}/run-{uuid.uuid4().hex}"
