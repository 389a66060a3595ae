"""Session helpers: where jobs keep their state and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.starwash.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        configured = tempfile.mkdtemp(prefix="starwash-")  # one machine: any folder is shared
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Base folder for published tables, cursors and snapshots.

    ``spark.starwash.work.dir`` wins; otherwise a ``starwash`` folder under the
    shared checkpoint folder is used, so state always lives on shared storage.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/starwash"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
