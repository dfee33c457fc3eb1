"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every meteoflow job relies on: times are UTC instants, adaptive
# execution re-plans joins from runtime sizes and splits skewed partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "meteoflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the meteoflow defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder.  Only a
    local-mode session without one gets a fresh private folder, so that unit
    runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    current = tempfile.mkdtemp(prefix="meteoflow-ckpt-")
    sc.setCheckpointDir(current)
    return current


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "meteoflow-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
