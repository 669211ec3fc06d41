"""Session helpers: a configured SparkSession and run folders in the shared checkpoint location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for report jobs: adaptive execution re-plans joins from runtime sizes, splits skewed
# partitions (one location may hold a large share of all flux rows) and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carbonbook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (and ``conf`` on top)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    return current or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only on a local master."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="carbonbook-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint location, for one run's written tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/carbonbook/{name}/{uuid.uuid4().hex}"
