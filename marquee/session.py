"""Spark session settings and the shared work folder.

Jobs that write (bronze loads, silver snapshots, exports, streams) put their
tables under the folder the cluster names in ``spark.checkpoint.dir``; that is
the shared, fault-tolerant location every executor can reach.  Only when the
setting is missing and Spark runs in local mode do we create a private folder
and register it as the checkpoint folder, so tests and laptops work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC keeps epoch-to-date conversions stable;
# AQE coalesces small shuffles, splits skewed join partitions and turns joins
# into broadcasts at runtime when a side proves small.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the pipeline expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a private folder is created
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="marquee-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new path below the checkpoint root for one run of one job.  The folder
    appears when Spark first writes to it."""
    root = checkpoint_root(spark)
    return f"{root}/marquee/{purpose}-{uuid.uuid4().hex[:12]}"
