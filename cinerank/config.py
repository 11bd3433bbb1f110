"""Session-level helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry.
# * AQE re-plans joins and partition counts from measured shuffle statistics, splits
#   skewed join partitions (a movie holding a tenth of all ratings) and coalesces the
#   small partitions a selective filter leaves behind.
# * Broadcasts are decided only at run time, from the measured size of a finished
#   shuffle stage (adaptive threshold), never from a planning-time estimate that an
#   explode or a filter can get wrong by orders of magnitude.
# * Partition sizes target ~256 MB so a task's share of a 100 TB input fits in memory.
# * Checkpoint files of DataFrames that are no longer referenced are removed by Spark.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "cinerank", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of jobs.

    It is ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context), so every executor, and a restarted one, sees the same files. Without
    either, a ``_cinerank`` folder below the SQL warehouse, the cluster's shared table
    storage, is used. The library never picks a machine-local temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cinerank"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint()`` write to the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared work folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/cinerank/{job}/{uuid.uuid4().hex}"


def export_target(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """The folder for one export of ``job``: the caller's, or a new one below the work folder.

    Exports never replace or remove anything: writing fails if the folder already exists.
    """
    return output_dir or fresh_folder(spark, job)
