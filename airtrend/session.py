"""Session helpers and the shared work folder.

Jobs that write tables (replace, append, checkpoints of streams) need a folder
that every executor can reach. It is taken from the session's
``spark.checkpoint.dir`` setting, which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package on any cluster size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keep ragged CSV rows visible even when a query reads few columns.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "256k",
}


def build_session(master: str | None = None, app_name: str = "airtrend",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the session-level settings the jobs rely on (UTC, dynamic overwrite, joins)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    limit_broadcasts(spark)


def limit_broadcasts(spark: SparkSession) -> None:
    """Let joins send only really small tables to every executor.

    Spark judges a table by its compressed files. Readings repeat so much that a
    file of a few megabytes holds millions of rows, and all of them would have to
    fit into the driver's memory at once.
    """
    key = "spark.sql.autoBroadcastJoinThreshold"
    if spark.conf.get(key) != "-1":
        spark.conf.set(key, RECOMMENDED_CONF[key])


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must never fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the configured shared folder."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared work root for one job run."""
    return f"{work_root(spark)}/airtrend/{label}-{uuid.uuid4().hex[:12]}"
