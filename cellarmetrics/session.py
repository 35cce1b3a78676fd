"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, ANSI arithmetic (overflow is an
# error, not a wrap), and adaptive execution so joins switch to broadcast
# only after the runtime size of a side is measured, and skewed partitions
# (one vendor can hold a large share of all lines) are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WORK_DIR_CONF = "spark.cellarmetrics.workDir"


def build_session(app_name: str = "cellarmetrics", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the SQL settings above on an existing session (runtime-settable ones only)."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir``).  Only a local
    session without one gets a fresh private folder; on a cluster an unset
    folder is an error, since executors must share the location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="cellarmetrics-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession) -> str:
    """Root folder for stored tables and streaming progress of this session.

    ``spark.cellarmetrics.workDir`` wins when set; otherwise a folder next to
    the checkpoint data is used, so it is shared whenever checkpoints are.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit
    root = checkpoint_dir(spark).rstrip("/")
    path = f"{root}/cellarmetrics-work"
    spark.conf.set(WORK_DIR_CONF, path)
    return path


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"

