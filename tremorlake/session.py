"""Session settings and the shared workspace for snapshots and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days and adaptive execution with
# skew splitting. Malformed text is typed with try_cast, so ANSI mode may stay on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tremorlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make calendar functions work on UTC days regardless of the host clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder, set as its checkpoint folder.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the jobs need a shared folder "
            "for snapshots and checkpoints")
    root = tempfile.mkdtemp(prefix="tremorlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path under the workspace root."""
    return "/".join([workspace_root(spark), "tremorlake", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return workspace_path(spark, job, uuid.uuid4().hex)
