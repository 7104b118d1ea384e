"""Spark session defaults and the shared working folder used for checkpoints and outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the library is written for: UTC timestamps, adaptive execution
# (runtime join re-planning, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The master and the number of shuffle partitions stay as the cluster has them unless they
    are given here; so does any recommended setting that `extra_conf` names. `checkpoint_dir`
    is applied only when the cluster configuration names none.
    """
    wanted = {**RECOMMENDED_CONF, **(extra_conf or {})}
    if shuffle_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=wanted).getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs, from `spark.checkpoint.dir`.

    Where it is unset and everything runs in one process, a new temporary folder serves.
    """
    base = configured_checkpoint_dir(spark)
    if not base and re.fullmatch(r"local(\[[^,]*\])?", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared working folder."""
    return f"{work_dir(spark)}/shoplens-runs/{job}-{uuid.uuid4().hex[:12]}"
