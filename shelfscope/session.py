"""Session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shelfscope", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The jobs compare timestamps by UTC date and overwrite only the partitions they
    write, so the time zone and the overwrite mode are pinned here.
    """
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


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only a local session
    without the setting gets a fresh temporary folder, which then also becomes the
    checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="shelfscope-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package's executor-side Python reach the workers.

    Functions and classes of the package are pickled by value with the tasks, so
    workers need no installed copy and nothing is written to disk.  When the package
    is installed on the workers this changes nothing but the pickle size.
    """
    from pyspark import cloudpickle

    import shelfscope

    cloudpickle.register_pickle_by_value(shelfscope)
