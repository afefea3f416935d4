"""Spark session settings and shared scratch locations.

The models are plain DataFrame functions and run in any session.  ``build_session`` is a
convenience for the command line and tests; on a cluster the same settings normally come
from ``spark-submit --conf``.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: wall-clock times, adaptive execution with runtime
# skew splitting of sort-merge joins, and partition coalescing for small stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "clicktrail",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs: ``spark.checkpoint.dir``.

    On a cluster this names shared storage.  Only when the session has none (a local run
    or a test) is a fresh local folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share: on a cluster "
                "each machine would write to a folder of its own"
            )
        configured = tempfile.mkdtemp(prefix="clicktrail-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
