"""Spark session settings and the shared working folder.

The settings are the ones the jobs are designed around: adaptive query
execution (runtime re-planning, skew-join splitting, partition coalescing),
UTC session time so that ``TIMESTAMP_NTZ`` arithmetic is never shifted, ANSI
mode left on, and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Skew handling: a customer key may hold a
# third of all purchase rows (a walk-in account); AQE splits such partitions
# in sort-merge joins, and the aggregations combine map-side before shuffling.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillsight",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect.

    On a cluster leave ``master`` as None and size ``shuffle_partitions`` to
    the data: about one partition per 128 MB of shuffled input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    folder is made under the system temporary folder and registered as the
    checkpoint folder; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tillsight-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def kept_folder(spark: SparkSession, name: str) -> str:
    """The folder of this name that all sessions share, for tables that later runs continue.

    Spark gives every session a folder of its own below ``spark.checkpoint.dir``; this one
    lies beside them.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(shared, "tillsight-kept", name)


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tillsight", f"{name}-{uuid.uuid4().hex[:12]}")
