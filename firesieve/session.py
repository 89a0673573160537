"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Every timestamp in the log tables is UTC; dates, hours and rendered times are
# computed in the session time zone, so the library pins it.
UTC = "UTC"


def build_session(master: str = "local[*]", app: str = "firesieve",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI).

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` for local runs; on a
    cluster it comes from the cluster's configuration.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Read from the session's configuration.  Only a local session (master
    ``local...``) without the setting takes a folder below the system
    temporary directory; a cluster session without it is an error, since a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    base = os.environ.get("TMPDIR", "/tmp")
    root = os.path.join(base, f"firesieve-ckpt-{uuid.uuid4().hex[:12]}")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
