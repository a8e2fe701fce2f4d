"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "supplyscope") -> SparkSession:
    """A local session for development and tests.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns
    joins against small measured inputs into broadcasts and splits skewed join
    partitions. The web UI is off.
    """
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, so every executor
    reads them from shared storage. Only a local-mode session without the
    setting gets a fresh folder of its own; a cluster must configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="supplyscope-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A name for a fresh folder for one run of ``job`` below the checkpoint root.

    Spark creates it with the first table written there.
    """
    return f"{checkpoint_root(spark)}/supplyscope/{job}/{uuid.uuid4().hex}"
