"""Session settings and shared-storage locations.

The reports run on any session. ``build_session`` is a convenience for local
runs and tests; on a cluster the platform's session is used as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stockflow", driver_memory: str | None = None
) -> SparkSession:
    """A session configured for the reports: AQE on, UTC clock, UI off.

    ``driver_memory`` matters in local mode, where the driver JVM runs every task.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Fall back from whole-stage code generation for methods the JVM
        # would not JIT-compile (its limit is 8000 bytes of bytecode).
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``; when that is not set, the Spark
    context's checkpoint folder (``SparkContext.setCheckpointDir``) is used.
    It must be visible to every executor, so no machine-local default is
    invented here.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for job state")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/stockflow/{purpose}/{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
