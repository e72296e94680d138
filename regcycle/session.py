"""Spark session settings and the shared folder jobs write to.

Jobs that write tables, cut lineage or store models use the folder the
cluster names in ``spark.checkpoint.dir``.  A session without that setting
(a local test run) gets a fresh folder of its own, set once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "regcycle", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed join partitions; the session time zone is UTC so that
    dates of instants do not depend on the machine.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only when neither is set, as in a local test
    session, a fresh temporary folder is created and set for the session; on a
    cluster, whose machines would not share it, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_checkpoint(current, spark)
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="regcycle-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def _parent_of_checkpoint(current: str, spark: SparkSession) -> str:
    # setCheckpointDir adds a random subfolder; jobs write beside it.
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return current.rstrip("/").rsplit("/", 1)[0]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
