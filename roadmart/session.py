"""Session settings and the shared scratch folder used to cut lineage."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC clock, adaptive execution with skew-join
#: splitting and runtime broadcast decisions, dynamic partition overwrite so
#: a control write replaces only its own partitions, and removal of checkpoints
#: that no table refers to any longer.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "roadmart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; jobs
    write their checkpoints and working tables below it.  When it is unset and
    Spark runs in local mode (tests, a laptop), a fresh folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder would be invisible to other executors.
    """
    sc = spark.sparkContext
    current = None
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="roadmart-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    root = shared_dir(spark)
    path = f"{root.rstrip('/')}/roadmart/{purpose}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are no longer in use.

    Spark does so once the driver has collected them as garbage, which a small heap of
    plans may not bring about for half an hour.  Jobs of many rounds call this between
    rounds, so that their disk use doesn't grow with their number.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
