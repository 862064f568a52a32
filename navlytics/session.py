"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning,
# skew-join splitting, UTC so dates never shift, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "navlytics",
                  driver_memory: str = "8g") -> SparkSession:
    """Build (or reuse) a session with the library's defaults.

    On a cluster the session normally comes from the platform and already
    names ``spark.checkpoint.dir``; this helper is for local runs and tests.
    In local mode every task runs inside the driver JVM, so its heap is
    sized here (Spark's default of 1 GB leaves eight task threads short of
    memory); it only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local") and driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write (landing, warehouse, stream state) put their
    output below it when the caller gives no explicit path.  Without that
    setting the session's warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is shared by every executor by definition.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/navlytics_work"
    return root.rstrip("/")


def job_dir(spark: SparkSession, source_root: str, job: str) -> str:
    """A stable output folder for ``job`` run over the tables in ``source_root``.

    Keyed by the input folder so that runs over different inputs never
    overwrite each other, and reruns over the same input replace their
    own previous output.
    """
    path = source_root.rstrip("/") if ":/" in source_root else os.path.abspath(source_root)
    key = hashlib.sha1(path.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/navlytics/{key}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints at the shared folder when not yet set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/navlytics/_rdd")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For an intermediate result that several branches of one job read: as a
    plan each branch would recompute it from the source tables (exchange
    reuse only catches identical subtrees).  A reliable checkpoint survives
    the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The checkpoint writes its input in a second pass after the first
    # computation; held meanwhile, the input is computed only once.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = held.checkpoint(eager=True)
    held.unpersist()
    return written
