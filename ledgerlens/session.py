"""Session defaults and the shared work folder.

``build_session`` is a convenience for command-line runs and tests; jobs take
whatever session the caller hands them. ``work_dir`` gives a job a fresh
folder for its outputs, stream checkpoints and lineage cuts, under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution coalesce partitions of persisted plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stateful streams keep one state store per shuffle partition; RocksDB keeps
    # large churn and de-duplication state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "ledgerlens", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach. In local mode, when unset, a fresh folder is made on
    this machine and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for outputs, "
            "stream checkpoints and lineage cuts"
        )
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder. Unlike a cached
    frame, it never stands in for a later read of the same files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
