"""Session helpers: building a session, and locating the shared folders jobs write to.

Jobs that cut lineage or publish snapshots need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the library reads
it from the session and only invents one for a local-mode session.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.chemledger.warehouse.dir"


def build_session(app_name: str = "chemledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context). Only a
    local-mode session without one gets a fresh folder of its own; on a cluster a
    missing setting is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="chemledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published snapshots: ``spark.chemledger.warehouse.dir`` or a folder
    beside the checkpoints."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark)
    return os.path.join(root, "warehouse") if "://" not in root else root.rstrip("/") + "/warehouse"


def materialise(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder.

    Used for id mappings that several later steps read: they are computed once, and a
    lost executor re-reads the checkpoint instead of recomputing (and renumbering) them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
