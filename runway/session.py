"""Session helpers: a configured local session and the shared work folders.

On a cluster the session is created by the platform; the library only reads
``spark.checkpoint.dir`` from it. A folder is created here only for a local
session without that setting; on a cluster its executors could not share it.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "runway.warehouse"


def local_session(app: str = "runway", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings this library assumes (UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="runway-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for the layer tables a job writes (RAW, CLEAN, GOLD, ledgers).

    ``runway.warehouse`` wins when set; otherwise a ``warehouse`` folder beside
    the checkpoints in the cluster's shared checkpoint location.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/runway-warehouse"
