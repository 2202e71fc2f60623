"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "adweave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution stays on so joins switch to broadcast only when the
    measured size of a side allows it, skewed join partitions are split, and
    small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one only when unset.

    The folder is the one named by ``spark.checkpoint.dir``, else one under the
    session's warehouse, which every executor sees as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(_shared_folder(spark))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes when the caller names none.

    It lies under the checkpoint folder, so it is on storage that every executor sees.
    """
    return _shared_folder(spark) + "/adweave-work"


def _shared_folder(spark: SparkSession) -> str:
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints").rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job, under ``work_root``."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
