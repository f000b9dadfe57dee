"""Session helpers: a tuned local session for development and the shared work folder."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app_name: str = "eddy", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume.

    UTC session time zone (all tables carry instants), AQE on, the UI off.  On a cluster,
    build the session with the cluster's own settings instead; the jobs only rely on the
    time zone and on ``spark.checkpoint.dir`` naming a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("EDDY_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When the setting is
    missing and the session runs in local mode, a fresh temporary folder is created and set;
    on a cluster a missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eddy-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one run of a job's outputs."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an operator on a table that writes or checkpoints its steps: the shuffle files of a step go when it ends.

    Otherwise they stay until the driver happens to collect its garbage, so the steps add up on the executors' disks.
    The session's setting is put back before the result is returned, which can be computed repeatedly as usual.
    """
    @functools.wraps(operator)
    def run(table: DataFrame, *args, **kwargs) -> DataFrame:
        conf = table.sparkSession.conf
        before = conf.get(CLEANUP_CONF, "false")
        conf.set(CLEANUP_CONF, "true")
        try:
            result = operator(table, *args, **kwargs)
        finally:
            conf.set(CLEANUP_CONF, before)
        # A table keeps the setting that it was made under.
        return result.select("*")
    return run
