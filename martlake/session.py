"""Session helpers: the shared work folder and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or result tables put them below this
    folder, so every executor (and a restarted driver) can read them.  When the
    setting is absent and the session runs in local mode, a fresh folder is
    created and registered as the checkpoint directory; on a cluster an absent
    setting is an error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="martlake-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/martlake/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique name (databases of one run must not collide)."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def local_session(cores: int | None = None, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (tools and tests)."""
    cores = cores or int(os.environ.get("MARTLAKE_CORES", "8"))
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("martlake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("MARTLAKE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
