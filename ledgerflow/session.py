"""Session helpers: a sensible local session and the shared work folder.

Jobs that write intermediate tables, archives, stream checkpoints or fitted models put them under
the folder that the cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
The setting is read from the running session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "ledgerflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"
