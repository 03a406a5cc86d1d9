"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or stage intermediate tables write below the
folder that the cluster names in ``spark.checkpoint.dir``. That folder must be on storage every
executor can reach; a machine-local temporary folder is only acceptable on a local master.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tidemark", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC time, AQE, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither
    is set and the master is local, a fresh folder under the system temporary directory is set;
    on a cluster an unset folder is an error, because executors could not share it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that all executors share"
        )
    root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder, for one run of a job."""
    root = checkpoint_root(spark)
    name = f"tidemark-{purpose}-{uuid.uuid4().hex[:12]}"
    return f"{root}/{name}" if "://" in root else os.path.join(root, name)


def finished_write(spark: SparkSession, pattern: str) -> str | None:
    """A folder that fits ``pattern`` (with ``*``) and holds a completed write, in any store Spark reaches."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern, "_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return found[0].getPath().getParent().toString() if found else None
