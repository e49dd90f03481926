"""Session setup and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution with
# skew handling, and Arrow for the few vectorised Python steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the library's defaults; extra settings override them."""
    builder = SparkSession.builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Sets the SQL settings that can change on a running session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh private folder is
    created and set, so tests and single-machine runs work; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkpulse-"))
    return sc.getCheckpointDir()


def state_root(spark: SparkSession) -> str:
    """The folder for tables, outboxes and stream state that outlive a session.

    ``spark.sparkpulse.state.dir`` names it; without that setting it is the
    configured ``spark.checkpoint.dir`` itself. Spark gives each session a
    subfolder of its own there for checkpoints, which later sessions never see.
    """
    conf = spark.sparkContext.getConf()
    return conf.get("spark.sparkpulse.state.dir", None) or conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the state root for the job ``name``.

    ``fresh`` gives a new folder for each call (for staged inputs); otherwise
    the folder is stable so that reruns find the state of earlier runs.
    """
    root = state_root(spark).rstrip("/")
    path = f"{root}/sparkpulse/{name}"
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
