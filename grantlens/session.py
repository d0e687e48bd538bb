"""Session settings and the shared folder for written tables.

Written tables (findings, curated tables, checkpoints, models) go under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; only a local session without it gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every grantlens job relies on: adaptive execution (runtime join
#: strategy, partition coalescing and skew splitting) and a fixed session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "grantlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with grantlens' recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.driver.memory"] = "8g"
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a new temporary folder is made and set as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so written tables and checkpoints survive executor loss")
    folder = tempfile.mkdtemp(prefix="grantlens-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one written table."""
    return f"{shared_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"


def dataset_path(spark: SparkSession, name: str, base: str) -> str:
    """The lasting path of what a job keeps about the tables in ``base``.

    It is the same in every run and session that share ``spark.checkpoint.dir``,
    so a job that was stopped goes on from there.
    """
    shared = shared_dir(spark)
    kept = spark.conf.get("spark.checkpoint.dir", None) or shared
    return f"{kept.rstrip('/')}/datasets/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local tools can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
