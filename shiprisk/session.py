"""Session construction and the shared work area used for written tables.

Jobs that persist intermediate tables, models or checkpoints write below the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage; only a local-mode session may fall back to a fresh
temporary folder when the setting is absent.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shiprisk", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Dates, hours and zone-less times in the jobs are defined in UTC; pin the
    session zone so that they do not follow the machine's zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which also holds written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it
    is unset and the session is local, a fresh temporary folder is created and
    registered; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and written tables survive the loss of an executor")
    root = tempfile.mkdtemp(prefix="shiprisk-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared root."""
    return f"{shared_root(spark)}/shiprisk/runs/{job}/{uuid.uuid4().hex}"


def dataset_dir(spark: SparkSession, base: str, name: str) -> str:
    """A stable folder for artefacts derived from the tables under ``base``.

    Models and lookups trained from a given set of tables are kept here, so a
    serving job finds the model its training job saved.
    """
    where = base if "://" in base or base.startswith("file:") else os.path.abspath(base)
    tag = hashlib.md5(where.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/shiprisk/datasets/{tag}/{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can test a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave an empty marker in a folder whose contents are all written."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_COMPLETE")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_COMPLETE")


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (not a folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
