"""Session settings and shared storage locations.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming state need a
folder that every executor can reach. That folder comes from the session setting
``spark.checkpoint.dir``; on a cluster it must name shared storage. Only a
``local`` master may fall back to a fresh temporary folder when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job of this library relies on: UTC time, adaptive execution
# (partition coalescing and skew-join splitting at run time), Arrow transfer
# for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "linkpulse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local session gets a new temporary folder (and the
    setting is filled in); a cluster session raises, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job")
        root = tempfile.mkdtemp(prefix="linkpulse-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/linkpulse/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path,
                    exist_ok=True)
    return path


_scope = threading.local()


def materialize(df, name: str, keep: bool = False):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (a reliable RDD checkpoint recomputes an unpersisted plan), stores it
    columnar, and keeps it on shared storage so a lost executor costs nothing.
    Inside ``temporary_scratch`` the folder is removed when the scope ends,
    unless ``keep`` is set (for a result that outlives the scope).
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    tracked = getattr(_scope, "paths", None)
    if tracked is not None and not keep:
        tracked.append(path)
    return spark.read.parquet(path)


def remove_paths(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this job wrote (through the Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        hp.getFileSystem(conf).delete(hp, True)


@contextmanager
def temporary_scratch(spark: SparkSession):
    """Scope in which ``materialize`` records its folders; they are deleted on exit.

    Use it around work whose results are fully written before the scope ends,
    such as one micro-batch of a streaming job, so that a long-running stream
    does not leave a folder behind per batch.
    """
    previous = getattr(_scope, "paths", None)
    paths: list[str] = []
    _scope.paths = paths
    try:
        yield paths
    finally:
        _scope.paths = previous
        remove_paths(spark, paths)
