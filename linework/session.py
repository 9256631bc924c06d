"""Spark session defaults and shared-storage helpers.

Jobs never write to a machine-local temporary folder on their own: scratch and side outputs go
under the shared folder named by ``spark.checkpoint.dir``. Only when that setting is absent and
the master is local does :func:`scratch_root` make a local folder and register it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_recorders: list[list[str]] = []


def build_session(app_name: str = "linework", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are written for.

    AQE stays on so shuffle partitions are coalesced and skewed join partitions are split at
    run time; the session time zone is UTC because every timestamp rule here is in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, scratch tables and side outputs.

    This is ``spark.checkpoint.dir``, or else the folder set on the context. A local master gets
    a temporary folder when neither is set; on a cluster that would scatter files over machines,
    so an error is raised there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="linework-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing location under the scratch root."""
    path = f"{scratch_root(spark)}/linework/{name}-{uuid.uuid4().hex[:12]}"
    for paths in _recorders:
        paths.append(path)
    return path


@contextmanager
def recorded_paths() -> Iterator[list[str]]:
    """A list of the scratch locations given out inside the block, to delete them when they are no longer read."""
    paths: list[str] = []
    _recorders.append(paths)
    try:
        yield paths
    finally:
        _recorders[:] = [other for other in _recorders if other is not paths]


def delete_recorded(spark: SparkSession, paths: list[str]) -> None:
    """Delete locations recorded by :func:`recorded_paths` and empty the list."""
    while paths:
        files, name = file_system(spark, paths[-1])
        files.delete(name(paths.pop()), True)


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, Callable[[str], JavaObject]]:
    """The Hadoop file system that ``path`` is on, and a function that makes its path objects."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return name(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    files, name = file_system(spark, path)
    return bool(files.exists(name(path)))
