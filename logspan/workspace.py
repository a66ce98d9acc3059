"""Where jobs put the folders they write when the caller names none.

The cluster names a shared folder in ``spark.checkpoint.dir``; every job run gets
a fresh sub-folder there, so nothing is written to a machine-local temporary
folder and no earlier output is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """Raised when the session names no shared folder to write to."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceError("set spark.checkpoint.dir to a folder shared by the cluster, or pass an output folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/logspan/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store), without running a job."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def latest_version(spark: SparkSession, folder: str, complete: bool = True) -> int | None:
    """The highest N of the sub-folders ``version=N`` of ``folder``; by default only of those that were written to the end."""
    if not path_exists(spark, folder):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in found]
    versions = sorted((int(name[8:]) for name in names if name.startswith("version=") and name[8:].isdigit()), reverse=True)
    return next((v for v in versions if not complete or path_exists(spark, f"{folder}/version={v}/_SUCCESS")), None)
