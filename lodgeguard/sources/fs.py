"""File-system steps for publishing job output atomically.

Paths are handled through Hadoop's FileSystem API, so the same code works on
HDFS, object stores with a Hadoop connector and the local file system.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def make_parent(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    parent = hpath.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target``; False, with both unchanged, if ``target`` exists.

    Atomic for a directory on HDFS and local disks.  Object stores copy file by file.
    """
    _, src = _fs_and_path(spark, source)
    fs, dst = _fs_and_path(spark, target)
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(src, dst, no_overwrite)
    except Py4JJavaError as error:
        if fs.exists(dst):
            return False
        raise error
    return True


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
