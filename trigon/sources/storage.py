"""Commit markers on shared storage.

Spark's file committer writes ``_SUCCESS`` into an output folder only after
every part file has been moved into place, so a folder holding that marker is
complete, and one without it is an interrupted write that must never be read.
Jobs that resume after a stop rely on this: each attempt writes into a new
folder, and only committed folders count.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) if it does not exist yet."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a complete Spark write."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` in name order; empty if absent.

    Names starting with ``_`` or ``.`` are Spark's own bookkeeping and are
    skipped, as Spark's readers do.
    """
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory()
    ]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the committed sub-folders of ``folder``, in name order."""
    base = folder.rstrip("/")
    return [
        f"{base}/{name}"
        for name in list_subfolders(spark, base)
        if is_committed(spark, f"{base}/{name}")
    ]
