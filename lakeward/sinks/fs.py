"""Small file-system operations through Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, which Python's
``os`` module would not.  Only metadata and tiny marker or schema files pass
through here; row data is always read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system it lies in, the default one where it names none."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename where the store offers it; False when ``dst`` exists."""
    fs, src_path = _fs_and_path(spark, src)
    _, dst_path = _fs_and_path(spark, dst)
    if fs.exists(dst_path):
        return False
    parent = dst_path.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(src_path, dst_path))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself in the current run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically: to a side name, then renamed over."""
    fs, hpath = _fs_and_path(spark, path)
    _, tmp = _fs_and_path(spark, path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    fs.rename(tmp, hpath)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        # write_text stopped between removing the old text and renaming the new one.
        hpath = _fs_and_path(spark, path + ".tmp")[1]
        if not fs.exists(hpath):
            return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
