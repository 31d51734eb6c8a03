"""File-system helpers over the Hadoop FileSystem of the session.

They work for any scheme the cluster supports (local, HDFS, object stores), so a job that runs
in a unit test runs unchanged on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder tree; callers pass only folders the library wrote itself."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests) in one create call."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def file_size_total(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under a path."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file or folder tree: changes whenever its contents are rewritten."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    summary = fs.getContentSummary(p)
    return f"{summary.getLength()}-{summary.getFileCount()}-{status.getModificationTime()}"
