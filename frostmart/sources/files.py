"""Small files and folder listings on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below a folder, sorted; none if it is absent."""
    _, files, where = _open(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(where)) if files.exists(where) else []


def read_small(spark: SparkSession, path: str) -> str:
    """A small text file."""
    jvm, files, where = _open(spark, path)
    stream = files.open(where)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_small(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; readers see it whole or not at all. Fails if it exists."""
    jvm, files, where = _open(spark, path)
    draft = where.getParent().suffix(f"/_draft-{jvm.java.util.UUID.randomUUID()}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if files.exists(where) or not files.rename(draft, where):
        files.delete(draft, False)
        raise FileExistsError(f"{path} was written by another application")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made itself."""
    _, files, where = _open(spark, path)
    files.delete(where, True)
