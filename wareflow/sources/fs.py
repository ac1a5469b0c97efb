"""Small file-system helpers on Hadoop's FileSystem API, so paths may be local, HDFS
or an object store alike.  Only markers and listings go through here; data is always
read and written by Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty if it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file holding ``text``."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small marker file."""
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    p, fs = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def delete(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively.  Callers pass only paths they created themselves."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def write_once(spark: SparkSession, marker: str, base: str, write) -> str:
    """Run ``write(path)`` into a fresh folder under ``base`` and record that path in
    ``marker``, unless an earlier attempt already did; return the recorded path.
    Attempts never overwrite one another, so a retried step never removes data."""
    import uuid
    if exists(spark, marker):
        return read_text(spark, marker).strip()
    path = f"{base}-{uuid.uuid4().hex[:12]}"
    write(path)
    touch(spark, marker, path)
    return path
