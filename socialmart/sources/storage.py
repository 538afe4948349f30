"""Small file operations on the cluster's file system (HDFS, object stores or local).

Table data is always written by Spark; these helpers only list snapshot folders and read
or write the tiny marker files that record finished stages of a run.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of every file and folder directly under ``path`` (empty when missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, replacing an earlier file of that name.

    The text goes to a file of another name first, which then takes the place of ``path``,
    so a reader finds the earlier text or the new one, never a part of it.
    """
    head, _, name = path.rpartition("/")
    fs, part = _fs(spark, f"{head}/_{name}.{uuid4().hex}")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jvm.org.apache.hadoop.fs
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(part.toUri() if part.toUri().getScheme() else fs.getUri(),
                                              spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(part), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), how)
