"""Shared storage helpers: the session's checkpoint folder, lineage cuts and
small file-system operations through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or an object store."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder in ``spark.checkpoint.dir``."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the context's checkpoint folder, or the ``spark.checkpoint.dir`` setting
    when the context has none yet. Never invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage of a step that later steps read several times: the plan runs
    once, a lost executor re-reads files instead of recomputing the chain, and
    readers still get column pruning and predicate pushdown on the files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/banklens-{label}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and not fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker) in one call; overwrites."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict | None:
    """The JSON object in a small file, or None when its writer stopped halfway."""
    try:
        found = json.loads(read_text(spark, path) or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None
