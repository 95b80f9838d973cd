"""Helpers for working directories and marker files on any Hadoop-compatible file system."""

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return posixpath.join(str(base_path), *parts)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a single-machine session may leave the setting out and get a temporary folder instead.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="spendloom-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _list_statuses(spark: SparkSession, directory: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    return [entry.getPath().getName() for entry in _list_statuses(spark, directory)]


def count_entries(spark: SparkSession, directory: str) -> int:
    """Count the entries in a directory. This is much faster than listing their names."""
    return len(_list_statuses(spark, directory))


def commit_staged_folder(
    spark: SparkSession, staging_path: str, target_path: str
) -> None:
    """Rename a staging directory to its target path, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target_path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"cannot move {staging_path} to {target_path}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file that records progress, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
