"""Utilities for Hadoop-compatible file systems and the shared scratch folder."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Scratch folders created within the current `scratch_scope`, for example by `materialize`.
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location outside Spark."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    # The s3a:// scheme is specific to Hadoop.
    return re.sub(r"\As3a://", "s3://", uri)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create one small UTF-8 file without running a Spark job; fails if it exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the folder that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    shared_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not shared_folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_folder = _get_local_folder()
    return f"{shared_folder.rstrip('/')}/reportdock-{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = new_shared_path(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder as Parquet and read it back.

    The result survives executor loss, gives the planner accurate size statistics and allows column
    pruning in downstream reads. The scratch folder is deleted when the application exits.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block when it exits, for long-running applications."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reportdock-")
    logging.getLogger(__name__).warning(
        "spark.checkpoint.dir is not set; using %s", folder
    )
    return folder


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
