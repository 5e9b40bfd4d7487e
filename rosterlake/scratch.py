"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as Parquet rather than cached: a written table outlives any executor, cuts the lineage, lets each
reader prune columns, and tells the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rosterlake.session import is_single_process

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, using the session's credentials."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` exits or, outside one, on application exit."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Eagerly write `rows` to Parquet and return a scan of the result. `options` are passed to the writer."""
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `materialize` when order matters or Parquet may not support the schema."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit. Use only for blocks that write out all their results."""
    scratch_dir = _make_scratch_folder(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, jvm_path = hadoop_path(spark, scratch_dir)
        file_system.delete(jvm_path, True)


@cache
def _application_folder(spark: SparkSession) -> str:
    scratch_dir = _make_scratch_folder(spark)
    file_system, jvm_path = hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(jvm_path)
    return scratch_dir


def _make_scratch_folder(spark: SparkSession) -> str:
    """Create a randomly named scratch directory. These are the only directories that the library ever deletes."""
    scratch_dir = f"{shared_folder(spark)}/rosterlake-scratch-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(jvm_path)
    return scratch_dir
