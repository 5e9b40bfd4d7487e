"""Spark session configuration and execution helpers. None of the settings affect job results."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# These only take effect at session creation.
STARTUP_SETTINGS = {
    # Jobs, loop iterations and micro-batches share most of their generated code. Compile it once and reuse it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_SINGLE_PROCESS_STARTUP_SETTINGS = {
    # Hadoop would otherwise write a checksum file for every local file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

_DEFAULTS = {
    # Split skewed join partitions even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit memory use: an Arrow batch of long strings is held both off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7800k",
}

_SINGLE_PROCESS_DEFAULTS = {
    # Task overhead is low in local mode, so even a shuffle of a few megabytes benefits from all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # On a single machine, listing game partitions on the driver is faster than launching a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Without its native library, Hadoop's default local file rename spawns several processes.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_MAX_CONCURRENT_ACTIONS = 8

_settings_lock = RLock()


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by spark-submit, or in local mode with `cores` threads."""
    builder = SparkSession.builder.appName("rosterlake").config(map=STARTUP_SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        builder = builder.config(map=_SINGLE_PROCESS_STARTUP_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and an empty in-memory catalog. `newSession` would share the catalog."""
    jvm_context = spark._jsc.sc()
    settings = spark.conf.getAll | {"spark.sql.catalogImplementation": "in-memory"}
    jvm_session = spark._jvm.org.apache.spark.sql.classic.SparkSession(
        jvm_context, settings
    )
    # The new shared state registers a listener that records every query in the application. Remove this duplicate.
    jvm_context.removeSparkListener(
        jvm_session.sharedState().statusStore().listener().get()
    )
    return SparkSession(spark.sparkContext, jvm_session)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def apply_default_settings(spark: SparkSession) -> None:
    """Apply the defaults that the jobs are tuned for, without overriding values already set on the session."""
    defaults = _DEFAULTS | (
        _SINGLE_PROCESS_DEFAULTS if is_single_process(spark) else {}
    )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the plan and avoids starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
