"""Run a streaming job on a landing directory, or replay a stored table through it.

Job state is kept on disk in RocksDB and checkpointed with the job's progress under its output directory.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.model import Table
from rosterlake.scratch import scratch_path, scratch_scope
from rosterlake.session import create_local_dataframe, using_settings
from rosterlake.sources.store import Store

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

# Number of buckets in a table that is hash-partitioned by key. A batch rewrites only the buckets containing its keys.
KEY_BUCKETS = 64


@dataclass(frozen=True)
class StreamJob:
    """Reads `columns` from `table`, applies `transform`, and passes each micro-batch and its ID to `store_batch`.

    Spark retries the last batch after a failure, so `store_batch` must be idempotent.
    """

    name: str
    output: Store
    table: Table
    columns: tuple[str, ...]
    transform: Callable[[DataFrame], DataFrame]
    output_mode: str
    store_batch: Callable[[DataFrame, int], None]

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files under `landing_dir`, resuming from this job's checkpoint.

        With a `trigger_interval` such as '5 minutes' the job keeps running. Otherwise it stops once it has caught up.
        The number of state `partitions` is fixed on the first run and defaults to the session's shuffle partitions.
        """
        spark = self.output.spark
        reader = spark.readStream.schema(self.table.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = self.transform(reader.parquet(landing_dir).select(*self.columns))

        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._handle_batch
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        settings = _STATE_SETTINGS | (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with using_settings(spark, settings):
            return writer.start(
                checkpointLocation=f"{self.output.root}/_progress/{self.name}"
            )

    def replay(
        self, source: Store, num_batches: int = 3, partitions: int | None = None
    ) -> None:
        """Replay a stored table through the job in micro-batches. Later calls process only new and modified files.

        A micro-batch cannot read part of a file, so the job's input columns are first split into smaller files in a
        landing directory. Use `start` to stream files in place.
        """
        landing_table = Table(f"_landing/{self.name}", self.table.schema)
        self.output.create(landing_table)
        num_files = self._deliver(
            source.read(self.table), self.output.path(landing_table), num_batches
        )
        self.start(
            self.output.path(landing_table),
            None,
            math.ceil(num_files / num_batches),
            partitions,
        ).awaitTermination()

    def _deliver(self, df: DataFrame, landing_dir: str, num_chunks: int) -> int:
        """Copy rows from files not yet ingested to `landing_dir`, and return the number of files written.

        If a crash occurs before the manifest is updated, the rows are copied again and the job deduplicates them.
        """
        spark = self.output.spark
        manifest = Table(
            f"_taken/{self.name}", "file string, size bigint, changed_at bigint"
        )
        self.output.create(manifest)
        file_path = F.col("_metadata.file_path")
        modified_at = F.unix_micros("_metadata.file_modification_time")
        files = (
            df.select(file_path, "_metadata.file_size", modified_at)
            .toDF(*manifest.columns)
            .groupBy(manifest.columns)
            .count()
        )
        new_files = files.join(
            self.output.read(manifest), manifest.columns, "left_anti"
        ).collect()
        if not new_files:
            return 0
        # Each chunk (`turn`) is a contiguous row range of each file, which preserves arrival order.
        chunk_id = F.expr(
            f"_metadata.row_index * {num_chunks} DIV {max(num_rows for *_, num_rows in new_files)} AS turn"
        )
        new_rows = df.where(file_path.isin([path for path, *_ in new_files])).select(
            *self.columns, chunk_id
        )
        delivery_dir = f"{landing_dir}/delivery={uuid.uuid4()}"
        new_rows.write.partitionBy("turn").parquet(delivery_dir)
        self.output.append(
            manifest, create_local_dataframe(spark, new_files, manifest.schema)
        )
        return len(
            spark.read.schema(new_rows.schema).parquet(delivery_dir).inputFiles()
        )

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch once, then process it in the main session, which has adaptive query execution."""
        spark = self.output.spark
        with scratch_scope(spark):
            path = scratch_path(spark)
            batch_df.write.parquet(path)
            self.store_batch(spark.read.schema(batch_df.schema).parquet(path), batch_id)
