"""Stream deduplication that tolerates arbitrarily late data."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per ID. Late rows must not be lost, so there is no watermark and state retains every ID.

    Streaming `dropDuplicates` shuffles all rows before dropping any, so a heavily duplicated ID would skew one task.
    To limit this, rows are first deduplicated map-side, within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
