"""Store a corpus as a single stream of token ids, ordered by `doc_id` and split into grammar-compressed shards.

Shards are written as Parquet, so Spark's commit protocol handles task failures and any file system is supported. Each
row is one shard:

- `part` is its range partition id, `offset` its token offset within that partition, and `n_tokens` its token count.
- `doc_ids` and `doc_lengths` list its documents in order, with their token counts.
- `terminals`, `rules`, `lengths` and `sequence` hold its serialized `Grammar`.
"""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rosterlake.llm.arrays import (
    BLOCK_BYTES,
    from_byte_buffer,
    counts_to_offsets,
    iter_text_blocks,
)
from rosterlake.llm.chunks import (
    ChunkedEncoder,
    supports_chunking,
    starts_at_safe_boundary,
)
from rosterlake.llm.frames import WIDE_ROW_OPTIONS, cache_per_worker, sanitize_text
from rosterlake.llm.grammar import Grammar, compress
from rosterlake.operators.sizing import task_count

_RUN_BYTES = 1024
# Tokenizer model options that can make a token longer than the text it represents.
_TOKEN_MARKER_KEYS = ("continuing_subword_prefix", "end_of_word_suffix", "unk_token")

_GRAMMAR_COLUMNS = ("terminals", "rules", "lengths", "sequence")
SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token stream to a new directory at `path`.

    The texts are shuffled once, to range-partition them by `doc_id`. Each shard holds whole documents totaling at most
    `shard_bytes` of text; a larger document gets its own shard.

    Null or empty text is encoded as just `end_id`. Every row is written, including duplicates. Rows with the same id
    are ordered by text, and null ids sort last. Other columns are ignored, and empty input produces no shards.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        _build_library_encoder,
        Path(tokenizer_path).read_text("utf-8"),
    )
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for rows in (
            batch[block]
            for batch in batches
            for block in iter_text_blocks(batch["text"], shard_bytes)
        ):
            ids, offsets = get_encoder()(rows["text"])
            stream = np.insert(ids, offsets[1:], end_id)
            shard = {
                "part": rows["part"][0].as_py(),
                "offset": offset,
                "n_tokens": len(stream),
                "doc_ids": rows["doc_id"].to_pylist(),
                "doc_lengths": np.diff(offsets) + 1,
            }
            yield pa.RecordBatch.from_pylist(
                [shard | compress(stream).to_bytes()], schema
            )
            offset += len(stream)

    doc_id_order = F.asc_nulls_last("doc_id")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(task_count(docs), doc_id_order)
        .sortWithinPartitions(doc_id_order, "text")
        .withColumn("part", F.spark_partition_id())
    )
    sorted_docs.mapInArrow(build_shards, SHARD_SCHEMA).write.options(
        **WIDE_ROW_OPTIONS
    ).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (stream offset), `n_tokens`, and `ids` as little-endian uint32."""

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            offsets = counts_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": from_byte_buffer(grammar.extract(0, len(grammar)), offsets),
                }
            )

    return _read_shards_with_offsets(spark, path).mapInArrow(
        decompress_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)`, returning one row of `start` and `ids` per overlapping shard."""

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            ids = grammar.extract(start - shard["start"], stop - shard["start"])
            yield pa.record_batch(
                {"start": [max(start, shard["start"])], "ids": [ids.tobytes()]}
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    overlapping_shards = _read_shards_with_offsets(spark, path).where(overlaps)
    # An explicit filter on `part` is pushed down to the scan, which can then skip all other files.
    min_part, max_part = overlapping_shards.agg(F.min("part"), F.max("part")).first()
    return overlapping_shards.where(
        F.col("part").between(min_part, max_part)
    ).mapInArrow(decompress_range, "start long, ids binary")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their global `start` offset. The window and the broadcast hold only one row per write task."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offsets = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
    )
    return shards.join(F.broadcast(part_offsets), "part").withColumn(
        "start", F.col("before") + F.col("offset")
    )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield shard, Grammar.from_bytes(*(shard[name] for name in _GRAMMAR_COLUMNS))


def _build_library_encoder(description: str) -> ChunkedEncoder:
    # Each task has one core; `tokenizers` would otherwise start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[bytes]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [np.array(encoding.ids, "<i4").tobytes() for encoding in encodings]

    config = json.loads(description)
    is_byte_level = (
        supports_chunking(config) and config["pre_tokenizer"]["type"] == "ByteLevel"
    )
    if (
        not is_byte_level
        or config["normalizer"]
        or any(map(config["model"].get, _TOKEN_MARKER_KEYS))
    ):
        return ChunkedEncoder(config, encode_batch)

    # A byte-level token has one character per input byte.
    length_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_lengths = np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )

    def encode_concatenated(chunks: list[bytes]) -> list[bytes]:
        """Concatenate chunks to halve tokenization time, then split the token ids back into chunks by byte length."""
        runs: list[bytes] = []
        for chunk in chunks:
            if runs and len(runs[-1]) < _RUN_BYTES and starts_at_safe_boundary(chunk):
                runs[-1] += chunk
            else:
                runs.append(chunk)
        ids = b"".join(encode_batch(runs))
        token_offsets = counts_to_offsets(token_lengths[np.frombuffer(ids, "<i4")])
        chunk_offsets = 4 * np.searchsorted(
            token_offsets, counts_to_offsets(np.array(list(map(len, chunks))))
        )
        return [ids[start:stop] for start, stop in pairwise(chunk_offsets.tolist())]

    return ChunkedEncoder(config, encode_concatenated)
