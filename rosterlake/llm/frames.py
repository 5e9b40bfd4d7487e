"""Spark helpers shared by the corpus operators: text expressions, checkpointing and aggregates of skewed groups."""

import string
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.arrays import iter_text_blocks
from rosterlake.operators.joins import salted_join
from rosterlake.scratch import materialize
from rosterlake.session import using_settings

Built = TypeVar("Built")

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows can be megabytes in size, so the writer must check its buffer size after every row and keep row groups small.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_ID = 2**63 - 1

# Maximum size of a broadcast Bloom filter, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for Python tasks by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key(*content_cols: str) -> list[Column]:
    """Return non-null `doc` and `version` columns that sort by id (nulls last) and distinguish rows sharing an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc_id.alias("doc"), F.xxhash64(*content_cols).alias("version")]


def pack_rows(rows: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside `columns`, so input names cannot collide with internal columns."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns packed by `pack_rows` and add `outputs`, replacing any columns of the same name."""
    names = rows.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in outputs else name: F.col("row")[name]
        for name in names
    }
    return rows.select(
        *(value.alias(name) for name, value in (input_cols | outputs).items())
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing any columns of the same name."""
    packed = pack_rows(rows, struct_col.alias("result"))
    return unpack_rows(
        packed,
        **{
            name: F.col("result")[name]
            for name in packed.schema["result"].dataType.names
        }
    )


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared checkpoint directory, clean up upstream shuffle files, and read the result back."""
    with using_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, **WIDE_ROW_OPTIONS)


def aggregate_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group, with `aggregates` and the row count as `n_members`."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n_members"), *aggregates)


def join_group_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's materialized `aggregate_groups` result.

    Unlike a window function, the salted join spreads a large group across many tasks.
    """
    counts = totals.select(*keys, F.col("n_members").alias("count"))
    return salted_join(rows.drop("n_members"), totals, keys, how, counts)


def with_totals(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Add group aggregates to each row using `aggregate_groups` and `join_group_totals`. Scans `rows` twice."""
    return join_group_totals(
        rows, store(aggregate_groups(rows, keys, *aggregates)), keys
    )


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join wide `rows` with a `lookup` table that matches a small fraction of them. Scans `lookup` twice.

    A bounded-size Bloom filter drops most non-matching rows during the scan, so they are not shuffled. Beyond about
    twenty million keys its false positive rate keeps rising, and this degrades to a regular join.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_BLOOM_FILTER_WORDS)).alias(
        "filter_word"
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    bit_mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    candidates = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "filter_word"
    )
    candidates = candidates.where(
        F.col("filter_bits").bitwiseAND(bit_mask) == bit_mask
    ).select(rows.columns)
    return candidates.join(lookup.hint("merge"), list(keys))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` as an Arrow UDF to a few megabytes of whole texts at a time, producing one value per text."""

    @F.arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts):
                yield func(texts[block])

    return process_blocks(sanitize_text(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast `args` and return a getter that lazily caches `factory(*args)` on each worker for later tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
