"""Pipeline that filters, deduplicates, rebalances and tokenizes raw documents into a training corpus.

Each stage consumes the full output of the previous one. All stages except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm import line_dedup, mixing, near_dedup, quality
from rosterlake.llm.bpe import BpeCodec
from rosterlake.llm.chunks import resolve_tokenizer_path
from rosterlake.llm.frames import store
from rosterlake.llm.queries import WORD_TOKENIZER, read_table, cyclic_source_weights
from rosterlake.operators.sizing import repartition_if_small
from rosterlake.session import apply_default_settings


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Null and empty texts are dropped; duplicate rows are treated alike."""
    apply_default_settings(spark)
    return quality.filter_documents(repartition_if_small(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, drop emptied documents and recompute `n_chars`.

    Null and blank texts are kept. Rows with the same id and text are kept or dropped together.
    """
    deduped_df = line_dedup.dedup_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    retained_df = deduped_df.where("n_lines = 0 OR n_removed_lines < n_lines")
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return retained_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster with 80% five-word shingle similarity. Rows with no id or words are kept."""
    apply_default_settings(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample (up to three times) or downsample documents to match the source weights.

    A null source is treated as a separate source. Texts with no words are never sampled.
    """
    return mixing.materialize_mixture(
        docs, mixing.mix_sources(docs, cyclic_source_weights())
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, duplicates included, into `doc_id`, `source`, `ids` and `n_tokens`. Null text has no ids."""
    apply_default_settings(spark)
    ids = BpeCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER)).encode("text")
    return (
        repartition_if_small(docs)
        .select("doc_id", "source", ids.alias("ids"))
        .withColumn("n_tokens", F.size("ids").cast("long"))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
