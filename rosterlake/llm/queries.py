"""Queries that run each corpus operator with production settings on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm import (
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    token_shards,
    toxicity,
    url_filter,
)
from rosterlake.llm.bpe import BpeCodec
from rosterlake.llm.chunks import resolve_tokenizer_path
from rosterlake.llm.url_filter import ALLOW, BLOCK, UrlRule
from rosterlake.operators.sizing import repartition_if_small
from rosterlake.scratch import scratch_path
from rosterlake.session import apply_default_settings

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    apply_default_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the held-out test fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)


def cyclic_source_weights() -> Column:
    """Assign weights 1, 2, 3, 1, 2, 3 ... to sources in name order."""
    return F.col("source_rank") % 3 + 1


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as grammar-compressed token ids and read back each document's position in the stream."""
    path = output_dir or scratch_path(spark)
    token_shards.write_token_shards(
        read_table(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    stored_docs = token_shards.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    codec = BpeCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    round_tripped = repartition_if_small(read_table(spark, data_dir)).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    scores = language_model.score_documents(
        read_table(spark, data_dir), ~is_held_out(7)
    ).scores
    return scores.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and tag its toxic spans using a tagger trained on three quarters of the labels."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    tagger = toxicity.fit_tagger(
        toxicity.label_tokens(docs, labels.where(~is_held_out(4)))
    )
    return toxicity.tag_documents(repartition_if_small(docs), tagger).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails either base rule, and whether it passes the full cascade."""
    docs = read_table(spark, data_dir)
    passes_cascade = quality.passes_rules(quality.plan_cascade(docs))
    evaluated_docs = repartition_if_small(docs).select(
        "doc_id", quality.measures().alias("measures"), passes_cascade.alias("kept")
    )
    n_words = F.col("measures.n_words")
    n_repeat_words = F.col("measures.n_repeat_words")
    base_failed = (n_words < quality.MIN_WORDS) | (
        100 * n_repeat_words > quality.MAX_REPEAT_PERCENT * n_words
    )
    return evaluated_docs.select(
        "doc_id", "measures.*", base_failed.alias("base_failed"), "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that duplicate an earlier line or differ from one by a single character."""
    return line_dedup.dedup_lines(read_table(spark, data_dir).select("doc_id", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A page matching no rule is labeled junk if at least 5% of its text is symbols."""
    text = F.regexp_replace("html", r"<[^<>]*>|&#?\w+;", "")
    is_junk = 20 * F.regexp_count(text, F.lit("[#*$%&|!]")) > F.length(text)
    classified_pages = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), is_junk, URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, keeping each group's smallest id."""
    return near_dedup.group_near_duplicates(read_table(spark, data_dir), threshold=0.85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by `cyclic_source_weights` to the corpus's word count and report the amount sampled per document."""
    mixture = mixing.mix_sources(read_table(spark, data_dir), cyclic_source_weights())
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
