"""Profile the raw records to surface data quality issues before cleaning and loading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.functions.dates import TBA_MARKER, parse_date, utc_day
from rosterlake.functions.text import drop_remark, fold_name, has_content, trim
from rosterlake.model import (
    CHARACTER_KEY,
    CHARACTER_RECORDS,
    COLLECTION_ORDER,
    RECORD_VALUE_COLUMNS,
)
from rosterlake.operators.graphs import connected_components
from rosterlake.operators.joins import last_per_key, lookup_join
from rosterlake.operators.spelling import build_single_edit_edges
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store

# Placeholder strings that represent an unknown value.
PLACEHOLDERS = ("Any", "Unknown", "None", "TBA")


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank, placeholder, untrimmed and distinct counts and the maximum length per game and column."""
    records = Store(spark, data_dir).records(*RECORD_VALUE_COLUMNS)
    unpivoted = records.unpivot(
        "game_id", list(RECORD_VALUE_COLUMNS), "column_name", "value"
    )
    conditions = {
        "records": F.lit(True),
        "null_count": F.isnull("value"),
        "blank_count": trim("value") == "",
        "placeholder_count": F.col("value").isin(*PLACEHOLDERS),
        "untrimmed_count": trim("value") != F.col("value"),
    }
    count_exprs = (
        F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return (
        unpivoted.groupBy("game_id", "column_name", "value")
        .count()
        .groupBy("game_id", "column_name")
        .agg(
            *count_exprs,
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).cast("bigint").alias("max_length"),
        )
    )


def duplicate_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find characters with multiple records, ignoring case and whitespace in names, and flag conflicting values.

    Most characters have a single record, so a cheap pass over names and ids finds the duplicate keys first. Only
    records with those keys go through the more expensive comparison.
    """
    key_columns = ["game_id", "name_key"]
    records = Store(spark, data_dir).read(CHARACTER_RECORDS).where(has_content("name"))
    # Make the join key non-nullable so Spark does not evaluate it again for the join's null check.
    records = records.withColumn("name_key", F.coalesce(fold_name("name"), F.lit("")))
    dupes = (
        records.groupBy(*key_columns)
        .agg(F.expr("min(record_id) < max(record_id) AS repeated"))
        .where("repeated")
    )
    has_conflict = F.expr(
        "min(gender) != max(gender) OR min(affiliation) != max(affiliation)"
    )
    return (
        lookup_join(records, dupes.select(*key_columns), key_columns, "inner")
        .distinct()
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("name").alias("spellings"),
            F.max_by("record_id", F.struct(*COLLECTION_ORDER)).alias(
                "latest_record_id"
            ),
            has_conflict.eqNullSafe(True).alias("conflicting"),
        )
    )


def upcoming_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return characters whose latest record has a release date that is 'TBA' or later than its collection date."""
    records = (
        Store(spark, data_dir)
        .read(CHARACTER_RECORDS)
        .select(*CHARACTER_KEY, *COLLECTION_ORDER, "release_date")
    )
    return (
        last_per_key(records.where("name != ''"), CHARACTER_KEY, COLLECTION_ORDER)
        .withColumn("release_date", drop_remark("release_date"))
        .withColumn("expected_date", parse_date("release_date"))
        .withColumn("days_ahead", F.datediff("expected_date", utc_day("staged_at")))
        .where((F.col("release_date") == TBA_MARKER) | (F.col("days_ahead") > 0))
        .select("game_id", "name", "record_id", "expected_date", "days_ahead")
    )


def cluster_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each game's affiliation labels that are connected by single-character edits or case differences.

    A cluster's `canonical_label` is its most frequent label, with ties broken by ascending label order.
    """
    records = Store(spark, data_dir).records("affiliation")
    labels = materialize(
        records.groupBy("game_id", drop_remark("affiliation").alias("label"))
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_record_id"))
        .where("label != ''")
        .withColumn("spelling", F.lower("label"))
    )
    spellings = materialize(
        labels.groupBy("game_id", "spelling").agg(
            F.min("first_record_id").alias("node")
        )
    )
    components = spellings.join(
        connected_components(build_single_edit_edges(spellings)),
        ["game_id", "node"],
        "left",
    )
    clustered_labels = materialize(
        labels.join(components, ["game_id", "spelling"]).selectExpr(
            "game_id", "label", "records", "coalesce(component, node) AS component"
        )
    )
    clusters = clustered_labels.groupBy("component").agg(
        F.min_by("label", F.struct(F.negate("records"), "label")).alias(
            "canonical_label"
        ),
        F.count("*").alias("group_size"),
    )
    return lookup_join(clustered_labels, clusters, "component").drop("component")


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Randomly sample `size` records per game for manual review. Deterministic for the same records and seed."""
    source = Store(spark, data_dir)
    record_ids = source.records()
    sample_window = Window.partitionBy("game_id").orderBy("lot", "record_id")
    # Spark also applies the row_number limit before the shuffle, so each task emits at most `size` rows per game.
    sampled_ids = (
        record_ids.withColumn("lot", F.xxhash64(F.lit(seed), "record_id"))
        .withColumn("draw", F.row_number().over(sample_window))
        .where(F.col("draw") <= size)
        .join(
            record_ids.groupBy("game_id").agg(F.count("*").alias("game_records")),
            "game_id",
        )
        .select("record_id", "game_records")
    )
    # Sampling shuffles only the ids. Join the value columns back for just the sampled records.
    records = lookup_join(
        source.read(CHARACTER_RECORDS), sampled_ids, "record_id", "inner"
    )
    return records.select(
        "record_id", "game_id", *RECORD_VALUE_COLUMNS, "game_records"
    ).distinct()
