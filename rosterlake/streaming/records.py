"""Streaming jobs that incrementally update tables from incoming character records."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.model import (
    CHARACTER_INFO,
    CHARACTER_KEY,
    CHARACTER_RECORDS,
    COLLECTION_ORDER,
    DIMENSIONS,
    INFOBOX_FACTION,
    INFOBOX_REGION,
    LISTING_REGION,
    LOADED_TABLES,
    RECORD_VALUE_COLUMNS,
    REJECTED_RECORDS,
    Table,
    partition_by_hash,
)
from rosterlake.operators.cleaning import accepted, judge_records, rejected
from rosterlake.operators.joins import first_per_key
from rosterlake.operators.star import (
    split_into_dimensions,
    union_dimension_members,
    build_new_members,
    denormalize_facts,
    with_member_ids,
)
from rosterlake.scratch import materialize
from rosterlake.session import run_concurrently
from rosterlake.sources.store import Store
from rosterlake.streaming.copies import deduplicate_stream
from rosterlake.streaming.runner import KEY_BUCKETS, StreamJob

NEW_CHARACTERS = Table(
    "new_characters",
    "game_id bigint, name string, first_seen_at timestamp, first_record_id bigint, sightings bigint",
)
KNOWN_CHARACTERS = Table("known_characters", "game_id bigint, name string")

# Layouts whose records need no cleaning, so each record can be loaded independently.
STREAMED_LAYOUTS = (INFOBOX_REGION, LISTING_REGION, INFOBOX_FACTION)


def new_characters_job(
    source: Store, output: Store, buckets: int = KEY_BUCKETS
) -> StreamJob:
    """Build the job that detects character names that have not been loaded yet.

    Names are aggregated before the anti join against loaded names, so a frequent name contributes only one row.
    Loaded names are written once with the same hash buckets as new names, so a batch reads only the buckets it needs.
    """
    partitioning = partition_by_hash(buckets, *CHARACTER_KEY)
    new_table = replace(NEW_CHARACTERS, slices=partitioning)
    known_table = replace(KNOWN_CHARACTERS, slices=partitioning)
    output.create(new_table)
    if not output.is_marked(
        snapshot_marker := f"{known_table.name}-{source.fingerprint(CHARACTER_INFO)}"
    ):
        output.overwrite(
            known_table, source.read(CHARACTER_INFO).select(*CHARACTER_KEY).distinct()
        )
        output.mark(snapshot_marker)

    def aggregate_names(records: DataFrame) -> DataFrame:
        named_records = deduplicate_stream(records.where("name != ''"), "record_id")
        first_records = first_per_key(
            named_records,
            CHARACTER_KEY,
            COLLECTION_ORDER,
            F.count("*").alias("sightings"),
        )
        return first_records.withColumnsRenamed(
            {"staged_at": "first_seen_at", "record_id": "first_record_id"}
        )

    def write_batch(names: DataFrame, batch_id: int) -> None:
        new_names = names.join(
            output.rows_beside(known_table, names), list(CHARACTER_KEY), "left_anti"
        )
        output.upsert(new_table, materialize(new_names), CHARACTER_KEY)

    columns = (*CHARACTER_KEY, *COLLECTION_ORDER)
    return StreamJob(
        "new_characters",
        output,
        CHARACTER_RECORDS,
        columns,
        aggregate_names,
        "update",
        write_batch,
    )


def star_load_job(source: Store, output: Store) -> StreamJob:
    """Build the job that incrementally loads the star schema, using each fact's record_id as its character_id.

    Writes are idempotent. Dimensions are append-only, so a retried batch finds its members already present. Facts and
    rejected records are partitioned by batch ID, so a retried batch overwrites its own partition.
    """
    games = source.games().with_layout(*STREAMED_LAYOUTS)
    output.create(*LOADED_TABLES, REJECTED_RECORDS)

    def validate_records(records: DataFrame) -> DataFrame:
        return judge_records(
            deduplicate_stream(games.rows_of(records), "record_id"), games
        )

    def overwrite_batch_partition(table: Table, df: DataFrame) -> None:
        partitioned_table = Table(
            table.name, f"{table.schema}, batch_id bigint", "batch_id"
        )
        output.replace_partitions(partitioned_table, df, clustered=True)

    def load_star_schema(records: DataFrame) -> None:
        existing_members = union_dimension_members(output.loaded_star(DIMENSIONS))
        new_members = materialize(build_new_members(records, existing_members))
        appends = (
            partial(output.append, _without_partitioning(dim.loaded), df)
            for dim, df in split_into_dimensions(new_members).items()
        )
        run_concurrently(output.spark, *appends)
        facts = with_member_ids(
            records, split_into_dimensions(existing_members.unionByName(new_members))
        )
        overwrite_batch_partition(
            CHARACTER_INFO, facts.withColumnRenamed("record_id", "character_id")
        )

    def write_batch(validated_records: DataFrame, batch_id: int) -> None:
        validated_records = validated_records.withColumn("batch_id", F.lit(batch_id))
        run_concurrently(
            output.spark,
            partial(load_star_schema, accepted(validated_records)),
            partial(
                overwrite_batch_partition, REJECTED_RECORDS, rejected(validated_records)
            ),
        )

    columns = ("record_id", "game_id", *RECORD_VALUE_COLUMNS)
    return StreamJob(
        "star_load",
        output,
        CHARACTER_RECORDS,
        columns,
        validate_records,
        "append",
        write_batch,
    )


def stream_new_characters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the records and return names missing from their game's star schema, with first occurrence and count."""
    source = Store(spark, data_dir)
    output = Store.for_output(spark, output_dir)
    new_characters_job(source, output).replay(source)
    return output.read(NEW_CHARACTERS)


def stream_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the records into star schemas with stable surrogate keys, and return the denormalized facts."""
    source = Store(spark, data_dir)
    output = Store.for_output(spark, output_dir)
    star_load_job(source, output).replay(source)
    facts = denormalize_facts(output.loaded_star())
    return facts.selectExpr("character_id AS record_id", "* EXCEPT (character_id)")


def _without_partitioning(table: Table) -> Table:
    """Disable partitioning so a batch's few new dimension members go to one file instead of one per game."""
    return replace(table, partition=None)
