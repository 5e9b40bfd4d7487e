"""The clean stage: repair raw records and quarantine those that cannot be loaded as facts.

Cleaned records are written to a separate table and raw records are never modified, so retries are idempotent. Once
`clean_all_records` has written that table to the input store, downstream jobs reuse it until the input changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.dates import date_form, parse_date
from rosterlake.games import Games
from rosterlake.model import (
    CHARACTER_RECORDS,
    CLEANED_RECORDS,
    CORRECTIONS,
    GAMES,
    LISTING_FACTION,
    RAGGED_LISTING,
    RECORD_VALUE_COLUMNS,
    REJECTED_RECORDS,
)
from rosterlake.operators.cleaning import (
    fill_launch_dates,
    clean_records,
    judge_records,
    rejected,
    repair_dates,
    with_ordinals,
)
from rosterlake.operators.corrections import match_correction_rules
from rosterlake.operators.ordering import deduplicate_hot_keys
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store


def clean_all_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean every game's records using the rules for its layout, and write them by game."""
    source = Store(spark, data_dir)
    output = Store.for_output(spark, output_dir)
    cleaned = _clean_and_store(source, output, source.games())
    if output == source:
        output.mark(_cleaned_marker_name(source))
    return cleaned


def clean_faction_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strip trailing remarks from factions and release dates scraped from character pages, and write the result."""
    source = Store(spark, data_dir)
    return _clean_and_store(
        source,
        Store.for_output(spark, output_dir),
        source.games().with_layout(LISTING_FACTION),
    )


def clean_ragged_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write ragged-listing records: fill launch dates, strip date remarks and apply manual corrections."""
    source = Store(spark, data_dir)
    return _clean_and_store(
        source,
        Store.for_output(spark, output_dir),
        source.games().with_layout(RAGGED_LISTING),
    )


def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a `verdict` to each cleaned record, and quarantine those missing a name, a label or a parseable date."""
    source = Store(spark, data_dir)
    games = source.games()
    validated = materialize(judge_records(cleaned_records(source, games), games))
    Store.for_output(spark, output_dir).replace_games(
        REJECTED_RECORDS, rejected(validated), games
    )
    return validated.select("record_id", "game_id", *RECORD_VALUE_COLUMNS, "verdict")


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's raw release date and identify its format. Both are null for unparseable values."""
    records = (
        Store(spark, data_dir)
        .records("release_date")
        .withColumn("parsed_date", parse_date("release_date"))
    )
    date_format = F.when(F.isnotnull("parsed_date"), date_form("release_date"))
    return records.select("record_id", date_format.alias("date_form"), "parsed_date")


def carry_forward_launch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ragged-listing record is in the launch roster, and which record supplies its date."""
    source = Store(spark, data_dir)
    games = source.games().with_layout(RAGGED_LISTING)
    records = games.rows_of(source.read(CHARACTER_RECORDS)).select(
        "record_id", "game_id", "name", "release_date"
    )
    filled = fill_launch_dates(
        with_ordinals(deduplicate_hot_keys(records, "record_id")), games
    )
    return filled.select(
        "record_id",
        "game_id",
        "ordinal",
        "at_launch",
        "source_record_id",
        "release_date",
    )


def correction_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matched and changed by each manual correction, to find unused or overly broad rules."""
    source = Store(spark, data_dir)
    games = source.games().with_layout(RAGGED_LISTING)
    corrections = source.read(CORRECTIONS)
    records = repair_dates(games.rows_of(source.records(*RECORD_VALUE_COLUMNS)), games)
    rule_stats = (
        match_correction_rules(records, corrections)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("matched"),
            F.count_if("changed").alias("changed"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    return (
        corrections.select("rule_id", "game_id")
        .join(rule_stats, "rule_id", "left")
        .fillna(0, ["matched", "changed"])
    )


def cleaned_records(
    source: Store, games: Games, *columns: str, once: bool = True
) -> DataFrame:
    """Return cleaned records for `games` with any extra `columns`, reusing the stored table if it is up to date.

    Callers that shuffle the records anyway can pass `once=False` and drop the remaining duplicates in that shuffle.
    """
    selected_cols = ("record_id", "game_id", *RECORD_VALUE_COLUMNS, *columns)
    if source.has_files(CLEANED_RECORDS) and source.is_marked(
        _cleaned_marker_name(source)
    ):
        return games.rows_of(source.read(CLEANED_RECORDS)).select(
            *selected_cols, "collected"
        )
    records = games.rows_of(source.read(CHARACTER_RECORDS)).select(*selected_cols)
    records = records.distinct() if once else deduplicate_hot_keys(records, "record_id")
    return clean_records(records, games, source.read(CORRECTIONS))


def _cleaned_marker_name(store: Store) -> str:
    return f"cleaned-{store.fingerprint(CHARACTER_RECORDS, GAMES, CORRECTIONS, CLEANED_RECORDS)}"


def _clean_and_store(source: Store, output: Store, games: Games) -> DataFrame:
    """Clean the records for `games`, overwrite their previous output, and read the result back."""
    cleaned = clean_records(
        source.records(*RECORD_VALUE_COLUMNS, "staged_at"),
        games,
        source.read(CORRECTIONS),
    )
    output.replace_games(CLEANED_RECORDS, cleaned, games)
    return games.rows_of(output.read(CLEANED_RECORDS)).select(
        "record_id", "game_id", *RECORD_VALUE_COLUMNS
    )
