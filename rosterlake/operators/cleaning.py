"""Clean extracted records and validate them for loading into the fact table.

All functions treat duplicate records identically and pass unrelated columns through unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.dates import TBA_MARKER, parse_date
from rosterlake.functions.text import cut_after_year, drop_remark, null_if_empty
from rosterlake.games import Games
from rosterlake.model import (
    COLLECTED_TYPE,
    LISTING_FACTION,
    RAGGED_LISTING,
    RECORD_VALUE_COLUMNS,
)
from rosterlake.operators.corrections import apply_corrections
from rosterlake.operators.joins import union_all
from rosterlake.operators.ordering import number_rows, with_sparse_running_max

ACCEPTED = "accepted"
UNRELEASED = "unreleased"


def with_ordinals(records: DataFrame) -> DataFrame:
    """Deduplicate records and add `ordinal`, a 1-based row number within each game."""
    return number_rows(records, ["game_id"], ["record_id"], "ordinal", distinct=True)


def clean_records(
    records: DataFrame, games: Games, corrections: DataFrame
) -> DataFrame:
    """Clean the records of `games` by layout, keeping the original values of modified records in `collected`."""
    return clean_records_with_lineage(records, games, corrections).select(
        *records.columns, "collected"
    )


def clean_records_with_lineage(
    records: DataFrame, games: Games, corrections: DataFrame
) -> DataFrame:
    """Clean records as in `clean_records`, adding each date's `source_record_id` and the correction `rule_ids`.

    Only ragged listings have dependencies between records, so they are processed separately.
    """
    values = F.struct(*RECORD_VALUE_COLUMNS)
    records = records.withColumn("collected", values)
    regular_games = games.without_layout(RAGGED_LISTING)
    ragged_games = games.with_layout(RAGGED_LISTING)
    stripped = strip_remarks(
        regular_games.rows_of(records), games.with_layout(LISTING_FACTION)
    )
    cleaned_dfs = [
        stripped.selectExpr(
            "*", "record_id AS source_record_id", "string(NULL) AS rule_ids"
        )
    ]
    if ragged_games:
        cleaned_dfs.append(
            apply_corrections(
                repair_dates(ragged_games.rows_of(records), ragged_games), corrections
            )
        )
    return union_all(cleaned_dfs).withColumn(
        "collected", F.when(F.col("collected") != values, F.col("collected"))
    )


def strip_remarks(records: DataFrame, games: Games) -> DataFrame:
    """Strip trailing remarks from factions and release dates, only for records belonging to `games`."""
    stripped = {
        "affiliation": drop_remark("affiliation"),
        "release_date": cut_after_year("release_date"),
    }
    has_remarks = games.own_row()
    return records.withColumns(
        {
            name: F.when(has_remarks, value).otherwise(F.col(name))
            for name, value in stripped.items()
        }
    )


def fill_launch_dates(records: DataFrame, games: Games) -> DataFrame:
    """Forward-fill the release date of launch characters from the anchor character's row, the only row that lists it.

    Launch characters are those before a game's first record named `stop_name`. Adds `at_launch` and `source_record_id`,
    the id of the record that supplied the date.
    """
    records = games.with_settings(records, "stop_name", "anchor_name")
    is_stop = F.expr("name = stop_name")
    is_anchor = F.expr("name = anchor_name")
    # Stop markers sort after all anchors, so one running max finds both the latest anchor and the end of the launch.
    marker = F.struct(
        is_stop.eqNullSafe(True).alias("is_stop"), "record_id", "release_date"
    )
    marked = with_sparse_running_max(
        records,
        ["game_id"],
        "record_id",
        F.when(is_stop | is_anchor, marker),
        "landmark",
    )
    filled = marked.withColumn(
        "at_launch", F.expr("landmark.is_stop IS NOT TRUE")
    ).withColumns(
        {
            "source_record_id": F.expr("IF(at_launch, landmark.record_id, record_id)"),
            "release_date": F.expr(
                "IF(at_launch, landmark.release_date, release_date)"
            ),
        }
    )
    return filled.drop("landmark", "stop_name", "anchor_name")


def repair_dates(records: DataFrame, games: Games) -> DataFrame:
    """Fill launch dates in ragged listings and strip remarks from all their dates. Adds `source_record_id`."""
    return (
        fill_launch_dates(records, games)
        .withColumn("release_date", drop_remark("release_date"))
        .drop("at_launch")
    )


def judge_records(cleaned: DataFrame, games: Games) -> DataFrame:
    """Validate cleaned records and add a `verdict`: accepted, unreleased, or the first failed check.

    Converts empty labels to null and parses `release_date`, keeping the original string in `release_text`. Ragged
    listings use day-first dates and are the only layout that includes unreleased characters.
    """
    is_ragged = games.with_layout(RAGGED_LISTING).own_row()
    day_first = parse_date("release_date", "short", "day_first")
    month_first = parse_date("release_date", "long")
    originals = F.when(
        F.expr("'' IN (name, gender, affiliation)"), F.struct(*RECORD_VALUE_COLUMNS)
    )
    parsed = cleaned.withColumns(
        {
            **{name: null_if_empty(name) for name in ("name", "gender", "affiliation")},
            "collected": (
                F.coalesce("collected", originals)
                if "collected" in cleaned.columns
                else originals
            ),
            "release_date": F.when(is_ragged, day_first).otherwise(month_first),
            "release_text": F.col("release_date"),
        }
    )
    verdict = (
        F.when(is_ragged & (F.col("release_text") == TBA_MARKER), UNRELEASED)
        .when(F.isnull("name"), "no_name")
        .when(F.isnull("gender"), "no_gender")
        .when(F.isnull("affiliation"), "no_affiliation")
        .when(F.isnull("release_date"), "bad_date")
        .otherwise(ACCEPTED)
    )
    return parsed.withColumn("verdict", verdict)


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("verdict") == ACCEPTED)


def released(validated: DataFrame) -> DataFrame:
    """Return both accepted and rejected records. Their labels populate a game's dimension tables."""
    return validated.where(F.col("verdict") != UNRELEASED)


def rejected(validated: DataFrame) -> DataFrame:
    """Return invalid records with their original values, plus `cleaned_date`, the string passed to the date parser."""
    invalid = validated.where(~F.col("verdict").isin(ACCEPTED, UNRELEASED))
    current_values = F.struct("name", "gender", "affiliation", "release_text").cast(
        COLLECTED_TYPE
    )
    originals = {
        name: F.coalesce("collected", current_values)[name]
        for name in RECORD_VALUE_COLUMNS
    }
    return invalid.withColumns({**originals, "cleaned_date": F.col("release_text")})
