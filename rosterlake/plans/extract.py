"""The extract stage: build each game's records from the crawl log and the manually maintained lists."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.web import is_blocked, route
from rosterlake.games import Games
from rosterlake.model import (
    EXTRACTED_RECORDS,
    INFOBOX_FACTION,
    INFOBOX_REGION,
    LIST_LINES,
    LISTING_FACTION,
    LISTING_REGION,
    PAGE_FETCHES,
    RAGGED_LISTING,
    RECORD_VALUE_COLUMNS,
    Table,
)
from rosterlake.operators.extractors import EXTRACTORS, extract_records, page_parts
from rosterlake.operators.name_lists import (
    build_gender_lookup,
    classify_gender_lines,
    malformed_gender_lines,
)
from rosterlake.operators.pages import build_current_pages
from rosterlake.session import run_concurrently
from rosterlake.sources.store import Store

log = logging.getLogger(__name__)

MISSED_PAGES = Table(
    "missed_pages",
    "game_id bigint, url string, route string, status int, reason string",
    "game_id",
)
MALFORMED_LINES = Table("quarantine_list_lines", LIST_LINES.schema, "game_id")


class Extraction:
    """Extracts records from the latest pages of the selected games, optionally as of the `as_of` timestamp."""

    def __init__(
        self, source: Store, layout: str | None = None, as_of: datetime | None = None
    ):
        self.layouts = [layout] if layout else list(EXTRACTORS)
        self.games = source.games().with_layout(layout) if layout else source.games()
        self.lines = source.read(LIST_LINES)
        fetches = source.read(PAGE_FETCHES)
        self.pages = build_current_pages(
            fetches.where(F.col("fetched_at") < as_of) if as_of else fetches, self.games
        )

    def records(self, columns: Sequence[str] = RECORD_VALUE_COLUMNS) -> DataFrame:
        """Eagerly parse the HTML and assign record ordinals."""
        required_parts = page_parts(self.games, self.layouts)
        pages = self.pages.usable(*required_parts, only=required_parts)
        return extract_records(
            self.pages.open_games, self.lines, pages, self.layouts, columns
        )

    def stage(self, output: Store) -> DataFrame:
        """Stage and return the records, and report blocked pages, skipped pages and malformed lines.

        Each game's previous records are overwritten, unless the game is blocked, since its crawl is then incomplete.
        """
        unblocked_games = self.pages.open_games
        for game in sorted(set(self.games) - set(unblocked_games)):
            log.info(
                "game %d (%s) is blocked and keeps its earlier records",
                game.game_id,
                game.schema_name,
            )
        run_concurrently(
            output.spark,
            lambda: output.replace_games(
                EXTRACTED_RECORDS, self.records(), unblocked_games, clustered=True
            ),
            lambda: output.replace_games(MISSED_PAGES, self.pages.missed(), self.games),
            lambda: _quarantine_lines(
                output, self.lines, self.games.with_layout(RAGGED_LISTING)
            ),
        )
        return unblocked_games.rows_of(output.read(EXTRACTED_RECORDS))


def extract_all_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the records of every game and return a per-game summary.

    The outcome is 'staged' or 'blocked'. `incomplete_records` counts records with a null value; `skipped_pages` counts
    pages whose latest fetch failed for a reason other than being blocked.
    """
    extraction = Extraction(Store(spark, data_dir))
    is_incomplete = F.expr(
        " OR ".join(f"{column} IS NULL" for column in RECORD_VALUE_COLUMNS)
    )
    record_stats = (
        extraction.stage(Store.for_output(spark, output_dir))
        .groupBy("game_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_incomplete).alias("incomplete_records"),
        )
    )
    page_stats = extraction.pages.latest.groupBy("game_id").agg(
        F.bool_or(is_blocked()).alias("blocked"),
        F.count_if(route() == "skipped").alias("skipped_pages"),
    )
    count_columns = ["records", "incomplete_records", "skipped_pages"]
    return (
        extraction.games.to_frame()
        .join(record_stats, "game_id", "left")
        .join(page_stats, "game_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "game_id", "IF(blocked, 'blocked', 'staged') AS outcome", *count_columns
        )
    )


def extract_infobox_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a record for each listed name that has a page. The region is its nation, falling back to birthplace."""
    return _stage_layout(spark, data_dir, output_dir, INFOBOX_REGION)


def extract_infobox_faction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a record for each listed name that has a page, deduplicating the faction, which the page shows twice."""
    return _stage_layout(spark, data_dir, output_dir, INFOBOX_FACTION)


def extract_listing_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a record for each row of the roster tables that contain name, gender, region and release date."""
    return _stage_layout(spark, data_dir, output_dir, LISTING_REGION)


def extract_listing_faction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a record for each roster row, taking faction and release date from the character page."""
    return _stage_layout(spark, data_dir, output_dir, LISTING_FACTION)


def extract_ragged_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a record for each ragged roster row, looking up gender in the game's manually maintained list."""
    return _stage_layout(spark, data_dir, output_dir, RAGGED_LISTING)


def read_gender_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the 'name - gender' lists, flag the line used for each name, and quarantine malformed lines."""
    source = Store(spark, data_dir)
    games = source.games().with_layout(RAGGED_LISTING)
    lines = source.read(LIST_LINES)
    _quarantine_lines(Store.for_output(spark, output_dir), lines, games)
    return classify_gender_lines(games.rows_of(lines))


def default_gender_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that were assigned the default gender because they are missing from their game's list.

    If the list has a case-insensitive match, that line's gender is suggested.
    """
    extraction = Extraction(Store(spark, data_dir), RAGGED_LISTING)
    defaulted = (
        extraction.records(["name", "gender_defaulted"])
        .where("gender_defaulted AND name IS NOT NULL")
        .groupBy("game_id", "name")
        .agg(F.count("*").alias("records"), F.min("ordinal").alias("first_ordinal"))
        .withColumn("lower_name", F.lower("name"))
    )
    suggestions = (
        build_gender_lookup(extraction.games.rows_of(extraction.lines))
        .groupBy("game_id", F.lower("name").alias("lower_name"))
        .agg(F.max_by("gender", "line_id").alias("suggested_gender"))
    )
    return defaulted.join(suggestions, ["game_id", "lower_name"], "left").drop(
        "lower_name"
    )


def listing_infobox_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return characters whose roster row and page disagree on gender, ignoring case. Excludes the player character."""
    extraction = Extraction(Store(spark, data_dir), LISTING_FACTION)
    return (
        extraction.records(["name", "url", "gender", "page_gender", "player_name"])
        .where(
            "gender != '' AND page_gender != '' AND lower(gender) != lower(page_gender)"
        )
        .where("NOT name <=> player_name")
        .selectExpr(
            "game_id",
            "ordinal",
            "name",
            "url",
            "gender AS listing_gender",
            "page_gender",
        )
    )


def _stage_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None, layout: str
) -> DataFrame:
    return Extraction(Store(spark, data_dir), layout).stage(
        Store.for_output(spark, output_dir)
    )


def _quarantine_lines(
    output: Store, lines: DataFrame, games_with_gender_lists: Games
) -> None:
    if games_with_gender_lists:
        malformed = malformed_gender_lines(games_with_gender_lists.rows_of(lines))
        output.replace_games(MALFORMED_LINES, malformed, games_with_gender_lists)
