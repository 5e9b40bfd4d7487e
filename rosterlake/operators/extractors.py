"""One extractor per page layout, turning usable pages and lists into records of name, gender, affiliation and date.

An extractor takes the games with its layout, the list lines and the usable pages. Its records include the
`SOURCE_ORDER` columns and the applicable `LINEAGE_COLUMNS`. In all extractors, a value that is missing from the page is
null, while an empty value is non-null.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import (
    default_if_empty,
    first_half,
    second_word,
    single_line,
    trim,
)
from rosterlake.functions.web import PAGE_KEY, roster_page_url
from rosterlake.games import Games
from rosterlake.model import (
    INFOBOX_FACTION,
    INFOBOX_REGION,
    LISTING_FACTION,
    LISTING_REGION,
    RAGGED_LISTING,
    RECORD_VALUE_COLUMNS,
)
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.name_lists import build_gender_lookup, build_listed_urls
from rosterlake.operators.ordering import number_rows
from rosterlake.operators.pages import field_first_line, field_value
from rosterlake.operators.sizing import fits_one_task
from rosterlake.scratch import materialize
from rosterlake.session import run_concurrently

# Infobox field names for each output column, by layout. Later names are fallbacks, so when a wiki renames a
# field, add the new name here.
INFOBOX_FIELDS = {
    INFOBOX_REGION: {
        "gender": ["gender"],
        "affiliation": ["nation", "birthplace"],
        "release_date": ["releaseDate"],
    },
    INFOBOX_FACTION: {
        "gender": ["gender"],
        "affiliation": ["faction"],
        "release_date": ["releaseDate"],
    },
    LISTING_FACTION: {"affiliation": ["faction"], "release_date": ["release_date"]},
}

# Default labels when the source has none: for a player-selected gender, for any other empty value,
# and for a character missing from the gender list.
ANY_GENDER = "Any"
UNKNOWN = "Unknown"
DEFAULT_GENDER = "Male"

# A record's position in its source: a line of the name list, or a row on one of the numbered listing pages.
SOURCE_ORDER = ("source_no", "listing_url", "row_no")

# A record's lineage: the character page, listing page and manually maintained list line it was derived from.
LINEAGE_COLUMNS = ("page_fetch_id", "listing_fetch_id", "line_id")


def infobox_region(games: Games, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract each listed name's infobox. The player character may lack a gender and has no fallback region field."""
    fields = INFOBOX_FIELDS[INFOBOX_REGION]
    records = _join_listed_pages(
        games,
        lines,
        pages,
        name=F.col("heading"),
        gender=default_if_empty(field_value(*fields["gender"]), ANY_GENDER),
        region=field_value(*fields["affiliation"]),
        player_region=field_value(fields["affiliation"][0]),
        release_date=default_if_empty(
            field_first_line(*fields["release_date"]), UNKNOWN
        ),
    )
    is_player = F.expr("line <=> player_name")
    region = F.when(is_player, F.col("player_region")).otherwise(F.col("region"))
    return games.with_settings(records, "player_name").withColumns(
        {
            "gender": F.coalesce("gender", F.when(is_player, ANY_GENDER)),
            "affiliation": default_if_empty(region, UNKNOWN),
        }
    )


def infobox_faction(games: Games, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract each listed name's infobox, where the faction appears twice: as an emblem caption and as a link."""
    fields = INFOBOX_FIELDS[INFOBOX_FACTION]
    faction = field_value(*fields["affiliation"])
    return _join_listed_pages(
        games,
        lines,
        pages,
        name=F.col("main_title"),
        gender=default_if_empty(field_value(*fields["gender"]), ANY_GENDER),
        affiliation=F.when(faction == "", UNKNOWN).otherwise(first_half(faction)),
        release_date=default_if_empty(
            field_first_line(*fields["release_date"]), UNKNOWN
        ),
    )


def listing_region(games: Games, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract all four values from one roster table. Gender is the second word of a body type such as 'Tall Female'."""
    name = trim(_get_cell(2))
    region = trim(_get_cell(-4))
    return games.with_settings(
        _extract_roster_rows(games, pages, body_no=1), "player_name"
    ).withColumns(
        {
            "name": name,
            "gender": _parse_roster_gender(name, _get_cell(-3)),
            "affiliation": F.when(region == "None", UNKNOWN).otherwise(region),
            "release_date": trim(default_if_empty(_get_cell(-2), UNKNOWN)),
        }
    )


def listing_faction(games: Games, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract names and genders from a roster table and enrich them from each character's page.

    Rows without a matching page are kept. The records also include the page's `url` and `page_gender`.
    """
    fields = INFOBOX_FIELDS[LISTING_FACTION]
    details = _extract_page_values(
        games,
        pages,
        affiliation=field_value(*fields["affiliation"]),
        release_date=field_value(*fields["release_date"]),
        page_gender=field_value("gender"),
    )
    return lookup_join(
        extract_roster_characters(games, pages), details, PAGE_KEY, hot_keys=True
    )


def extract_roster_characters(games: Games, pages: DataFrame) -> DataFrame:
    """Extract rows from rosters that list only `name` and `gender`, adding the `url` of each character's page."""
    name = trim(_get_cell(1))
    return games.with_settings(
        _extract_roster_rows(games, pages, body_no=1), "player_name", "wiki_url"
    ).withColumns(
        {
            "name": name,
            "gender": _parse_roster_gender(name, _get_cell(3)),
            "url": roster_page_url("wiki_url", name),
        }
    )


def ragged_listing(games: Games, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract a roster table whose merged cells shift the region column, looking up genders in the gender list.

    The records also include `gender_defaulted`, which flags names that match neither the list nor the game's marker.
    """
    cell_count = F.size("cells")
    region = (
        F.when(cell_count.isin(5, 6), _get_cell(-1))
        .when(cell_count == 7, _get_cell(-2))
        .otherwise(_get_cell(-3))
    )
    roster = games.with_settings(
        _extract_roster_rows(games, pages, body_no=2), "male_marker"
    ).withColumns(
        {
            "name": single_line(_get_cell(3)),
            "affiliation": single_line(region),
            "release_date": trim(default_if_empty(_get_cell(-1), UNKNOWN)),
        }
    )
    has_male_marker = F.contains("name", "male_marker").eqNullSafe(True)
    resolved_gender = F.when(has_male_marker, "Male").otherwise(F.col("gender"))
    return lookup_join(
        roster,
        build_gender_lookup(games.rows_of(lines)),
        ["game_id", "name"],
        hot_keys=True,
    ).withColumns(
        {
            "gender": F.coalesce(resolved_gender, F.lit(DEFAULT_GENDER)),
            "gender_defaulted": resolved_gender.isNull(),
            "line_id": F.when(~has_male_marker, F.col("line_id")),
        }
    )


class Extractor(NamedTuple):
    extract: Callable[[Games, DataFrame, DataFrame], DataFrame]
    page_parts: tuple[str, ...]


EXTRACTORS = {
    INFOBOX_REGION: Extractor(infobox_region, ("heading", "fields")),
    INFOBOX_FACTION: Extractor(infobox_faction, ("main_title", "fields")),
    LISTING_REGION: Extractor(listing_region, ("table_rows",)),
    LISTING_FACTION: Extractor(listing_faction, ("table_rows", "fields")),
    RAGGED_LISTING: Extractor(ragged_listing, ("table_rows",)),
}


def page_parts(games: Games, layouts: Sequence[str]) -> dict[str, Column]:
    """Map each page part that these layouts' extractors read to a predicate selecting the pages that need it."""
    predicates = {}
    for part in sorted(
        {part for layout in layouts for part in EXTRACTORS[layout].page_parts}
    ):
        matching_games = games.with_layout(
            *(layout for layout in layouts if part in EXTRACTORS[layout].page_parts)
        )
        predicates[part] = matching_games.own_row() & (
            F.isnotnull("listing_no") | (part != "table_rows")
        )
    return predicates


def extract_records(
    games: Games,
    lines: DataFrame,
    pages: DataFrame,
    layouts: Sequence[str],
    columns: Sequence[str] = RECORD_VALUE_COLUMNS,
) -> DataFrame:
    """Run the extractor for each game's layout and number the game's records in source order as `ordinal`."""

    def extract(layout: str) -> DataFrame:
        records = EXTRACTORS[layout].extract(games.with_layout(layout), lines, pages)
        records = records.select(
            [
                name
                for name in records.columns
                if name in ("game_id", *SOURCE_ORDER, *columns)
            ]
        )
        # Row numbering reads a large input twice, so materialize it to avoid recomputing the extractor's joins.
        return records if fits_one_task(records) else materialize(records)

    records_by_layout = run_concurrently(
        games.spark, *(partial(extract, layout) for layout in layouts)
    )
    numbered = number_rows(
        union_all(records_by_layout), ["game_id"], SOURCE_ORDER, "ordinal"
    )
    return numbered.select("game_id", "ordinal", *columns)


def _extract_page_values(games: Games, pages: DataFrame, **exprs: Column) -> DataFrame:
    exprs["page_fetch_id"] = F.col("fetch_id")
    return games.rows_of(pages).select(
        *PAGE_KEY, *(expr.alias(name) for name, expr in exprs.items())
    )


def _join_listed_pages(
    games: Games, lines: DataFrame, pages: DataFrame, **exprs: Column
) -> DataFrame:
    """Inner join each list line to the values extracted from the usable page it references."""
    joined = lookup_join(
        build_listed_urls(lines, games),
        _extract_page_values(games, pages, **exprs),
        PAGE_KEY,
        "inner",
        hot_keys=True,
    )
    return joined.selectExpr(
        "*", "line_id AS source_no", "'' AS listing_url", "0 AS row_no"
    )


def _extract_roster_rows(games: Games, pages: DataFrame, body_no: int) -> DataFrame:
    """Return the rows of table body `body_no` on the games' listing pages."""
    listings = games.rows_of(pages).where("listing_no IS NOT NULL")
    page_columns = (
        "listing_no AS source_no",
        "url AS listing_url",
        "fetch_id AS listing_fetch_id",
    )
    rows = listings.selectExpr("game_id", *page_columns, "inline(table_rows)")
    return rows.where(F.col("body_no") == body_no)


def _get_cell(index: int) -> Column:
    """Return the cell at a 1-based index, counted from the end if negative, or null if out of bounds."""
    return F.try_element_at("cells", F.lit(index))


def _parse_roster_gender(name: Column, cell: Column) -> Column:
    return F.when(name == F.col("player_name"), ANY_GENDER).otherwise(second_word(cell))
