"""Detect drift in wiki page layouts and infer the new locations of extracted values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.dates import date_form, utc_week_start
from rosterlake.functions.text import cut_after_year, drop_remark
from rosterlake.functions.web import (
    FETCH_ORDER,
    PAGE_KEY,
    has_page_content,
    extract_page_title,
)
from rosterlake.games import Games
from rosterlake.model import (
    INFOBOX_FACTION,
    INFOBOX_REGION,
    LISTING_FACTION,
    PAGE_FETCHES,
)
from rosterlake.operators.extractors import INFOBOX_FIELDS
from rosterlake.operators.joins import last_per_key
from rosterlake.operators.pages import parse_page_parts
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store

# The locations that each layout's extractor reads on a character page, including fallbacks. A location (the `place`
# column) is an infobox field or, in angle brackets, one of the two titles.
_HEADING = "<heading>"
_MAIN_TITLE = "<main_title>"
FIELD_LOCATIONS = {
    INFOBOX_REGION: {"name": [_HEADING], **INFOBOX_FIELDS[INFOBOX_REGION]},
    INFOBOX_FACTION: {"name": [_MAIN_TITLE], **INFOBOX_FIELDS[INFOBOX_FACTION]},
    LISTING_FACTION: INFOBOX_FIELDS[LISTING_FACTION],
}

# A location is proposed only if more than this share of its values match the failing rule's known value patterns.
_MIN_CONFIDENCE = 0.5

_RULE_KEY = ["game_id", "column_name"]


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of fetched character pages missing each field the extractor needs, per game and UTC week.

    `drifted` is true when the share exceeds half. An empty field or a fallback field counts as present.
    """
    source = Store(spark, data_dir)
    games = source.games().with_layout(*FIELD_LOCATIONS)
    pages = _read_character_pages(source, games, "fields").select(
        "fetch_id",
        "game_id",
        utc_week_start("fetched_at").alias("week_start"),
        F.map_keys("fields").alias("present"),
    )
    return (
        _with_rules(pages.distinct(), games)
        .where("column_name != 'name'")
        .groupBy("game_id", "week_start", F.col("places")[0].alias("field"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~F.arrays_overlap("present", "places")).alias("missing"),
        )
        .selectExpr(
            "*",
            "missing / fetches AS missing_share",
            "2 * missing > fetches AS drifted",
        )
    )


def learn_extraction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages where each extraction rule finds nothing and propose a new location, per game and column.

    Value patterns are learned from the pages where a rule works. On the other pages, every location that no rule reads
    is compared with those patterns, and the one with the most matches is proposed. `confidence` is the matching share
    of its values, `recovered_pages` the number of broken pages that have it, and `proposed_since` their earliest fetch
    time. To adopt a proposed field, add it to `INFOBOX_FIELDS`.
    """
    source = Store(spark, data_dir)
    games = source.games().with_layout(*FIELD_LOCATIONS)
    pages = _read_character_pages(source, games, "heading", "main_title", "fields")
    page_rules = _with_rules(
        materialize(_extract_location_features(pages, games)), games
    )
    page_rules = page_rules.withColumn(
        "broken", ~F.arrays_overlap("looks.place", "places")
    )
    rule_stats = page_rules.groupBy(
        *_RULE_KEY, F.array_join("places", " or ").alias("current_rule")
    ).agg(F.count("*").alias("pages"), F.count_if("broken").alias("broken_pages"))
    proposals = last_per_key(
        _find_candidate_locations(page_rules),
        _RULE_KEY,
        ["familiar_pages", "proposed_rule"],
    )
    return rule_stats.join(proposals, _RULE_KEY, "left").drop("familiar_pages")


def _find_candidate_locations(page_rules: DataFrame) -> DataFrame:
    """For each rule, find unused locations on its broken pages whose values mostly match its known patterns."""
    features = page_rules.select("*", F.inline("looks"))
    known_patterns = features.where("array_contains(places, place)").selectExpr(
        *_RULE_KEY, "look", "true AS familiar"
    )
    return (
        features.where("broken AND NOT array_contains(places_in_use, place)")
        .groupBy(*_RULE_KEY, "place", "look")
        .agg(F.count("*").alias("pages"), F.min("fetched_at").alias("since"))
        .join(known_patterns.distinct(), [*_RULE_KEY, "look"], "left")
        .groupBy(*_RULE_KEY, F.col("place").alias("proposed_rule"))
        .agg(
            F.sum("pages").alias("recovered_pages"),
            F.sum(F.expr("IF(familiar, pages, 0)")).alias("familiar_pages"),
            F.min("since").alias("proposed_since"),
        )
        .withColumn("confidence", F.expr("familiar_pages / recovered_pages"))
        .where(F.col("confidence") > _MIN_CONFIDENCE)
    )


def _extract_location_features(pages: DataFrame, games: Games) -> DataFrame:
    """Return one row per fetch, with `looks` holding every location on the page and its value pattern.

    Labels repeat verbatim across pages. Names and dates do not, so names are matched by URL and dates by format.
    """

    def build_feature(entry: Column) -> Column:
        text = entry["text"]
        title = F.when(text == F.col("url_title"), "<title of the page>")
        date = F.concat(
            F.lit("<date> "),
            F.coalesce(date_form(cut_after_year(text)), date_form(drop_remark(text))),
        )
        return F.struct(
            entry["place"].alias("place"),
            F.coalesce(title, date, drop_remark(text)).alias("look"),
        )

    locations = F.expr(f"""
        filter(
            array(('{_HEADING}' AS place, heading AS text), ('{_MAIN_TITLE}' AS place, main_title AS text))
                || transform(map_entries(fields), field -> (field.key AS place, field.value.value AS text)),
            found -> found.text IS NOT NULL)""")
    with_title = games.with_settings(pages, "wiki_url").withColumn(
        "url_title", extract_page_title("wiki_url", "url")
    )
    return with_title.select(
        "fetch_id",
        "game_id",
        "fetched_at",
        F.transform(locations, build_feature).alias("looks"),
    ).distinct()


def _read_character_pages(source: Store, games: Games, *parts: str) -> DataFrame:
    """Read and parse every fetched character page of `games`, including duplicate rows."""
    fetches = games.rows_of(source.read(PAGE_FETCHES)).where(
        has_page_content() & F.isnull("listing_no")
    )
    return parse_page_parts(fetches.select(*PAGE_KEY, *FETCH_ORDER, "html"), *parts)


def _with_rules(pages: DataFrame, games: Games) -> DataFrame:
    """Explode each page into one row per extracted column, with its `places` and the `places_in_use` by all columns."""

    def build_layout_rules(layout: str) -> Column:
        rules = (
            F.struct(
                F.lit(column).alias("column_name"), F.lit(locations).alias("places")
            )
            for column, locations in FIELD_LOCATIONS[layout].items()
        )
        return F.when(games.with_layout(layout).own_row(), F.array(*rules))

    with_rules = pages.withColumn(
        "rules", F.coalesce(*map(build_layout_rules, FIELD_LOCATIONS))
    )
    return with_rules.select(
        *pages.columns,
        F.flatten("rules.places").alias("places_in_use"),
        F.inline("rules"),
    )
