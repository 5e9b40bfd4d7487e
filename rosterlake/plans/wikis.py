"""Track wiki changes: characters missing from the name lists, and field values that change between crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.web import (
    FETCH_ORDER,
    PAGE_KEY,
    has_page_content,
    link_target,
    extract_page_title,
)
from rosterlake.model import LIST_LINES, NAME_LIST_LAYOUTS, PAGE_FETCHES, Table
from rosterlake.operators.extractors import INFOBOX_FIELDS
from rosterlake.operators.graphs import breadth_first_search
from rosterlake.operators.history import build_field_history
from rosterlake.operators.joins import union_all
from rosterlake.operators.name_lists import listed_pages
from rosterlake.operators.ordering import number_rows
from rosterlake.operators.pages import (
    build_current_pages,
    field_value,
    parse_page_parts,
)
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store
from rosterlake.sources.text_files import write_name_lists

FIELD_HISTORY = Table(
    "infobox_field_history",
    "game_id bigint, url string, field string, version_no int, value string, valid_from timestamp, "
    "valid_to timestamp, fetches bigint",
)


def refresh_name_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a line for each fetched character page missing from the name lists, and return the new lines.

    The lists are written as text under `name_lists`, with the existing lines first and unchanged. A character page is
    one whose infobox has a release date field.
    """
    source = Store(spark, data_dir)
    games = source.games().with_layout(*NAME_LIST_LAYOUTS)
    lines = games.rows_of(source.read(LIST_LINES))
    date_fields = {
        field
        for layout in NAME_LIST_LAYOUTS
        for field in INFOBOX_FIELDS[layout]["release_date"]
    }
    pages = build_current_pages(source.read(PAGE_FETCHES), games).usable("fields")
    unlisted = (
        games.with_settings(pages, "wiki_url")
        .where(F.isnull("listing_no") & field_value(*date_fields).isNotNull())
        .select(*PAGE_KEY, extract_page_title("wiki_url", "url").alias("line"))
        .where("line != ''")
        .join(listed_pages(lines, games), list(PAGE_KEY), "left_anti")
    )
    # Existing lines have a null url, so they sort first.
    refreshed = number_rows(
        union_all([lines, materialize(unlisted)]),
        ["game_id"],
        ["url", "line_id"],
        "line_no",
    )
    write_name_lists(
        refreshed, f"{Store.for_output(spark, output_dir).root}/name_lists"
    )
    return refreshed.where("url IS NOT NULL").select(
        "game_id", "url", "line", "line_no"
    )


def discover_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlisted pages reachable by links from listed pages, with their shortest-path distance.

    `usable` indicates whether the crawl already has a current copy.
    """
    source = Store(spark, data_dir)
    games = source.games().with_layout(*NAME_LIST_LAYOUTS)
    pages = build_current_pages(source.read(PAGE_FETCHES), games).usable("links")
    target = link_target("wiki_url", F.col("href"))
    edges = (
        games.with_settings(pages, "wiki_url")
        .withColumn("href", F.explode("links"))
        .select("game_id", F.col("url").alias("source"), target.alias("target"))
        .where("target IS NOT NULL")
    )
    seed_nodes = listed_pages(source.read(LIST_LINES), games).withColumnRenamed(
        "url", "node"
    )
    reachable = breadth_first_search(seed_nodes, edges).withColumnRenamed("node", "url")
    return reachable.join(
        pages.selectExpr(*PAGE_KEY, "true AS usable"), list(PAGE_KEY), "left"
    ).fillna(False)


def infobox_field_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every infobox field.

    A version is valid from the first fetch that contains its value until the next fetch that does not. Fetches with no
    fields, such as errors and empty pages, neither open nor close a version.
    """
    fetches = (
        Store(spark, data_dir)
        .read(PAGE_FETCHES)
        .where(has_page_content())
        .select(*PAGE_KEY, *FETCH_ORDER, "html")
    )
    snapshots = (
        parse_page_parts(fetches, "fields")
        .where("size(fields) > 0")
        .selectExpr(
            *PAGE_KEY,
            *FETCH_ORDER,
            "map_from_arrays(map_keys(fields), map_values(fields).value) AS shown",
        )
        .dropDuplicates(["fetch_id"])
    )
    return Store.for_output(spark, output_dir).overwrite(
        FIELD_HISTORY, build_field_history(snapshots)
    )
