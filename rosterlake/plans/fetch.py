"""Populate the crawl log over HTTP. Requests to a site are 5 to 15 seconds apart and stop once one is blocked."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.web import PAGE_KEY, is_blocked, extract_host
from rosterlake.model import (
    LIST_LINES,
    LISTING_FACTION,
    NAME_LIST_LAYOUTS,
    ROSTER_ADDRESSES,
)
from rosterlake.operators.extractors import extract_roster_characters
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.name_lists import listed_pages
from rosterlake.operators.pages import build_current_pages
from rosterlake.sources.crawler import Fetcher, crawl, schedule_requests
from rosterlake.sources.http_client import fetch_over_http
from rosterlake.sources.store import Store


def fetch_wiki_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetch: Fetcher = fetch_over_http,
) -> DataFrame:
    """Fetch every page on the name lists, append the responses to the crawl log in `output_dir`, and return them."""
    requests = build_name_list_requests(Store(spark, data_dir))
    return crawl(
        requests, Store.for_output(spark, output_dir), fetch, datetime.now(UTC)
    )


def fetch_roster_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetch: Fetcher = fetch_over_http,
) -> DataFrame:
    """Fetch the pages in `roster_addresses`, then the character pages needed to enrich those rosters.

    Like `fetch_wiki_pages`, this appends the responses to the crawl log in `output_dir` and returns them.
    """
    source = Store(spark, data_dir)
    output = Store.for_output(spark, output_dir)
    games = source.games()
    requests = schedule_requests(
        games.rows_of(source.read(ROSTER_ADDRESSES)), ["listing_no", *PAGE_KEY]
    )
    rosters = crawl(requests, output, fetch, datetime.now(UTC))

    pages = build_current_pages(rosters, games.with_layout(LISTING_FACTION))
    characters = (
        extract_roster_characters(pages.open_games, pages.usable("table_rows"))
        .select(*PAGE_KEY)
        .distinct()
    )
    blocked_sites = rosters.where(is_blocked()).select(
        extract_host("url").alias("site")
    )
    requests = lookup_join(
        schedule_requests(characters, PAGE_KEY), blocked_sites, "site", "left_anti"
    )
    return rosters.unionByName(crawl(requests, output, fetch, datetime.now(UTC)))


def build_name_list_requests(source: Store) -> DataFrame:
    """Build one request per page on the name lists, in list order."""
    pages = listed_pages(
        source.read(LIST_LINES), source.games().with_layout(*NAME_LIST_LAYOUTS)
    )
    return schedule_requests(pages, ["first_line_id"])
