"""Test the crawler with stubbed HTTP responses."""

import io
import time
from datetime import UTC, datetime, timedelta
from email import message_from_string
from itertools import pairwise

from pyspark import TaskContext
from pyspark.sql import functions as F

from rosterlake.model import LISTING_FACTION, LISTING_REGION, PAGE_FETCHES
from rosterlake.plans.crawl import FAILED_FETCHES, route_fetches
from rosterlake.plans.extract import extract_listing_faction
from rosterlake.plans.fetch import (
    fetch_roster_pages,
    fetch_wiki_pages,
    build_name_list_requests,
)
from rosterlake.sources import http_client
from rosterlake.sources.crawler import MIN_REQUEST_DELAY, MAX_REQUEST_DELAY, crawl
from rosterlake.sources.store import Store
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_character_page,
    make_fetch,
    game,
)


def test_crawl_rate_limits_each_site_and_stops_when_blocked(spark, tables, output_dir):
    def fake_fetch(request, not_before):
        status = {"Refused": 429, "Missing": 404, "Silent": None}.get(
            request["url"].rpartition("/")[2], 200
        )
        return http_client.FetchResponse(not_before, status, None)

    names_by_game = {
        1: ["Ada", "Missing", "", "Ada", "Silent"],
        2: ["Bo Lee", "Cy"],
        3: ["Di", "Ed", "Refused", "Fay", "Gil"],
    }
    lines = [
        (game_id, name) for game_id, names in names_by_game.items() for name in names
    ]
    data_dir = tables(
        games=[game(1), game(2, wiki_url="https://wiki1.example/second/"), game(3)],
        list_lines=[(n, *line) for n, line in enumerate(lines)],
    )
    requests_df = build_name_list_requests(Store(spark, data_dir))
    output_store = Store(spark, output_dir)
    fetches = (
        crawl(requests_df, output_store, fake_fetch, make_timestamp(0), wave_size=2)
        .orderBy("fetched_at")
        .collect()
    )

    expected = {
        "wiki1": ["Ada", "Missing", "Silent", "Bo_Lee", "Cy"],
        "wiki3": ["Di", "Ed", "Refused"],
    }
    for site, titles in expected.items():
        site_fetches = [row for row in fetches if site in row.url]
        assert [row.url.rpartition("/")[2] for row in site_fetches] == titles
        assert all(
            MIN_REQUEST_DELAY <= curr.fetched_at - prev.fetched_at <= MAX_REQUEST_DELAY
            for prev, curr in pairwise(site_fetches)
        )

    assert (
        crawl(requests_df, output_store, fake_fetch, make_timestamp(1000)).count() == 8
    )
    assert output_store.read(PAGE_FETCHES).select("fetch_id").distinct().count() == 16


def test_sites_are_fetched_concurrently(spark, tables, output_dir):
    def fake_fetch(request, not_before):
        requested_at = datetime.now(UTC)
        time.sleep(2)
        return http_client.FetchResponse(
            requested_at, 200, str(TaskContext.get().partitionId())
        )

    data_dir = tables(
        games=[game(n) for n in range(20)],
        list_lines=[(n, n, "Ada") for n in range(20)],
    )
    fetches_df = fetch_wiki_pages(spark, data_dir, output_dir, fake_fetch)
    partition_stats = (
        fetches_df.groupBy("reason")
        .agg(F.count("*"), F.max("fetched_at") - F.min("fetched_at"))
        .collect()
    )
    assert sum(site_count for _, site_count, _ in partition_stats) == 20
    assert all(time_span < timedelta(seconds=2) for _, _, time_span in partition_stats)


def test_roster_crawl_fetches_character_pages_unless_blocked_by_site(
    spark, tables, output_dir
):
    roster_html = (
        "<tbody><tr></tr><tr><td>Bo and Cy</td><td></td><td>Tall Male</td></tr></tbody>"
    )
    character_html = make_character_page(
        "Bo & Cy", faction="Guild", release_date="May 2, 2021"
    )

    def fake_fetch(request, not_before):
        title = request["url"].rpartition("/")[2]
        html = {"Roster": roster_html, "Bo_%26_Cy": character_html}.get(title)
        return http_client.FetchResponse(
            not_before, 200 if html else 403, None, html=html
        )

    games = [
        game(1, LISTING_FACTION),
        game(2, LISTING_FACTION),
        game(3, LISTING_REGION),
    ]
    urls = [
        "https://press.example/Roster",
        "https://press.example/2/Roster",
        "https://wiki2.example/Refused",
    ]
    data_dir = tables(
        games=games,
        roster_addresses=[(game_id, 1, url) for game_id, url in enumerate(urls, 1)],
    )
    fetches = (
        fetch_roster_pages(spark, data_dir, output_dir, fake_fetch)
        .toArrow()
        .to_pylist()
    )

    assert sorted(row["url"] for row in fetches) == sorted(
        [*urls, "https://wiki1.example/wiki/Bo_%26_Cy"]
    )
    assert_rows_equal(
        extract_listing_faction(spark, tables(games=games, page_fetches=fetches)),
        [
            (1, 1, "Bo and Cy", "Male", "Guild", "May 2, 2021"),
            (2, 1, "Bo and Cy", "Male", None, None),
        ],
    )


def test_redirects_and_failures_are_returned_as_responses(monkeypatch):
    class FakeRedirectResponse(io.BytesIO):
        status, reason = 301, "Moved"
        headers = message_from_string(
            "Location: /wiki/New\nContent-Type: text/html; charset=latin-1\n"
        )

    def fake_open(request):
        if request.full_url != "https://wiki.example/wiki/%C3%96d_%26_Co":
            raise TimeoutError("timed out")
        return FakeRedirectResponse(b"caf\xe9")

    def fetch_url(url):
        return http_client.fetch_over_http({"url": url}, datetime.now(UTC))[1:]

    assert fetch_url("file:///etc/hostname")[:2] == (
        None,
        "not a web address: file:///etc/hostname",
    )
    monkeypatch.setattr(http_client, "_open", fake_open)
    assert fetch_url("https://wiki.example/wiki/Öd_%26_Co") == (
        301,
        "Moved",
        "https://wiki.example/wiki/New",
        "café",
    )
    assert fetch_url("https://wiki.example/wiki/Slow") == (
        None,
        "timed out",
        None,
        None,
    )


def test_failed_fetches_are_reported_once_with_their_reason(spark, tables, output_dir):
    fetches = [
        make_fetch(1, 1, "A"),
        make_fetch(2, 1, "A", status=403, reason="Forbidden"),
        make_fetch(3, 1, "B", status=None),
    ]
    route_fetches(spark, tables(page_fetches=fetches * 2), output_dir)
    report_df = (
        Store(spark, output_dir)
        .read(FAILED_FETCHES)
        .select("fetch_id", "route", "status", "reason")
    )
    assert_rows_equal(
        report_df, [(2, "blocked", 403, "Forbidden"), (3, "skipped", None, None)]
    )
