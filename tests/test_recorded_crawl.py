"""Test that crawling recorded responses matches a sequential loop over each game's name list."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rosterlake.functions.web import PAGE_KEY
from rosterlake.model import PAGE_FETCHES
from rosterlake.operators.pages import latest_fetches
from rosterlake.plans.fetch import build_name_list_requests
from rosterlake.sources.crawler import crawl
from rosterlake.sources.http_client import FetchResponse
from rosterlake.sources.store import Store
from tests.brute_force import ReferenceModel
from tests.support import make_timestamp


def replay_recorded_crawl(spark, data_dir):
    """Run the crawler without delays, serving each page's latest recorded fetch or a synthetic 404."""

    def fake_fetch(request, not_before):
        return FetchResponse(
            not_before,
            **(request["recorded"] or {"status": 404, "reason": "Not Found"}),
        )

    source = Store(spark, data_dir)
    latest_df = latest_fetches(
        source.read(PAGE_FETCHES), "reason", "redirect_url", "html"
    )
    recorded_df = latest_df.select(
        *PAGE_KEY,
        F.struct("status", "reason", "redirect_url", "html").alias("recorded"),
    )
    requests_df = build_name_list_requests(source).join(
        recorded_df, list(PAGE_KEY), "left"
    )
    return crawl(
        requests_df,
        Store.for_output(spark, None),
        fake_fetch,
        make_timestamp(10**8),
        20_000,
    )


def expected_visits(reference, game):
    for url in dict.fromkeys(url for line, url in reference.listed(game) if line):
        recorded = reference.latest[game.game_id].get(url)
        yield (url, recorded.status, recorded.html) if recorded else (url, 404, None)
        if recorded and recorded.status in (403, 429):
            return


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_requests_listed_pages_in_order_until_blocked(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference = ReferenceModel(data_dir)
    fetch_log = replay_recorded_crawl(spark, data_dir).orderBy("fetched_at").collect()
    assert len(fetch_log) == len({row.fetch_id for row in fetch_log}) > 0
    for game in reference.with_layout("infobox"):
        visits = [row for row in fetch_log if row.game_id == game.game_id]
        assert [(row.url, row.status, row.html) for row in visits] == list(
            expected_visits(reference, game)
        )
        assert all(
            5 <= (current.fetched_at - previous.fetched_at).total_seconds() <= 15
            for previous, current in pairwise(visits)
        )
