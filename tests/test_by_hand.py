"""Test jobs on small synthetic datasets against manually computed results."""

from datetime import date

import pytest

from rosterlake.model import LISTING_FACTION, RAGGED_LISTING
from rosterlake.plans import clean, crawl, preload, repairs, reports, transform
from rosterlake.plans.refresh import detect_roster_changes
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_fetch,
    game,
    write_tables,
)

RELEASE_DATE = date(2021, 5, 2)
WIKI_BASE_URL = "https://wiki1.example/wiki/"


def test_star_build_allocates_surrogate_keys_for_rejected_records_and_their_labels(
    spark, tables
):
    records = [
        (50, 1, "Ada", "Male", "north", "May 2, 2021"),
        (10, 1, "Ada", "Female", "South", "May 2, 2021"),
        (10, 1, "Ada", "Female", "South", "May 2, 2021"),
        (30, 1, "Bo", "Any", "", "May 2, 2021"),
        (20, 2, "Cy", "Male", "Guild (old)", "May 2, 2021 in beta"),
        (40, 3, "Di", "Male", "West", "2-May-21"),
    ]
    data_dir = tables(
        games=[game(1), game(2, LISTING_FACTION), game(3, RAGGED_LISTING)],
        character_records=records,
    )
    assert_rows_equal(
        transform.star_build(spark, data_dir),
        [
            (1, 1, "Ada", 2, "Female", 1, "South", RELEASE_DATE),
            (1, 3, "Ada", 3, "Male", 2, "north", RELEASE_DATE),
            (2, 1, "Cy", 1, "Male", 1, "Guild", RELEASE_DATE),
        ],
    )


def test_validation_reports_first_failed_check(spark, tables):
    cases = [
        (1, "Ada", "Unknown", "None", "May 2, 2021", "accepted"),
        (1, "", None, None, None, "no_name"),
        (1, "Ada", "", None, None, "no_gender"),
        (1, "Ada", "Any", None, None, "no_affiliation"),
        (1, "Ada", "Any", "North", "2-May-21", "bad_date"),
        (1, "Ada", "Any", "North", "TBA", "bad_date"),
        (2, "Stop", "Any", "North", "2 May 2021", "accepted"),
        (2, "Ada", "Any", "North", "May 2, 2021", "bad_date"),
        (2, None, None, None, "TBA (soon)", "unreleased"),
    ]
    records = [(n, *case[:-1]) for n, case in enumerate(cases)]
    data_dir = tables(
        games=[game(1), game(2, RAGGED_LISTING, stop_name="Stop")],
        character_records=records,
    )
    verdicts_df = clean.validate_records(spark, data_dir).select("record_id", "verdict")
    assert_rows_equal(verdicts_df, enumerate(case[-1] for case in cases))


def test_change_detection_compares_latest_valid_record_with_first_fact(spark, tables):
    facts = [(5, "Ada", 1), (6, "Ada", 9), (7, "Bo", 9), (8, "Cy", 1)]
    data_dir = tables(
        games=[game(1)],
        gender_dim=[(1, 1, "Female")],
        affiliation_dim=[(1, 1, "North")],
        character_info=[(1, *fact, 1, RELEASE_DATE) for fact in facts],
        character_records=[
            (1, 1, "Ada", "Female", "North", "May 2, 2021", make_timestamp(9)),
            (2, 1, "Ada", "Male", "North", "May 2, 2021", make_timestamp(1)),
            (3, 1, "Bo", "Female", "North", "May 3, 2021", make_timestamp(1)),
            (4, 1, "Cy", "Female", "North", "some day", make_timestamp(1)),
            (5, 1, "cy", "Female", "North", "May 2, 2021", make_timestamp(1)),
        ],
    )
    assert_rows_equal(
        detect_roster_changes(spark, data_dir),
        [
            (1, "Ada", "unchanged", 1, 5, None),
            (1, "Bo", "changed", 3, 7, "gender,release_date"),
            (1, "Cy", "missing", None, 8, None),
            (1, "cy", "new", 5, None, None),
        ],
    )


def test_300_second_gap_continues_session_and_5_second_gap_meets_rate_limit(
    spark, tables
):
    offsets = [0, 5, 9.999999, 309.999999, 610, 610]
    fetches = [
        make_fetch(n, 1, "A", seconds, status=429 if n == 1 else 200)
        for n, seconds in enumerate(offsets)
    ]
    sessions_df = crawl.crawl_sessions(spark, tables(page_fetches=fetches * 2))
    assert_rows_equal(
        sessions_df,
        [
            (1, 1, make_timestamp(0), make_timestamp(309.999999), 4, 1, 1),
            (1, 2, make_timestamp(610), make_timestamp(610), 2, 1, 0),
        ],
    )


def test_blocked_fetches_recover_at_next_successful_fetch(spark, tables):
    fetches = [
        make_fetch(n, 1, "A", 1.5 * n, status=status)
        for n, status in enumerate([200, 403, 429, 500, 200, 200, 403])
    ]
    recoveries_df = crawl.block_recovery_times(
        spark, tables(page_fetches=[*fetches, *fetches, make_fetch(9, 1, "B", 99)])
    )
    assert_rows_equal(
        recoveries_df, [(1, 1, 4, 4.5, 3), (2, 1, 4, 3.0, 2), (6, 1, None, None, None)]
    )


def test_refetch_worklist_counts_failures_since_last_successful_fetch(spark, tables):
    statuses_by_title = {
        "Good": [500, 200],
        "Blocked": [404, 200, 500, 429],
        "Moved": [301],
        "Lost": [404],
        "Silent": [None],
    }
    attempts = [
        (title, status)
        for title, statuses in statuses_by_title.items()
        for status in statuses
    ]
    fetches = [
        make_fetch(n, 1, title, status=status, html="body")
        for n, (title, status) in enumerate(attempts)
    ]
    lines = [*statuses_by_title, "Empty", "Never Seen", "", "Lost"]
    data_dir = tables(
        games=[game(1)],
        list_lines=[(n, 1, line) for n, line in enumerate(lines)],
        page_fetches=[*fetches, *fetches, make_fetch(99, 1, "Empty", html="")],
    )
    assert_rows_equal(
        crawl.refetch_worklist(spark, data_dir),
        [
            (1, f"{WIKI_BASE_URL}Blocked", "blocked", 2, 1),
            (1, f"{WIKI_BASE_URL}Moved", "moved", 1, 2),
            (1, f"{WIKI_BASE_URL}Lost", "not_found", 1, 3),
            (1, f"{WIKI_BASE_URL}Silent", "error", 1, 4),
            (1, f"{WIKI_BASE_URL}Empty", "empty", 1, 5),
            (1, f"{WIKI_BASE_URL}Never_Seen", "never_fetched", 0, 6),
        ],
    )


def test_list_repairs_use_redirect_or_normalized_spelling(spark, tables):
    fetches = [
        make_fetch(1, 1, "Ada_Lee"),
        make_fetch(2, 1, "Old", status=301, redirect_url=f"{WIKI_BASE_URL}Ada_Lee"),
    ]
    lines = [
        (n, 1, line) for n, line in enumerate(["Ada Lee", "Old", " ada  lee", "Nobody"])
    ]
    repairs_df = repairs.suggest_list_repairs(
        spark, tables(games=[game(1)], list_lines=lines, page_fetches=fetches)
    )
    assert_rows_equal(
        repairs_df,
        [(1, 1, "Old", "Ada Lee", "moved"), (2, 1, " ada  lee", "Ada Lee", "spelling")],
    )


def test_unparseable_dates_are_grouped_by_pattern(spark, tables):
    date_strings = [
        "Sept 5, 2023",
        "February 30, 2021",
        "May 2, 2021 (beta)",
        "May 2, 2021",
        "TBA",
        None,
    ]
    data_dir = tables(
        character_records=[
            (n, 1, None, None, None, text) for n, text in enumerate(date_strings)
        ]
    )
    patterns_df = repairs.unreadable_date_shapes(spark, data_dir)
    assert_rows_equal(
        patterns_df,
        [
            (1, "a 9, 9", 2, 0, date_strings[0]),
            (1, "a 9, 9 (a)", 1, 1, date_strings[2]),
        ],
    )


@pytest.fixture(scope="module")
def warehouse_dir(tmp_path_factory):
    """Create a warehouse with star schemas for two games, staged rows for the first, and an empty third game."""
    return write_tables(
        tmp_path_factory.mktemp("warehouse"),
        games=[game(1), game(2, LISTING_FACTION), game(3, database_name="idle")],
        gender_dim=[(1, 1, "Female"), (1, 2, "Male"), (2, 1, None)],
        affiliation_dim=[
            (1, 1, "North"),
            (1, 2, "Unused"),
            (2, 1, "Guild"),
            (2, 2, "Guild"),
        ],
        character_info=[
            (1, 1, "Ada", 1, 1, date(2020, 11, 30)),
            (1, 2, "Bo", 2, 1, date(2021, 1, 9)),
            (1, 3, "Cy", 1, 1, date(2021, 1, 19)),
            (1, 4, "Cy", 7, 1, date(2021, 1, 19)),
            (2, 1, "Bo", 1, 1, RELEASE_DATE),
            (2, 2, "ada", 1, 2, RELEASE_DATE),
        ],
        staged_genders=[(1, 1, 5, "Male"), (2, 1, 5, "Other"), (3, 1, None, "Any")],
        staged_affiliations=[(1, 1, 2, "North"), (2, 2, 8, "Elsewhere")],
        staged_facts=[
            (1, 1, 4, "Di", 5, 2, "2021-05-02"),
            (2, 1, None, "", 6, 8, None),
            (3, 1, None, None, None, 2, ""),
        ],
    )


EXPECTED_WAREHOUSE_RESULTS = {
    preload.primary_key_violations: [
        ("gender_dim", 1, 5, 2, 1, False),
        ("affiliation_dim", 1, 2, 1, 1, True),
        ("character_info", 1, 4, 1, 1, True),
    ],
    preload.not_null_report: [
        (1, "character_id", 3, 2, 2),
        (1, "name", 3, 1, 3),
        (1, "gender_id", 3, 1, 3),
        (1, "affiliation_id", 3, 0, None),
        (1, "release_date", 3, 1, 2),
    ],
    preload.foreign_key_orphans: [
        (2, "gender", 1, None, 6),
        (2, "affiliation", 1, None, 8),
    ],
    repairs.translate_staged_ids: [
        (1, 1, 4, "Di", 2, 1, "2021-05-02", True),
        (2, 1, None, "", None, None, None, False),
        (3, 1, None, None, None, 1, "", False),
    ],
    reports.count_characters: [
        (1, "studio", "game_1", 4),
        (2, "studio", "game_2", 2),
        (3, "idle", "game_3", 0),
    ],
    reports.count_per_gender: [(1, 1, "Female", 2), (1, 2, "Male", 1), (2, 1, None, 2)],
    reports.count_per_affiliation: [
        (1, 1, "region", "North", 4, 1),
        (2, 1, "faction", "Guild", 1, 1),
        (2, 2, "faction", "Guild", 1, 1),
    ],
    reports.affiliation_gender_crosstab: [
        (1, 1, "North", 2, 1, 0, 0, 1, 4),
        (1, 2, "Unused", 0, 0, 0, 0, 0, 0),
        (2, 1, "Guild", 0, 0, 0, 0, 1, 1),
        (2, 2, "Guild", 0, 0, 0, 0, 1, 1),
    ],
    reports.gender_share_by_year: [
        (1, 2020, "Female", 1, 1.0, None),
        (1, 2021, "Female", 1, 1 / 3, 1.0),
        (1, 2021, "Male", 1, 1 / 3, 0.0),
        (1, 2021, "Unknown", 1, 1 / 3, 0.0),
        (2, 2021, "Unknown", 2, 1.0, None),
    ],
    reports.roster_growth_by_month: [
        (1, date(2020, 11, 1), 1, 1, 1),
        (1, date(2020, 12, 1), 0, 1, 1),
        (1, date(2021, 1, 1), 3, 4, 4),
        (2, date(2021, 5, 1), 2, 2, 2),
    ],
    reports.roster_rollup: [
        ("game", "1", 4, 3, date(2020, 11, 30), date(2021, 1, 19)),
        ("game", "2", 2, 2, RELEASE_DATE, RELEASE_DATE),
        ("database", "studio", 6, 4, date(2020, 11, 30), RELEASE_DATE),
        ("all", "all", 6, 4, date(2020, 11, 30), RELEASE_DATE),
    ],
    reports.release_cadence: [
        (1, 3, 25.0, 25.0, 40, date(2020, 11, 30)),
        (2, 1, None, None, None, None),
    ],
    reports.newest_per_affiliation: [
        (1, 1, 1, "North", 4, "Cy", date(2021, 1, 19)),
        (1, 1, 2, "North", 3, "Cy", date(2021, 1, 19)),
        (1, 1, 3, "North", 2, "Bo", date(2021, 1, 9)),
        (2, 1, 1, "Guild", 1, "Bo", RELEASE_DATE),
        (2, 2, 1, "Guild", 2, "ada", RELEASE_DATE),
    ],
    reports.shared_names_between_games: [(1, 2, 1, 2, 1, 0.25, "Bo")],
}


@pytest.mark.parametrize(
    "job", EXPECTED_WAREHOUSE_RESULTS, ids=lambda job: job.__name__
)
def test_checks_and_reports_on_small_warehouse(spark, warehouse_dir, job):
    assert_rows_equal(job(spark, warehouse_dir), EXPECTED_WAREHOUSE_RESULTS[job])
