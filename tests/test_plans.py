"""Tests for query plan properties that results on small datasets cannot reveal, and for jobs on empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterlake.functions import markup
from rosterlake.jobs import find_jobs
from rosterlake.model import CHARACTER_RECORDS, LISTING_REGION
from rosterlake.operators import ordering
from rosterlake.operators.joins import lookup_join, salted_join
from rosterlake.plans import (
    clean,
    etl,
    extract,
    pages,
    preload,
    quality,
    reports,
    transform,
)
from rosterlake.plans.preload_sql import PRIMARY_KEY_VIOLATIONS
from rosterlake.plans.transform_sql import RELEASED_STAR_FACTS
from rosterlake.scratch import materialize
from rosterlake.session import using_settings
from rosterlake.sources.store import Store
from tests import odd_rows
from tests.support import (
    as_if_large,
    assert_rows_equal,
    make_timestamp,
    to_multiset,
    make_character_page,
    make_fetch,
    game,
    run_sql,
)


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_query_plan


def test_game_filter_prunes_partitions(spark, odd_dir, plan_of):
    assert re.search(
        r"PartitionFilters: \[.*game_id",
        plan_of(clean.clean_faction_records(spark, odd_dir)),
    )


def test_count_scans_only_id_columns(spark, odd_dir, plan_of):
    assert "ReadSchema: struct<game_id:bigint,gender_id:bigint>" in plan_of(
        reports.count_per_gender(spark, odd_dir)
    )


def test_listing_grid_pushes_down_filters_and_does_not_shuffle_html(
    spark, odd_dir, plan_of
):
    with as_if_large():
        plan = plan_of(pages.listing_grid(spark, odd_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(status,200\).*In\(game_id", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "job",
    [reports.newest_per_affiliation, quality.review_sample],
    ids=lambda job: job.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan_of(job(spark, odd_dir)))


def test_shuffle_join_fallback_matches_reference_sql(spark, odd_dir, plan_of):
    with as_if_large(), using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        facts_df = transform.star_build_released(spark, odd_dir)
        assert "Broadcast" not in plan_of(facts_df)
        assert_rows_equal(facts_df, run_sql(odd_dir, RELEASED_STAR_FACTS))


def test_small_batch_prefilters_large_table_with_semi_join(spark, tables, plan_of):
    data_dir = tables(
        character_info=[
            (1, n, f"Extra {n}", 1, 1, date(2021, 5, 2)) for n in range(20_000)
        ],
        staged_facts=[(1, 1, 7), (2, 1, -1), (3, 1, -1), (4, 2, 7), (5, 1, None)],
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        violations_df = preload.primary_key_violations(spark, data_dir)
    assert "BroadcastHashJoin LeftSemi" in plan_of(violations_df)
    assert_rows_equal(violations_df, run_sql(data_dir, PRIMARY_KEY_VIOLATIONS))


@pytest.mark.parametrize(
    "value", ["repeat('x', 100000)", "map(1, array(struct(repeat('x', 100000))))"]
)
def test_highly_compressed_large_lookup_is_not_broadcast(spark, plan_of, value):
    lookup_df = materialize(spark.range(500).selectExpr("id", f"{value} AS text"))
    assert "Broadcast" not in plan_of(lookup_join(spark.range(5), lookup_df, "id"))
    assert "Broadcast" in plan_of(
        lookup_join(spark.range(5), lookup_df.where("id < 5"), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 1, IF(id % 3 = 1, NULL, id % 50)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            max(to_multiset(joined_df.select(F.spark_partition_id())).values())
            < 0.6 * joined_df.count()
        )


def test_extraction_skips_stale_blocked_and_unneeded_html(spark, tables, monkeypatch):
    def fake_heading(html):
        if "unwanted" in html:
            raise ValueError(html)
        return "read"

    monkeypatch.setitem(markup.EXTRACTORS, "heading", (fake_heading, "string"))
    bodies = [
        (1, "unwanted"),
        (1, make_character_page("Ada")),
        (2, "unwanted"),
        (3, "unwanted"),
    ]
    fetches = [
        make_fetch(n, game_id, "Ada", html=html)
        for n, (game_id, html) in enumerate(bodies)
    ]
    data_dir = tables(
        games=[game(1), game(2), game(3, LISTING_REGION)],
        list_lines=[(1, 1, "Ada"), (2, 2, "Ada")],
        page_fetches=[*fetches, make_fetch(9, 2, "Bo", status=403)],
    )
    assert_rows_equal(
        extract.Extraction(Store(spark, data_dir)).records(["name"]), [(1, 1, "read")]
    )


def test_pages_are_not_reshuffled_after_parsing(spark, tables, plan_of, monkeypatch):
    fetches = [
        make_fetch(n, 1, "Ada", html=make_character_page(name))
        for n, name in enumerate(["Old", "Ada"])
    ]
    current_pages = extract.Extraction(
        Store(spark, tables(games=[game(1)], page_fetches=fetches * 3))
    ).pages
    plans = []
    monkeypatch.setattr(
        "rosterlake.operators.pages.materialize",
        lambda df: plans.append(plan_of(df)) or df,
    )
    with as_if_large(), using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows_equal(
            current_pages.usable("heading").select("fetch_id", "heading"), [(1, "Ada")]
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans[0])
    assert len(shuffle_inputs) == 2 and not any(
        "heading" in columns for columns in shuffle_inputs
    )


def test_pipeline_parses_dates_once_for_all_staged_tables(
    spark, tables, output_dir, plan_of, monkeypatch
):
    page = make_fetch(1, 1, "Ada", html=make_character_page("Ada"))
    data_dir = tables(games=[game(1)], list_lines=[(1, 1, "Ada")], page_fetches=[page])
    pipeline = etl.EtlPipeline(Store(spark, data_dir), Store(spark, output_dir))
    staged_dfs = []
    monkeypatch.setattr(
        etl,
        "stage_stars",
        lambda output, validated_df, *args: staged_dfs.append(validated_df),
    )
    for task in (pipeline.extract, pipeline.clean, pipeline.transform):
        task()
    assert_rows_equal(
        staged_dfs[0].select("name", "release_date", "verdict"),
        [("Ada", date(2021, 5, 2), "accepted")],
    )
    assert "MMMM d, yyyy" not in plan_of(staged_dfs[0])


def test_star_build_shuffles_and_materializes_records_once(
    spark, odd_dir, plan_of, monkeypatch
):
    plans = []
    for module in (ordering, transform):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(plan_of(df)) or materialize(df),
        )
    source = Store(spark, odd_dir)
    with as_if_large():
        transform.numbered_records(source, source.games().with_layout(LISTING_REGION))
    assert [len(re.findall(r"\) Exchange\n", plan)) for plan in plans] == [1]


def test_hot_keys_are_deduplicated_before_row_numbering(spark, tables):
    records = [
        (n, 1, "Ada", "Female", "North", "May 2, 2021", make_timestamp(0))
        for n in [1, 2, 2] + [3] * 50_000
    ]
    records_df = Store(spark, tables(character_records=records)).read(CHARACTER_RECORDS)
    assert_rows_equal(
        ordering.deduplicate_hot_keys(records_df, "record_id").select("record_id"),
        [(1,), (2,), (2,), (3,)],
    )


def test_all_jobs_run_on_empty_tables(spark, tables):
    data_dir = tables(games=odd_rows.GAMES)
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, data_dir).collect(), job)
            for name, job in find_jobs().items()
        }
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}
