"""Tests for the warehouse state after loads and merges, including reruns and failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterlake.model import LOAD_ORDER, LOADED_TABLES, REJECTED_RECORDS
from rosterlake.operators.star import denormalize_facts
from rosterlake.plans import refresh
from rosterlake.sources.store import Store
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    to_multiset,
    list_parquet_files,
    game,
)

RELEASE_DATE = date(2021, 5, 2)


@pytest.fixture
def loaded_dir(tables):
    """Create tables where Cy's gender_id is an orphaned foreign key equal to the next gender ID to be assigned."""
    records = [
        ("Ada", "Female", "South"),
        ("Bo", "Male", "North"),
        ("Cy", "Male", "North"),
        ("", "Other", "North"),
    ]
    return tables(
        games=[game(1), game(2)],
        gender_dim=[(1, 4, "Female"), (2, 1, "Male")],
        affiliation_dim=[(1, 9, "North"), (2, 1, "West")],
        character_info=[
            (1, 30, "Ada", 4, 9, RELEASE_DATE),
            (1, 20, "Cy", 5, 9, RELEASE_DATE),
            (2, 1, "Di", 1, 1, RELEASE_DATE),
        ],
        character_records=[
            (n, 1, *values, "May 2, 2021", make_timestamp(n))
            for n, values in enumerate(records)
        ],
    )


def read_loaded_tables(warehouse):
    return [to_multiset(warehouse.read(table)) for table in LOADED_TABLES]


def test_upsert_rewrites_only_changed_id_block_partition(spark, tables, output_dir):
    data_dir = tables(
        games=[game(1)],
        gender_dim=[(1, 1, "Female")],
        affiliation_dim=[(1, 1, "North")],
        character_info=[
            (1, n * 10**6, name, 1, 1, RELEASE_DATE)
            for n, name in enumerate(["Ada", "Bo", "Cy"])
        ],
        character_records=[
            (1, 1, "Bo", "Female", "North", "May 3, 2021", make_timestamp(0))
        ],
    )
    Store(spark, output_dir).copy_absent(Store(spark, data_dir), *LOADED_TABLES)
    files_before = list_parquet_files(output_dir, "character_info")
    actions_df = refresh.upsert_characters(spark, data_dir, output_dir).select(
        "name", "action"
    )
    assert_rows_equal(actions_df, [("Ada", "kept"), ("Bo", "updated"), ("Cy", "kept")])
    assert {
        file.parent.name
        for file in files_before ^ list_parquet_files(output_dir, "character_info")
    } == {"id_block=1"}


def test_dimension_and_fact_deduplication_is_idempotent(spark, tables, output_dir):
    large_id = 2**40
    facts = [
        (1, "Ada", 2, 1),
        (large_id, "Ada", 1, 1),
        (3, "Ada", 3, 1),
        (4, "Bo", 9, 2),
        (5, "Bo", 9, 3),
    ]
    data_dir = tables(
        gender_dim=[
            (1, 1, "Female\u00a0"),
            (1, 2, "Female"),
            (1, 3, "female"),
            (2, 2, "Female"),
        ],
        affiliation_dim=[(1, 1, "North"), (1, 2, None), (1, 3, None)],
        character_info=[(1, *fact, RELEASE_DATE) for fact in facts],
    )
    actions_df = refresh.dedupe_loaded_stars(spark, data_dir, output_dir)
    assert_rows_equal(
        actions_df.select("character_id", "kept_character_id", "gender_id", "action"),
        [
            (1, 1, 1, "repointed"),
            (large_id, 1, 1, "removed"),
            (3, 3, 3, "kept"),
            (4, 4, 9, "kept"),
            (5, 5, 9, "kept"),
        ],
    )
    genders, affiliations, stored_facts = after_first_run = read_loaded_tables(
        Store(spark, output_dir)
    )
    assert set(genders) == {(1, 1, "Female\u00a0"), (1, 3, "female"), (2, 2, "Female")}
    assert (affiliations.total(), stored_facts.total()) == (3, 4)
    assert (
        refresh.dedupe_loaded_stars(spark, data_dir, output_dir)
        .where("action != 'kept'")
        .isEmpty()
    )
    assert read_loaded_tables(Store(spark, output_dir)) == after_first_run


def test_full_reload_is_idempotent(spark, loaded_dir, output_dir):
    refresh.etl_drop_and_reload(spark, loaded_dir, output_dir)
    after_first_run = read_loaded_tables(Store(spark, output_dir))
    refresh.etl_drop_and_reload(spark, loaded_dir, output_dir)
    assert read_loaded_tables(Store(spark, output_dir)) == after_first_run


def test_dimension_upsert_inserts_new_members_once(spark, loaded_dir, output_dir):
    members_df = refresh.upsert_dimensions(spark, loaded_dir, output_dir)
    assert_rows_equal(
        members_df.where("is_new").select("member_id", "label"),
        [(5, "Male"), (10, "South")],
    )
    assert_rows_equal(
        refresh.upsert_dimensions(spark, loaded_dir, output_dir),
        members_df.withColumn("is_new", F.lit(False)),
    )


def test_character_upsert_preserves_ids_and_is_idempotent(
    spark, loaded_dir, output_dir
):
    warehouse = Store(spark, output_dir)
    actions_df = refresh.upsert_characters(spark, loaded_dir, output_dir).select(
        "name", "character_id", "action"
    )
    assert_rows_equal(
        actions_df,
        [
            ("Ada", 30, "updated"),
            ("Bo", 31, "inserted"),
            ("Cy", 20, "updated"),
            ("Di", 1, "kept"),
        ],
    )
    assert (
        denormalize_facts(warehouse.loaded_star())
        .where("name = 'Ada'")
        .first()
        .affiliation
        == "South"
    )
    assert_rows_equal(
        warehouse.read(REJECTED_RECORDS).select("verdict"), [("no_name",)]
    )

    after_first_run = read_loaded_tables(warehouse)
    assert (
        refresh.upsert_characters(spark, loaded_dir, output_dir)
        .where("action != 'kept'")
        .isEmpty()
    )
    assert read_loaded_tables(warehouse) == after_first_run
