"""Tests for table storage, intermediate results and settings, including failure handling."""

import os
from dataclasses import replace
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rosterlake import scratch
from rosterlake.model import GENDER, GENDER_DIM
from rosterlake.session import (
    apply_default_settings,
    run_concurrently,
    create_local_dataframe,
    using_settings,
)
from rosterlake.sources.store import Store
from tests.support import as_if_large, assert_rows_equal, game

INITIAL_ROWS = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")]


@pytest.fixture
def games(spark, tables):
    return Store(
        spark, tables(games=[game(1, player_name="It's \\ me"), game(2)])
    ).games()


@pytest.fixture
def store(spark, output_dir):
    store = Store(spark, output_dir)
    store.append(GENDER_DIM, genders(spark, *INITIAL_ROWS))
    return store


def genders(spark, *rows):
    return create_local_dataframe(spark, rows, GENDER_DIM.schema)


def test_replace_games_clears_games_without_rows_and_preserves_unselected_games(
    spark, store, games
):
    store.replace_games(GENDER_DIM, genders(spark, (1, 5, "new")), games)
    assert_rows_equal(store.read(GENDER_DIM), [(1, 5, "new"), (3, 1, "d")])


def test_failed_overwrite_preserves_existing_rows(store, games):
    failing_df = store.read(GENDER_DIM).withColumn(
        "gender", F.when(F.col("game_id") == 2, F.raise_error("planned"))
    )
    with as_if_large(), pytest.raises(Exception, match="planned"):
        store.replace_games(
            GENDER_DIM, games.rows_of(failing_df), games, clustered=True
        )
    assert_rows_equal(store.read(GENDER_DIM), INITIAL_ROWS)


def test_task_retry_after_write_does_not_duplicate_rows(spark, store, games):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned")

    df = genders(spark, (1, 7, "x"), (2, 7, "y"))
    with as_if_large():
        store.replace_games(
            GENDER_DIM,
            df.mapInArrow(fail_first_attempt, df.schema),
            games,
            clustered=True,
        )
    assert_rows_equal(
        scratch.materialize(df.mapInArrow(fail_first_attempt, df.schema)), df
    )
    assert_rows_equal(store.read(GENDER_DIM), [(1, 7, "x"), (2, 7, "y"), (3, 1, "d")])


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, store):
    unaffected_files = {
        file for file in store.read(GENDER_DIM).inputFiles() if "game_id=1" not in file
    }
    for _ in range(2):
        store.upsert(
            GENDER_DIM,
            genders(spark, (1, 2, "changed"), (1, 3, "added")),
            GENDER.primary_key,
        )
    assert_rows_equal(
        store.read(GENDER_DIM),
        [(1, 1, "a"), (1, 2, "changed"), (1, 3, "added"), *INITIAL_ROWS[2:]],
    )
    assert unaffected_files < set(store.read(GENDER_DIM).inputFiles())


def test_rejects_mismatched_partition_layout(spark, store, games, tables):
    with pytest.raises(ValueError, match="not laid out"):
        store.append(replace(GENDER_DIM, partition=None), genders(spark, (1, 9, "x")))
    with pytest.raises(ValueError, match="not laid out"):
        Store(spark, tables(gender_dim=INITIAL_ROWS)).replace_games(
            GENDER_DIM, genders(spark), games
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_settings_are_looked_up_by_game(spark, games, broadcast_limit):
    game_ids_df = genders(spark, *INITIAL_ROWS[1:]).select("game_id")
    no_games = games.with_layout("none")
    with using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_rows_equal(
            games.with_settings(game_ids_df, "player_name"),
            [(1, "It's \\ me"), (2, None), (3, None)],
        )
        assert_rows_equal(
            no_games.with_settings(game_ids_df, "wiki_url").select(
                no_games.own_row(), "wiki_url"
            ),
            [(False, None)] * 3,
        )


def test_rejects_duplicate_game_settings(spark, tables):
    with pytest.raises(ValueError, match="of its own"):
        Store(spark, tables(games=[game(1), game(1)])).games()


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_to_file(df):
        return urlparse(scratch.materialize(df).inputFiles()[0]).path

    unscoped_path = materialize_to_file(spark.range(1))
    with scratch.scratch_scope(spark):
        [scoped_path] = run_concurrently(
            spark, lambda: materialize_to_file(spark.range(1))
        )
    assert scoped_path.startswith(urlparse(scratch.shared_folder(spark)).path)
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_user_settings(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with using_settings(spark, {key: "false"}):
        apply_default_settings(spark)
        assert spark.conf.get(key) == "false"
