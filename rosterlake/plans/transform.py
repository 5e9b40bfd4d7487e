"""The transform stage: build one star schema per game from cleaned records and stage it for the load jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.games import Games
from rosterlake.model import (
    DIMENSIONS,
    RAGGED_LISTING,
    REJECTED_RECORDS,
    StarSchema,
    Table,
)
from rosterlake.operators.cleaning import judge_records, rejected, with_ordinals
from rosterlake.operators.sizing import fits_one_task
from rosterlake.operators.star import (
    count_labels,
    assign_member_ids,
    denormalize_facts,
    build_star_schema,
    with_member_ids,
)
from rosterlake.plans.clean import cleaned_records
from rosterlake.scratch import materialize
from rosterlake.session import run_concurrently
from rosterlake.sources.store import Store

DIMENSION_MEMBERS = Table(
    "dimension_members",
    "game_id bigint, dim_name string, member_id bigint, label string, record_count bigint",
    "dim_name",
)


def star_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage star schemas for games whose sources list only released characters, and return denormalized facts."""
    source = Store(spark, data_dir)
    return _build_stars(
        source,
        Store.for_output(spark, output_dir),
        source.games().without_layout(RAGGED_LISTING),
    )


def star_build_released(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage star schemas for games whose rosters also list unreleased characters, and return denormalized facts.

    An unreleased character produces no fact row or dimension member, but its character_id is reserved.
    """
    source = Store(spark, data_dir)
    return _build_stars(
        source,
        Store.for_output(spark, output_dir),
        source.games().with_layout(RAGGED_LISTING),
    )


def build_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the raw records' genders and affiliations, and write them with their record counts."""
    members = assign_member_ids(
        count_labels(Store(spark, data_dir).records("gender", "affiliation"))
    )
    return Store.for_output(spark, output_dir).overwrite(DIMENSION_MEMBERS, members)


def lookup_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys in the loaded dimensions. Return exactly one row per record, resolved or not."""
    source = Store(spark, data_dir)
    return with_member_ids(
        source.records("gender", "affiliation"), source.loaded_star(DIMENSIONS)
    ).selectExpr(
        "record_id",
        "game_id",
        "gender_id",
        "affiliation_id",
        "gender_id IS NOT NULL AND affiliation_id IS NOT NULL AS resolved",
    )


def numbered_records(source: Store, games: Games) -> DataFrame:
    """Clean, validate and number the records of `games`, with one shuffle and one materialization."""
    validated = judge_records(cleaned_records(source, games, once=False), games)
    # `with_ordinals` already materializes large inputs.
    return (
        materialize(with_ordinals(validated))
        if fits_one_task(validated)
        else with_ordinals(validated)
    )


def stage_stars(
    output: Store,
    numbered: DataFrame,
    games: Games,
    quarantine: Table = REJECTED_RECORDS,
) -> None:
    """Overwrite the games' staged star schemas from validated, numbered records, and quarantine rejected records."""
    write = partial(output.replace_games, games=games, clustered=True)

    def write_star() -> None:
        star = build_star_schema(numbered)
        staged = {
            table.staged: df.withColumn("row_id", F.col(table.key))
            for table, df in star.items()
        }
        run_concurrently(
            output.spark, *(partial(write, table, df) for table, df in staged.items())
        )

    run_concurrently(
        output.spark, write_star, partial(write, quarantine, rejected(numbered))
    )


def read_staged_stars(store: Store, games: Games) -> StarSchema:
    """Read the output of `stage_stars` for `games`, conformed to the schemas of the loaded tables."""
    return {
        table: table.loaded.conform(games.rows_of(df))
        for table, df in store.staged_star().items()
    }


def _build_stars(source: Store, output: Store, games: Games) -> DataFrame:
    stage_stars(output, numbered_records(source, games), games)
    return denormalize_facts(read_staged_stars(output, games))
