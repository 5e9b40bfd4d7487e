"""Refresh the loaded star schemas from newly collected records, by full reload or by an upsert that preserves ids.

Jobs that modify the star schemas write to `output_dir`, where each table starts as a copy of the loaded input table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.games import Games
from rosterlake.model import (
    AFFILIATION_DIM,
    CHARACTER_INFO,
    DIMENSIONS,
    FACTS,
    GENDER_DIM,
    LOAD_ORDER,
    LOADED_TABLES,
    REJECTED_RECORDS,
    StarSchema,
    StarTable,
)
from rosterlake.operators.cleaning import accepted, judge_records, rejected, released
from rosterlake.operators.constraints import require_valid
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.merging import (
    characters_to_merge,
    compare_rosters,
    resolve_duplicate_facts,
    resolve_duplicate_members,
)
from rosterlake.operators.star import (
    LABEL_KEY,
    count_labels,
    split_into_dimensions,
    union_dimension_members,
    build_new_members,
    assign_member_ids,
    build_star_schema,
    with_member_ids,
)
from rosterlake.plans.clean import cleaned_records
from rosterlake.plans.load import TABLE_KEY, replace_stars, tables_of
from rosterlake.plans.transform import numbered_records
from rosterlake.scratch import materialize
from rosterlake.session import run_concurrently
from rosterlake.sources.store import Store, collect_partition_folders

_MEMBER_KEY = ["game_id", "dim_name", "member_id"]


def etl_drop_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the star schema of every game that has records, reassigning its ids.

    Returns the row counts before and after the reload and the number of unchanged rows, per game and table.
    """
    source = Store(spark, data_dir)
    warehouse = Store.for_output(spark, output_dir)
    games = source.games()
    old_star = source.loaded_star()
    if warehouse == source:
        old_star = {table: materialize(df) for table, df in old_star.items()}
    records, _ = run_concurrently(
        spark,
        partial(numbered_records, source, games),
        partial(warehouse.copy_absent, source, *LOADED_TABLES),
    )
    games_to_reload = games.found_in(records)
    run_concurrently(
        spark,
        lambda: replace_stars(warehouse, build_star_schema(records), games_to_reload),
        lambda: warehouse.replace_games(
            REJECTED_RECORDS, rejected(records), games_to_reload, clustered=True
        ),
    )
    return _compare_tables(games, old_star, warehouse.loaded_star())


def dimension_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each loaded dimension member's id to the id that a full reload would assign.

    `fate` is 'same', 'moved' or 'dropped'; `facts` is the number of loaded characters that reference the member.
    """
    source = Store(spark, data_dir)
    star, games = source.loaded_star(), source.games()
    validated = judge_records(cleaned_records(source, games), games)
    rebuilt_members = assign_member_ids(count_labels(released(validated)))
    foreign_keys = [
        F.col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    fact_counts = (
        star[FACTS]
        .unpivot("game_id", foreign_keys, "dim_name", "member_id")
        .groupBy(*_MEMBER_KEY)
        .count()
    )
    return (
        union_dimension_members(star)
        .join(
            rebuilt_members.selectExpr(*LABEL_KEY, "member_id AS new_id"),
            list(LABEL_KEY),
            "left",
        )
        .join(fact_counts, _MEMBER_KEY, "left")
        .selectExpr(
            "game_id",
            "dim_name",
            "member_id AS old_id",
            "label",
            "new_id",
            "CASE WHEN new_id IS NULL THEN 'dropped' WHEN new_id = member_id THEN 'same' ELSE 'moved' END AS fate",
            "coalesce(count, 0) AS facts",
        )
    )


def detect_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each character as 'new', 'changed', 'unchanged' or 'missing' based on the latest records."""
    source = Store(spark, data_dir)
    changes = compare_rosters(
        accepted(_materialize_validated_records(source, source.games())),
        source.loaded_star(),
    )
    return changes.select(
        "game_id", "name", "change_kind", "record_id", "character_id", "changed_columns"
    )


def upsert_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new labels from accepted records into the dimensions, preserving existing ids. Returns all members."""
    source = Store(spark, data_dir)
    warehouse = Store.for_output(spark, output_dir)
    games = source.games()
    cleaned, _ = run_concurrently(
        spark,
        partial(cleaned_records, source, games),
        partial(warehouse.copy_absent, source, GENDER_DIM, AFFILIATION_DIM),
    )
    new_members = _merge_dimensions(warehouse, accepted(judge_records(cleaned, games)))
    new_members = new_members.selectExpr(*_MEMBER_KEY, "true AS is_new")
    return lookup_join(
        union_dimension_members(warehouse.loaded_star(DIMENSIONS)),
        new_members,
        _MEMBER_KEY,
    ).fillna(False, "is_new")


def upsert_characters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed characters into the star schemas without changing ids or deleting rows.

    Returns all facts with their `action`: 'inserted', 'updated' or 'kept'.
    """
    source = Store(spark, data_dir)
    warehouse = Store.for_output(spark, output_dir)
    games = source.games()
    validated, _ = run_concurrently(
        spark,
        partial(_materialize_validated_records, source, games),
        partial(warehouse.copy_absent, source, *LOADED_TABLES),
    )
    facts, _ = run_concurrently(
        spark,
        partial(merge_records, warehouse, accepted(validated)),
        partial(warehouse.replace_games, REJECTED_RECORDS, rejected(validated), games),
    )
    return facts


def merge_records(warehouse: Store, records: DataFrame) -> DataFrame:
    """Upsert materialized, accepted records into the warehouse and return all facts with their `action`.

    Dimensions are merged first. Only the id partitions that contain changes are rewritten, and only after the changes
    pass the key constraint checks.
    """
    # A scan's file list is fixed when it is created, so records are compared with the pre-merge dimensions.
    characters, _ = run_concurrently(
        warehouse.spark,
        partial(characters_to_merge, records, warehouse.loaded_star()),
        partial(_merge_dimensions, warehouse, records),
    )
    dimensions = warehouse.loaded_star(DIMENSIONS)
    changes = materialize(
        with_member_ids(characters, dimensions).select(
            *CHARACTER_INFO.columns, "action"
        )
    )
    require_valid({FACTS: changes}, dimensions)
    changed_partitions = collect_partition_folders(CHARACTER_INFO, changes)

    def read_existing(inside: bool) -> DataFrame:
        return warehouse.read_folders(
            CHARACTER_INFO, changed_partitions, inside
        ).withColumn("action", F.lit("kept"))

    merged = materialize(
        changes.unionByName(
            read_existing(inside=True).join(changes, FACTS.primary_key, "left_anti")
        )
    )
    warehouse.replace_partitions(CHARACTER_INFO, merged)
    return merged.unionByName(read_existing(inside=False))


def dedupe_loaded_stars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate dimension members by label, then deduplicate facts, to fix split or inflated counts.

    Labels are trimmed before comparison, and the lowest id in each group of duplicate members or facts is retained.
    Returns each original fact with the `kept_character_id` and values of the retained row, and its `action`:
    'removed', 'repointed' to another member, or 'kept'. Facts are written first so they never reference a removed
    member.
    """
    warehouse = Store.for_output(spark, output_dir)
    warehouse.copy_absent(Store(spark, data_dir), *LOADED_TABLES)
    star = warehouse.loaded_star()
    members = materialize(resolve_duplicate_members(union_dimension_members(star)))
    facts = materialize(resolve_duplicate_facts(star[FACTS], members))

    changed_game_ids = [
        row.game_id
        for row in facts.where("action != 'kept'")
        .select("game_id")
        .distinct()
        .collect()
    ]
    deduped_facts = facts.where(
        F.col("game_id").isin(changed_game_ids) & (F.col("action") != "removed")
    )
    warehouse.replace_folders(
        CHARACTER_INFO,
        deduped_facts,
        {f"game_id={game_id}" for game_id in changed_game_ids},
    )
    for dimension, df in split_into_dimensions(
        members.where("member_id = kept_member_id")
    ).items():
        warehouse.replace_partitions(dimension.loaded, df)

    stored_facts = warehouse.read(CHARACTER_INFO).withColumnRenamed(
        "character_id", "kept_character_id"
    )
    fact_actions = facts.select(*FACTS.primary_key, "kept_character_id", "action")
    return lookup_join(
        fact_actions, stored_facts, ["game_id", "kept_character_id"], hot_keys=True
    ).select(*FACTS.primary_key, "kept_character_id", *FACTS.values, "action")


def _materialize_validated_records(source: Store, games: Games) -> DataFrame:
    """Validate and materialize the cleaned records so that filtering on the verdict does not recompute it."""
    return materialize(
        judge_records(cleaned_records(source, games, "staged_at"), games)
    )


def _merge_dimensions(warehouse: Store, records: DataFrame) -> DataFrame:
    """Append and return dimension members for the records' new labels, after validating that ids remain unique."""
    existing_members = union_dimension_members(warehouse.loaded_star(DIMENSIONS))
    new_members = materialize(build_new_members(records, existing_members))
    require_valid(split_into_dimensions(existing_members.unionByName(new_members)))
    append_jobs = (
        partial(warehouse.append, dim.loaded, df)
        for dim, df in split_into_dimensions(new_members).items()
    )
    run_concurrently(warehouse.spark, *append_jobs)
    return new_members


def _compare_tables(
    games: Games, old_star: StarSchema, new_star: StarSchema
) -> DataFrame:
    def compare(table: StarTable) -> DataFrame:
        old_df = old_star[table].select(
            *table.primary_key, F.struct(*table.values).alias("old")
        )
        new_df = new_star[table].select(
            *table.primary_key, F.struct(*table.values).alias("new")
        )
        return (
            old_df.join(new_df, table.primary_key, "full")
            .groupBy("game_id")
            .agg(
                F.lit(table.loaded.name).alias("table_name"),
                F.count("old").alias("rows_before"),
                F.count("new").alias("rows_after"),
                F.count_if(F.col("old") == F.col("new")).alias("rows_same"),
            )
        )

    return (
        tables_of(games)
        .select(*TABLE_KEY)
        .join(union_all(map(compare, LOAD_ORDER)), TABLE_KEY, "left")
        .fillna(0)
    )
