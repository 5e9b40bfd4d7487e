"""Match incoming records to existing facts, and resolve duplicates among existing rows.

A character's natural key is its game and its exact name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import trim
from rosterlake.model import (
    CHARACTER_KEY,
    COLLECTION_ORDER,
    DIMENSIONS,
    FACTS,
    StarSchema,
)
from rosterlake.operators.joins import first_per_key, last_per_key, lookup_join
from rosterlake.operators.ordering import number_rows
from rosterlake.operators.star import DIMENSION_KEY, with_labels
from rosterlake.scratch import materialize

_COMPARED_COLUMNS = ("gender", "affiliation", "release_date")


def compare_rosters(records: DataFrame, star: StarSchema) -> DataFrame:
    """Compare each character's latest record with its first fact, adding `change_kind` and `changed_columns`.

    The compared columns hold the incoming values. Both sides are deduplicated to one row per character before the
    join, so it reuses their partitioning and is not skewed by a heavily duplicated name.
    """
    records = records.select(*CHARACTER_KEY, *COLLECTION_ORDER, *_COMPARED_COLUMNS)
    incoming = last_per_key(records, CHARACTER_KEY, COLLECTION_ORDER)
    existing = with_labels(
        first_per_key(star[FACTS], CHARACTER_KEY, ["character_id"]), star
    )
    existing = existing.select(
        *CHARACTER_KEY, "character_id", F.struct(*_COMPARED_COLUMNS).alias("loaded")
    )

    changed_columns = F.concat_ws(
        ",",
        *(
            F.expr(f"IF({name} <=> loaded.{name}, NULL, '{name}')")
            for name in _COMPARED_COLUMNS
        ),
    )
    change_kind = (
        F.when(F.isnull("character_id"), "new")
        .when(F.isnull("record_id"), "missing")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return (
        incoming.join(existing, list(CHARACTER_KEY), "full")
        .withColumns(
            {
                "change_kind": change_kind,
                "changed_columns": F.when(change_kind == "changed", changed_columns),
            }
        )
        .drop("loaded")
    )


def characters_to_merge(records: DataFrame, star: StarSchema) -> DataFrame:
    """Return the new and changed characters to upsert, each with its `character_id` and merge `action`.

    A changed character keeps its id. New characters get sequential ids after their game's maximum id, in source order.
    """
    changes = materialize(
        compare_rosters(records, star).where("change_kind IN ('new', 'changed')")
    )
    numbered = number_rows(changes, ["game_id", "change_kind"], ["record_id"], "place")
    max_ids = star[FACTS].groupBy("game_id").agg(F.max("character_id").alias("last_id"))
    return lookup_join(numbered, max_ids, "game_id").selectExpr(
        *CHARACTER_KEY,
        *_COMPARED_COLUMNS,
        "coalesce(character_id, coalesce(last_id, 0) + place) AS character_id",
        "IF(change_kind = 'new', 'inserted', 'updated') AS action",
    )


def resolve_duplicate_members(members: DataFrame) -> DataFrame:
    """Add `kept_member_id`: the lowest id in the dimension with the same trimmed label. Null labels never match."""
    trimmed = members.withColumn("trimmed", trim("label"))
    return _with_lowest_id(trimmed, [*DIMENSION_KEY, "trimmed"], "member_id").drop(
        "trimmed"
    )


def resolve_duplicate_facts(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Remap the facts' foreign keys to the members kept by `resolve_duplicate_members`.

    Adds `action` and `kept_character_id`, the lowest id among duplicate facts.
    """
    facts = facts.withColumn("repointed", F.lit(False))
    for dimension in DIMENSIONS:
        id_mapping = members.where(
            f"dim_name = '{dimension.name}' AND member_id != kept_member_id"
        )
        id_mapping = id_mapping.selectExpr(
            "game_id", f"member_id AS {dimension.key}", "kept_member_id AS moved_to"
        )
        updates = {
            dimension.key: F.coalesce("moved_to", dimension.key),
            "repointed": F.expr("repointed OR moved_to IS NOT NULL"),
        }
        facts = (
            lookup_join(facts, id_mapping, dimension.primary_key, hot_keys=True)
            .withColumns(updates)
            .drop("moved_to")
        )
    action = "IF(kept_character_id != character_id, 'removed', IF(repointed, 'repointed', 'kept'))"
    return _with_lowest_id(facts, ["game_id", *FACTS.values], FACTS.key).withColumn(
        "action", F.expr(action)
    )


def _with_lowest_id(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Add `kept_<id_column>`, the lowest id per key. Only duplicate keys, which are usually few, are joined back."""
    kept_id_column = f"kept_{id_column}"
    groups = df.groupBy(*keys).agg(
        F.min(id_column).alias(kept_id_column), F.count("*").alias("size")
    )
    joined = lookup_join(df, groups.where("size > 1").drop("size"), keys, hot_keys=True)
    return joined.withColumn(kept_id_column, F.coalesce(kept_id_column, id_column))
