"""Build dimension and fact tables from records, and denormalize them again.

Logic shared by both dimensions uses a single long-format members table: game_id, dim_name, member_id, label.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.model import CHARACTER_INFO, DIMENSIONS, FACTS, StarSchema, StarTable
from rosterlake.operators.cleaning import accepted, released
from rosterlake.operators.joins import lookup_join, lookup_join_all, union_all
from rosterlake.operators.ordering import number_rows
from rosterlake.scratch import materialize

DIMENSION_KEY = ("game_id", "dim_name")
LABEL_KEY = (*DIMENSION_KEY, "label")


def count_labels(records: DataFrame) -> DataFrame:
    """Return the `record_count` of each gender and affiliation per game, excluding null and empty labels."""
    labels = records.unpivot(
        "game_id", [dimension.name for dimension in DIMENSIONS], "dim_name", "label"
    )
    return (
        labels.where("label != ''")
        .groupBy(*LABEL_KEY)
        .agg(F.count("*").alias("record_count"))
    )


def assign_member_ids(labels: DataFrame) -> DataFrame:
    """Add the surrogate key `member_id`, numbering each dimension's labels from 1 in code point order.

    Materializing the labels first exposes their actual size, which is usually small regardless of the source size.
    """
    return number_rows(materialize(labels), DIMENSION_KEY, ["label"], "member_id")


def build_new_members(records: DataFrame, members: DataFrame) -> DataFrame:
    """Build members for labels missing from `members`, with ids continuing from each dimension's maximum."""
    new_labels = lookup_join(
        count_labels(records), members.select(*LABEL_KEY), LABEL_KEY, "left_anti"
    )
    max_ids = members.groupBy(*DIMENSION_KEY).agg(F.max("member_id").alias("last_id"))
    numbered = lookup_join(assign_member_ids(new_labels), max_ids, DIMENSION_KEY)
    return numbered.selectExpr(
        *DIMENSION_KEY, "member_id + coalesce(last_id, 0) AS member_id", "label"
    )


def union_dimension_members(star: StarSchema) -> DataFrame:
    return union_all(
        star[dimension].selectExpr(
            "game_id",
            f"'{dimension.name}' AS dim_name",
            f"{dimension.key} AS member_id",
            f"{dimension.name} AS label",
        )
        for dimension in DIMENSIONS
    )


def split_into_dimensions(members: DataFrame) -> StarSchema:
    return {
        dimension: members.where(F.col("dim_name") == dimension.name).selectExpr(
            "game_id", f"member_id AS {dimension.key}", f"label AS {dimension.name}"
        )
        for dimension in DIMENSIONS
    }


def with_member_ids(records: DataFrame, star: StarSchema) -> DataFrame:
    """Look up each record's dimension keys by label. Duplicate labels use the lowest id; unmatched labels get null."""
    lookups = []
    for dimension in DIMENSIONS:
        join_keys = ["game_id", dimension.name]
        lookups.append(
            (
                star[dimension]
                .groupBy(join_keys)
                .agg(F.min(dimension.key).alias(dimension.key)),
                join_keys,
            )
        )
    return lookup_join_all(records, lookups)


def with_labels(
    facts: DataFrame, star: StarSchema, dimensions: Sequence[StarTable] = DIMENSIONS
) -> DataFrame:
    """Left-join dimension labels onto the facts. Facts with no matching member are kept with a null label."""
    return lookup_join_all(
        facts, [(star[dimension], dimension.primary_key) for dimension in dimensions]
    )


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Return all facts with their dimension keys and labels."""
    return with_labels(star[FACTS], star).select(
        "game_id",
        "character_id",
        "name",
        "gender_id",
        "gender",
        "affiliation_id",
        "affiliation",
        "release_date",
    )


def build_star_schema(validated: DataFrame) -> StarSchema:
    """Build a star schema with one fact per accepted record, replacing labels with dimension keys.

    The input must have an `ordinal`. It becomes character_id, so fixing a rejected record later changes no other id.
    """
    dimensions = split_into_dimensions(
        assign_member_ids(count_labels(released(validated)))
    )
    facts = with_member_ids(accepted(validated), dimensions).withColumnRenamed(
        "ordinal", "character_id"
    )
    return {**dimensions, FACTS: CHARACTER_INFO.conform(facts)}
