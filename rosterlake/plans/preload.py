"""Pre-load checks that report constraint violations in staged data without loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.model import DIMENSIONS, FACTS, LOAD_ORDER, STAGED_FACTS, StarTable
from rosterlake.operators.constraints import REQUIRED_FACT_COLUMNS, with_known_members
from rosterlake.operators.joins import prefilter_by_keys, union_all
from rosterlake.sources.store import Store


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged primary keys that are duplicated or already exist in the target table."""
    source = Store(spark, data_dir)

    def find_violations(table: StarTable) -> DataFrame:
        staged = source.read(table.staged)
        key_counts = (
            staged.where(F.isnotnull(table.key))
            .groupBy(*table.primary_key)
            .agg(
                F.count("*").alias("staged_rows"), F.min("row_id").alias("first_row_id")
            )
        )
        loaded = prefilter_by_keys(source.read(table.loaded), staged, table.primary_key)
        existing_keys = loaded.selectExpr(*table.primary_key, "true AS in_target")
        return (
            key_counts.join(existing_keys, table.primary_key, "left")
            .where("staged_rows > 1 OR in_target")
            .selectExpr(
                f"'{table.loaded.name}' AS table_name",
                "game_id",
                f"{table.key} AS key_id",
                "staged_rows",
                "first_row_id",
                "in_target IS NOT NULL AS in_target",
            )
        )

    return union_all(map(find_violations, LOAD_ORDER))


def not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and first null row in the staged facts, per game and required column."""
    facts = Store(spark, data_dir).read(STAGED_FACTS)
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.min(F.when(F.isnull(column), F.col("row_id"))).alias("first_row_id"),
        )
        for column in REQUIRED_FACT_COLUMNS
    ]
    return (
        facts.groupBy("game_id")
        .agg(F.array(*column_stats).alias("report"))
        .select("game_id", F.inline("report"))
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged fact and foreign key (gender or affiliation) not in its game's staged dimension."""
    staged = Store(spark, data_dir).staged_star()
    foreign_keys = [
        F.expr(
            f"struct('{dim.name}' AS dim_name, {dim.key} AS missing_id, known_{dim.name} AS known)"
        )
        for dim in DIMENSIONS
    ]
    return (
        with_known_members(staged[FACTS], staged)
        .select("*", F.inline(F.array(*foreign_keys)))
        .where("missing_id IS NOT NULL AND known IS NULL")
        .select("row_id", "dim_name", "game_id", "character_id", "missing_id")
    )
