"""Reports over the loaded star schemas of all games.

Facts are pre-aggregated by id before dimension joins and window functions. This bounds each game's window partition
by its dimension cardinality or date range, regardless of how many characters it has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.model import (
    AFFILIATION,
    AFFILIATION_DIM,
    CHARACTER_INFO,
    GAMES,
    GENDER,
    GENDER_DIM,
    LOAD_ORDER,
    StarTable,
)
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store

NEWEST_PER_AFFILIATION = 3

# Genders with a dedicated column in the crosstab.
CROSSTAB_GENDERS = ("Female", "Male", "Any", "Genderless")


def count_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters per member of each game's gender dimension."""
    source = Store(spark, data_dir)
    counts = _count_facts(source, "gender_count", "gender_id")
    return counts.join(source.read(GENDER_DIM), GENDER.primary_key).select(
        *GENDER_DIM.columns, "gender_count"
    )


def count_per_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters per affiliation, ranked by descending count within each game. Ties share a rank."""
    source = Store(spark, data_dir)
    counts = _count_facts(source, "affiliation_count", "affiliation_id")
    labelled_counts = counts.join(source.read(AFFILIATION_DIM), AFFILIATION.primary_key)
    rank = (
        F.rank()
        .over(Window.partitionBy("game_id").orderBy(F.desc("affiliation_count")))
        .cast("bigint")
    )
    return labelled_counts.join(source.read(GAMES), "game_id").select(
        "game_id",
        "affiliation_id",
        "second_dim",
        "affiliation",
        "affiliation_count",
        rank.alias("count_rank"),
    )


def count_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters per game, including games with no characters."""
    source = Store(spark, data_dir)
    games = source.read(GAMES).select("game_id", "database_name", "schema_name")
    return games.join(
        _count_facts(source, "character_number"), "game_id", "left"
    ).fillna(0)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table available in the SQL console with its database, schema and row count."""
    source = Store(spark, data_dir)
    games = source.read(GAMES)

    def build_catalog_entries(table: StarTable) -> DataFrame:
        name_expr = (
            "concat(second_dim, '_dim')"
            if table == AFFILIATION
            else f"'{table.loaded.name}'"
        )
        return games.join(
            source.read(table.loaded).groupBy("game_id").count(), "game_id", "left"
        ).selectExpr(
            "game_id",
            f"{name_expr} AS table_name",
            "database_name",
            "schema_name",
            "coalesce(count, 0) AS row_count",
        )

    return union_all(map(build_catalog_entries, LOAD_ORDER))


def affiliation_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot character counts by gender for each affiliation, including affiliations with no characters."""
    source = Store(spark, data_dir)
    counts = _count_facts(source, "characters", "affiliation_id", "gender_id")
    is_crosstab_gender = F.col("gender").isin(*CROSSTAB_GENDERS)
    gender_category = F.when(is_crosstab_gender, F.col("gender")).otherwise("other")
    crosstab = (
        lookup_join(counts, source.read(GENDER_DIM), GENDER.primary_key)
        .groupBy(*AFFILIATION.primary_key)
        .agg(
            *(
                F.sum(F.when(gender_category == gender, F.col("characters"))).alias(
                    f"{gender.lower()}_count"
                )
                for gender in (*CROSSTAB_GENDERS, "other")
            ),
            F.sum("characters").alias("total"),
        )
    )
    return (
        source.read(AFFILIATION_DIM)
        .join(crosstab, AFFILIATION.primary_key, "left")
        .fillna(0)
    )


def gender_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's share of a game's releases per year, along with its share in the previous year.

    `previous_share` is 0 if the game released only other genders that year, and null if it had no releases.
    """
    source = Store(spark, data_dir)
    counts = _count_facts(
        source, "characters", "gender_id", F.year("release_date").alias("release_year")
    )
    counts_by_label = (
        lookup_join(counts, source.read(GENDER_DIM), GENDER.primary_key)
        .fillna("Unknown", "gender")
        .groupBy("game_id", "release_year", "gender")
        .agg(F.sum("characters").alias("characters"))
    )

    def sum_releases(years_ago: int, *group_cols: str) -> Column:
        window = (
            Window.partitionBy("game_id", *group_cols)
            .orderBy("release_year")
            .rangeBetween(-years_ago, -years_ago)
        )
        return F.sum("characters").over(window)

    return counts_by_label.withColumns(
        {
            "share": F.col("characters") / sum_releases(0),
            "previous_share": F.zeroifnull(sum_releases(1, "gender")) / sum_releases(1),
        }
    )


def roster_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, cumulative and trailing 12-month release counts from each game's first release to its last."""
    month_index = F.expr("year(release_date) * 12 + month(release_date) - 1").alias(
        "month"
    )
    month_window = Window.partitionBy("game_id").orderBy("month")
    release_months = _count_facts(
        Store(spark, data_dir), "characters", month_index
    ).withColumn(
        "quiet_until", F.coalesce(F.lead("month").over(month_window) - 1, "month")
    )
    gap_filled_months = release_months.selectExpr(
        "game_id",
        "characters",
        "month AS busy_month",
        "explode(sequence(month, quiet_until)) AS month",
    ).withColumn("released", F.expr("IF(month = busy_month, characters, 0)"))
    return gap_filled_months.select(
        "game_id",
        F.expr("make_date(floor(month / 12), pmod(month, 12) + 1, 1) AS month_start"),
        "released",
        F.sum("released").over(month_window).alias("roster_size"),
        F.sum("released")
        .over(month_window.rowsBetween(-11, 0))
        .alias("released_12_months"),
    )


def roster_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up character and distinct name counts and first and last release dates by game, database and overall."""
    source = Store(spark, data_dir)
    totals = (
        lookup_join(source.read(CHARACTER_INFO), source.read(GAMES), "game_id", "inner")
        .rollup("database_name", "game_id")
        .agg(
            F.count("*").alias("characters"),
            F.count_distinct("name").alias("distinct_names"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
        )
    )
    return totals.selectExpr(
        "CASE WHEN database_name IS NULL THEN 'all' WHEN game_id IS NULL THEN 'database' ELSE 'game' END AS scope",
        "coalesce(CAST(game_id AS string), database_name, 'all') AS scope_key",
        "* EXCEPT (database_name, game_id)",
    )


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and longest gap between each game's release dates, and the longest gap's start date."""
    release_dates = (
        Store(spark, data_dir)
        .read(CHARACTER_INFO)
        .select("game_id", "release_date")
        .distinct()
    )
    next_release_date = F.lead("release_date").over(
        Window.partitionBy("game_id").orderBy("release_date")
    )
    gap_sort_key = F.when(F.isnotnull("gap"), F.struct(F.negate("gap"), "release_date"))
    return (
        release_dates.withColumn("gap", F.datediff(next_release_date, "release_date"))
        .groupBy("game_id")
        .agg(
            F.count("*").alias("release_days"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.min_by("release_date", gap_sort_key).alias("longest_gap_start"),
        )
    )


def newest_per_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recently released characters per affiliation, breaking ties by highest id."""
    source = Store(spark, data_dir)
    rank_window = Window.partitionBy(*AFFILIATION.primary_key).orderBy(
        F.desc("release_date"), F.desc("character_id")
    )
    # Spark also applies the row_number limit before the shuffle, so each task emits at most three rows per group.
    ranked = source.read(CHARACTER_INFO).withColumn(
        "place", F.row_number().over(rank_window)
    )
    latest_characters = ranked.where(F.col("place") <= NEWEST_PER_AFFILIATION)
    return lookup_join(
        latest_characters, source.read(AFFILIATION_DIM), AFFILIATION.primary_key
    ).select(
        "game_id",
        "affiliation_id",
        "place",
        "affiliation",
        "character_id",
        "name",
        "release_date",
    )


def shared_names_between_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared and exclusive name counts and Jaccard similarity for each pair of games with a name in common.

    To avoid a self-join on characters, names are counted by the set of games that use them, and each distinct set is
    then exploded into game pairs. The number of sets is bounded by the configured games: a million names shared by
    all games produce a single set.
    """
    facts = Store(spark, data_dir).read(CHARACTER_INFO)
    game_sets = materialize(
        facts.groupBy("name")
        .agg(F.sort_array(F.collect_set("game_id")).alias("games"))
        .groupBy("games")
        .agg(F.count("*").alias("names"), F.min("name").alias("first_name"))
    )
    shared_counts = (
        game_sets.select("*", F.posexplode("games").alias("position", "game_a"))
        .selectExpr("*", "explode(slice(games, position + 2, size(games))) AS game_b")
        .groupBy("game_a", "game_b")
        .agg(
            F.sum("names").alias("shared_names"),
            F.min("first_name").alias("first_shared_name"),
        )
    )
    name_counts = (
        game_sets.select(F.explode("games").alias("game_id"), "names")
        .groupBy("game_id")
        .sum("names")
    )
    return (
        shared_counts.join(name_counts.toDF("game_a", "names_a"), "game_a")
        .join(name_counts.toDF("game_b", "names_b"), "game_b")
        .selectExpr(
            "game_a",
            "game_b",
            "shared_names",
            "names_a - shared_names AS only_a",
            "names_b - shared_names AS only_b",
            "shared_names / (names_a + names_b - shared_names) AS overlap",
            "first_shared_name",
        )
    )


def _count_facts(
    source: Store, count_alias: str, *group_cols: Column | str
) -> DataFrame:
    return (
        source.read(CHARACTER_INFO)
        .groupBy("game_id", *group_cols)
        .agg(F.count("*").alias(count_alias))
    )
