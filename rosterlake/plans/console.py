"""SQL console jobs: ad hoc queries and predefined starter queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.games import Game
from rosterlake.model import AFFILIATION, FACTS, GENDER, StarTable, published_name
from rosterlake.plans.reports import count_characters
from rosterlake.session import create_local_dataframe
from rosterlake.sources.console import SqlConsole, quote_identifier, table_name
from rosterlake.sources.store import Store

log = logging.getLogger(__name__)


class QueryError(Exception):
    """Raised when a console query fails."""


def predefined_queries(game: Game) -> dict[str, str]:
    """Return SQL queries that count a game's characters by gender, by region or faction, and in total."""

    def build_count_query(dimension: StarTable) -> str:
        label = published_name(dimension.name, game.second_dim)
        return (
            f"SELECT {quote_identifier(label)}, COUNT(*) AS {quote_identifier(label + '_count')} "
            f"FROM {table_name(game, FACTS)} JOIN {table_name(game, dimension)} USING ({quote_identifier(label + '_id')}) "
            f"GROUP BY {quote_identifier(label + '_id')}, {quote_identifier(label)}"
        )

    return {
        "gender": build_count_query(GENDER),
        "affiliation": build_count_query(AFFILIATION) + " ORDER BY 2 DESC",
        "total": f"SELECT COUNT(*) AS character_number FROM {table_name(game, FACTS)}",
    }


def sql_free_text(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Run an ad hoc query against one database's star schemas, raising `QueryError` with the reason on failure.

    The database defaults to the one with the most characters, and the query to an overview of all its schemas.
    """
    if database is None:
        sizes = (
            count_characters(spark, data_dir)
            .groupBy("database_name")
            .agg(F.sum("character_number").alias("size"))
        )
        database = sizes.orderBy(F.desc("size"), "database_name").first().database_name
    console = SqlConsole(Store(spark, data_dir), database)
    result = console.run(
        text or " UNION ALL ".join(map(_build_overview_query, console.games))
    )
    if result.error is not None:
        raise QueryError(result.error)
    log.info("answered in %.2f s", result.seconds)
    return result.rows


def sql_console_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scripted session against the largest game to demonstrate that the console is read-only.

    The statements are a count, a DELETE, a DROP, a count of an unknown table, a join, and the first count again.
    """
    game = (
        count_characters(spark, data_dir)
        .orderBy(F.desc("character_number"), "game_id")
        .first()
    )
    console = SqlConsole(Store(spark, data_dir), game.database_name, game.game_id)
    schema = quote_identifier(game.schema_name)
    statements = [
        f"SELECT COUNT(*) FROM {schema}.character_info",
        f"DELETE FROM {schema}.character_info",
        f"DROP TABLE {schema}.gender_dim",
        f"SELECT COUNT(*) FROM {schema}.no_such_table",
        f"SELECT COUNT(DISTINCT ci.name) FROM {schema}.character_info ci "
        f"JOIN {schema}.gender_dim gd ON ci.gender_id = gd.gender_id WHERE gd.gender = 'Female'",
        f"SELECT COUNT(*) FROM {schema}.character_info",
    ]
    transcript = []
    for statement_no, statement in enumerate(statements, 1):
        rows, error, _ = console.run(statement)
        if error is not None:
            log.warning("statement %d failed: %s", statement_no, error.splitlines()[0])
        transcript.append(
            (
                statement_no,
                game.game_id,
                error is None,
                rows.first()[0] if error is None else None,
            )
        )
    return create_local_dataframe(
        spark,
        transcript,
        "statement_no int, game_id bigint, succeeded boolean, answer bigint",
    )


def _build_overview_query(game: Game) -> str:
    return f"""
        SELECT {game.game_id}L AS game_id, gender, COUNT(*) AS characters,
               COUNT(DISTINCT {quote_identifier(game.second_dim)}) AS affiliations, MAX(release_date) AS last_release
        FROM {table_name(game, FACTS)}
        JOIN {table_name(game, GENDER)} USING (gender_id)
        JOIN {table_name(game, AFFILIATION)} USING ({quote_identifier(game.second_dim + "_id")})
        GROUP BY gender"""
