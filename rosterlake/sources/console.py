"""Read-only SQL console over the star schemas of one database, with each game's tables in its own schema."""

import json
import re
import time
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame

from rosterlake.games import Game, Games
from rosterlake.model import LOAD_ORDER, StarTable, published_name
from rosterlake.scratch import checkpoint, materialize, scratch_path
from rosterlake.session import run_concurrently, create_isolated_session
from rosterlake.sources.store import Store

# Plan nodes that run external code, with arbitrary side effects: TRANSFORM ... USING, reflect and java_method.
_EXTERNAL_CODE_NODES = ("ScriptTransformation", "CallMethodViaReflection", "TryReflect")

# Plan nodes that read stored data.
_SCAN_NODES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2Relation")

# A trailing semicolon, with any blank lines and comments after it.
_STATEMENT_END = re.compile(r";(?:[;\s]|--[^\n'\"`]*+)*+\Z")


class StatementNotAllowedError(Exception):
    """Raised when a statement violates the console's restrictions."""


class QueryResult(NamedTuple):
    """The outcome of a query: `rows` on success or `error` on failure."""

    rows: DataFrame | None
    error: str | None
    seconds: float


class SqlConsole:
    """Expose a database's game tables as views in an isolated catalog, without copying data.

    Schema name collisions are resolved as `<name>_<game_id>`. The unsuffixed name goes to `first_game_id`, or
    otherwise to the lowest game id.
    """

    def __init__(
        self, warehouse: Store, database: str, first_game_id: int | None = None
    ):
        games = warehouse.games().where(lambda game: game.database_name == database)
        if not games:
            raise ValueError(f"No game belongs to a database named {database!r}.")
        self.games = _with_unique_schema_names(games, first_game_id)
        self.database = database
        self._session = create_isolated_session(warehouse.spark)
        self._session.conf.set("spark.sql.variable.substitute", "false")
        self._session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
        for game in self.games:
            # Spark requires a schema location even though views store no data there.
            location = scratch_path(warehouse.spark)
            self._session.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(game.schema_name)} LOCATION '{location}'"
            )
        run_concurrently(
            warehouse.spark,
            *(partial(self._publish, warehouse, table) for table in LOAD_ORDER),
        )

    def run(self, statement: str) -> QueryResult:
        """Execute a statement eagerly. Errors are returned in the result, and the console stays usable."""
        start_time = time.monotonic()
        rows = error = None
        try:
            rows = checkpoint(self._checked_query(statement))
        except Py4JJavaError as exc:
            error = exc.java_exception.getMessage()
        except (PySparkException, StatementNotAllowedError) as exc:
            error = str(exc)
        return QueryResult(rows, error, time.monotonic() - start_time)

    def _publish(self, warehouse: Store, table: StarTable) -> None:
        path = warehouse.path(table.loaded)
        if not warehouse.has_files(table.loaded):
            # The view's schema is inferred from Parquet, so write an empty file for a table that has none.
            path = scratch_path(warehouse.spark)
            materialize(warehouse.read(table.loaded), path)
        for game in self.games:
            names = (table.key, *table.values)
            columns = ", ".join(
                f"{name} AS {quote_identifier(published_name(name, game.second_dim))}"
                for name in names
            )
            self._session.sql(
                f"CREATE VIEW {table_name(game, table)} AS "
                f"SELECT {columns} FROM parquet.{quote_identifier(path)} WHERE game_id = {game.game_id}"
            )

    def _checked_query(self, statement: str) -> DataFrame:
        statement = _STATEMENT_END.sub("", statement)
        try:
            # Spark executes commands eagerly. Parentheses make anything but a query fail to parse.
            query = self._session.sql(f"({statement}\n)")
        except ParseException as exc:
            raise StatementNotAllowedError(
                f"Only a single query is allowed, and this text is not one. {str(exc).strip()}"
            ) from None

        nodes = []
        json.loads(
            query._jdf.queryExecution().analyzed().toJSON(), object_hook=nodes.append
        )
        node_counts = Counter(
            node["class"].rpartition(".")[2] for node in nodes if "class" in node
        )
        schemas = {
            node.get("database")
            for node in nodes
            if node.get("product-class", "").endswith(".TableIdentifier")
        }
        if any(node_counts[node_type] for node_type in _EXTERNAL_CODE_NODES):
            raise StatementNotAllowedError(
                "Queries may not run scripts or Java methods."
            )
        # Each published view contains exactly one scan, so any extra scan reads data outside the views.
        has_extra_scan = (
            sum(node_counts[node_type] for node_type in _SCAN_NODES)
            > node_counts["View"]
        )
        if has_extra_scan or schemas - {
            game.schema_name.lower() for game in self.games
        }:
            raise StatementNotAllowedError(
                f"Only the tables of database {self.database} can be read."
            )
        return query


def _with_unique_schema_names(games: Games, first_game_id: int | None) -> Games:
    games_by_schema = {}
    for game in sorted(games, key=lambda game: game.game_id != first_game_id):
        name = game.schema_name
        while name.lower() in games_by_schema:
            name += f"_{abs(game.game_id)}"
        games_by_schema[name.lower()] = game._replace(schema_name=name)
    return Games(games.spark, tuple(sorted(games_by_schema.values())))


def split_statements(lines: Iterable[str]) -> Iterator[str]:
    """Group input lines into statements, each terminated by a trailing ';', a blank line or the end of input."""
    buffer = ""
    for line in lines:
        buffer += line
        if buffer.strip() and (not line.strip() or _STATEMENT_END.search(line)):
            yield buffer.strip()
            buffer = ""
    if buffer.strip():
        yield buffer.strip()


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_name(game: Game, table: StarTable) -> str:
    """Return the quoted, schema-qualified name of a game's table in the console."""
    return f"{quote_identifier(game.schema_name)}.{quote_identifier(published_name(table.loaded.name, game.second_dim))}"
