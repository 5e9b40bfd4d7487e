"""Game configuration used by every pipeline stage.

`game_id` is the most skewed key in the data, and the settings are a manually maintained table with one small row per
game, so they are collected once. Game filters are pushed down to the scan for partition pruning, and joins to the
settings avoid a shuffle as long as the settings fit within the broadcast threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.model import GAMES
from rosterlake.operators.joins import salted_join
from rosterlake.operators.sizing import broadcast_limit
from rosterlake.session import create_local_dataframe


class Game(NamedTuple):
    game_id: int
    database_name: str
    schema_name: str
    layout: str
    second_dim: str
    wiki_url: str
    player_name: str | None
    anchor_name: str | None
    stop_name: str | None
    male_marker: str | None


@dataclass(frozen=True)
class Games:
    """A selection of games from a settings table, ordered by id."""

    spark: SparkSession
    chosen: tuple[Game, ...]

    @classmethod
    def from_table(cls, settings_df: DataFrame) -> "Games":
        rows = settings_df.select(*Game._fields).collect()
        if len({row.game_id for row in rows} - {None}) < len(rows):
            raise ValueError("Every game in the settings needs a game_id of its own.")
        return cls(settings_df.sparkSession, tuple(sorted(Game(*row) for row in rows)))

    def __iter__(self) -> Iterator[Game]:
        return iter(self.chosen)

    def __len__(self) -> int:
        return len(self.chosen)

    def where(self, predicate: Callable[[Game], bool]) -> "Games":
        return Games(self.spark, tuple(filter(predicate, self)))

    def with_layout(self, *layouts: str) -> "Games":
        return self.where(lambda game: game.layout in layouts)

    def without_layout(self, *layouts: str) -> "Games":
        return self.where(lambda game: game.layout not in layouts)

    def found_in(self, df: DataFrame) -> "Games":
        """Return the games present in `df`. Triggers a Spark job that collects at most one id per game."""
        present_ids = {
            row.game_id
            for row in self.rows_of(df).select("game_id").distinct().collect()
        }
        return self.where(lambda game: game.game_id in present_ids)

    def not_found_in(self, df: DataFrame) -> "Games":
        present_games = set(self.found_in(df))
        return self.where(lambda game: game not in present_games)

    def own_row(self) -> Column:
        """Return a predicate matching rows whose `game_id` is in this selection."""
        ids = ", ".join(f"{game.game_id}L" for game in self)
        return F.expr(f"game_id IN ({ids})" if ids else "false")

    def rows_of(self, df: DataFrame) -> DataFrame:
        return df.where(self.own_row())

    def with_settings(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given string settings on `game_id`. They are null for games outside this selection."""
        settings_df = self.to_frame().select("game_id", *columns)
        estimated_bytes = sum(
            32 + len((getattr(game, name) or "").encode())
            for game in self
            for name in columns
        )
        if estimated_bytes <= broadcast_limit(df):
            return df.join(F.broadcast(settings_df), "game_id", "left")
        return salted_join(df, settings_df, ["game_id"], "left")

    def to_frame(self) -> DataFrame:
        return create_local_dataframe(self.spark, self, GAMES.schema)
