"""Parse the manually maintained lists, which have one name or one 'name - gender' pair per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import trim
from rosterlake.functions.web import build_page_url
from rosterlake.games import Games
from rosterlake.operators.joins import last_per_key, lookup_join

_SEPARATOR = "-"


def build_listed_urls(lines: DataFrame, games: Games) -> DataFrame:
    """Return every line of the games' name lists with the `url` of the page it references."""
    with_wiki_url = games.with_settings(games.rows_of(lines), "wiki_url")
    return with_wiki_url.select(
        *lines.columns, build_page_url("wiki_url", "line").alias("url")
    )


def listed_pages(lines: DataFrame, games: Games) -> DataFrame:
    """Return the distinct pages referenced by non-empty lines, each with the id of the first line referencing it."""
    listed_urls = build_listed_urls(lines.where("line != ''"), games)
    return listed_urls.groupBy("game_id", "url").agg(
        F.min("line_id").alias("first_line_id")
    )


def split_gender_lines(lines: DataFrame) -> DataFrame:
    """Add `name` and `gender`. Both are null unless the line has exactly one hyphen."""
    tokens = F.split("line", _SEPARATOR)
    pair = F.when(F.size(tokens) == 2, tokens)
    return lines.withColumns({"name": trim(pair[0]), "gender": trim(pair[1])})


def malformed_gender_lines(lines: DataFrame) -> DataFrame:
    return split_gender_lines(lines).where("name IS NULL").select(lines.columns)


def build_gender_lookup(lines: DataFrame) -> DataFrame:
    """Return one gender per game and name, keeping the last line when a name is duplicated."""
    entries = split_gender_lines(lines).where("name IS NOT NULL").drop("line")
    return last_per_key(entries, ["game_id", "name"], ["line_id"])


def classify_gender_lines(lines: DataFrame) -> DataFrame:
    """Classify each line's `outcome` as 'used', 'superseded' by a later line with the same name, or 'malformed'."""
    entries = split_gender_lines(lines)
    duplicates = (
        entries.where("name IS NOT NULL")
        .groupBy("game_id", "name")
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_line_id"))
        .where("lines > 1")
    )
    outcome = "CASE WHEN name IS NULL THEN 'malformed' WHEN line_id < last_line_id THEN 'superseded' ELSE 'used' END"
    joined = lookup_join(entries, duplicates, ["game_id", "name"])
    return joined.selectExpr(
        "line_id", "game_id", "name", "gender", f"{outcome} AS outcome"
    )
