"""Read and write records as CSV, the format used to persist them between runs and export them to users."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.csv_text import (
    null_if_missing,
    split_fields,
    split_records,
    unquote,
)
from rosterlake.functions.text import null_if_empty
from rosterlake.games import Games
from rosterlake.model import RECORD_VALUE_COLUMNS, VALUES_SCHEMA
from rosterlake.operators.ordering import number_rows
from rosterlake.operators.sizing import repartition_if_small
from rosterlake.session import run_concurrently
from rosterlake.sources.store import game_folders, overwrite_partitions

# Accepted header names for each column, in order of preference.
_HEADER_ALIASES = {
    "name": ("name",),
    "gender": ("gender",),
    "affiliation": ("region", "faction"),
    "release_date": ("release_date",),
}

# RFC 4180 quoting, preserving whitespace and line breaks in values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_FILE_SCHEMA = f"row_index bigint, {VALUES_SCHEMA}"


def parse_record_files(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into one row per record, with its `record_no`, raw `text` and `well_formed` flag.

    Columns are resolved by header name, so index columns and any column order are supported. A record whose field
    count differs from the header's gets null values.
    """
    lines = repartition_if_small(files).select(
        "file_id", "game_id", split_records("content").alias("lines")
    )
    with_header = lines.withColumn(
        "header", F.transform(split_fields(F.get("lines", 0)), unquote)
    )
    with_positions = with_header.select(
        "file_id",
        "game_id",
        "lines",
        F.size("header").alias("width"),
        F.struct(
            *(
                _find_header_index(aliases).alias(col)
                for col, aliases in _HEADER_ALIASES.items()
            )
        ).alias("positions"),
    )
    # `posexplode_outer` stops Spark from inferring an empty-array filter, which would split every file a second time.
    records = (
        with_positions.select(
            "*", F.posexplode_outer("lines").alias("record_no", "text")
        )
        .where("record_no > 0")
        .withColumn("fields", split_fields("text"))
        .withColumn("well_formed", F.expr("size(fields) = width"))
        .withColumns(
            {
                col: F.expr(f"IF(well_formed, fields[positions.{col}], NULL)")
                for col in RECORD_VALUE_COLUMNS
            }
        )
    )
    value_columns = (
        null_if_missing(unquote(F.col(col))).alias(col) for col in RECORD_VALUE_COLUMNS
    )
    return records.select(
        "file_id",
        F.col("record_no").cast("bigint"),
        "game_id",
        *value_columns,
        "well_formed",
        "text",
    )


def _find_header_index(aliases: tuple[str, ...]) -> Column:
    """Return the zero-based header index of the first matching alias, or null if none match."""
    return (
        F.coalesce(
            *(F.nullifzero(F.array_position("header", alias)) for alias in aliases)
        )
        - 1
    ).cast("int")


def index_records(records: DataFrame, games: Games) -> DataFrame:
    """Filter records to `games` and add a zero-based `row_index` within each game."""
    return number_rows(
        games.rows_of(records), ["game_id"], ["record_id"], "row_index", start=0
    )


def write_record_folders(indexed_records: DataFrame, games: Games, path: str) -> None:
    """Write a CSV partition for each game that has records, overwriting the game's existing files.

    Each file starts with a header: an unnamed row index, name, gender, the game's second dimension, release_date.
    """

    def write_partitions(second_dim: str) -> None:
        matching_games = games.where(lambda game: game.second_dim == second_dim)
        rows = (
            matching_games.rows_of(indexed_records)
            .select("game_id", "row_index", *RECORD_VALUE_COLUMNS)
            .sortWithinPartitions("game_id", "row_index")
            .withColumnsRenamed({"row_index": "", "affiliation": second_dim})
        )
        overwrite_partitions(
            rows, ["game_id"], game_folders(matching_games), path, "csv", **_CSV_OPTIONS
        )

    second_dims = {
        *_HEADER_ALIASES["affiliation"],
        *(game.second_dim for game in games),
    }
    run_concurrently(
        indexed_records.sparkSession,
        *(partial(write_partitions, dim) for dim in second_dims),
    )


def read_record_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_record_folders`. CSV cannot distinguish empty strings from null; both read as null."""
    rows = (
        spark.read.schema(f"{_FILE_SCHEMA}, game_id bigint")
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(path)
    )
    return rows.select(
        "game_id",
        "row_index",
        *(null_if_empty(col).alias(col) for col in RECORD_VALUE_COLUMNS),
    )
