"""I/O for manually maintained files: JSON configuration, text name lists and historical CSV records."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from rosterlake.games import Games
from rosterlake.model import (
    CORRECTIONS,
    GAMES,
    LIST_LINES,
    RECORD_FILES,
    ROSTER_ADDRESSES,
    Table,
)
from rosterlake.operators.ordering import number_rows
from rosterlake.scratch import materialize


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of objects as the `games` table."""
    required_columns = [
        "game_id",
        "database_name",
        "schema_name",
        "layout",
        "second_dim",
        "wiki_url",
    ]
    return Games.from_table(_read_json(spark, path, GAMES, required_columns)).to_frame()


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of objects as the `corrections` table."""
    return _read_json(
        spark, path, CORRECTIONS, ["rule_id", "game_id", "set_column", "new_value"]
    )


def read_roster_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of objects as the `roster_addresses` table."""
    return _read_json(spark, path, ROSTER_ADDRESSES, ROSTER_ADDRESSES.columns)


def read_name_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read `<path>/game_id=<id>/*.txt` as `list_lines`, numbering lines by game, file name and position."""
    lines = _game_file_reader(spark, "txt").text(path, lineSep="\n")
    lines_with_position = lines.select(
        "game_id",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    sort_columns = ["game_id", "file_name", "file_block_start", "position"]
    return LIST_LINES.conform(
        number_rows(materialize(lines_with_position), [], sort_columns, "line_id")
    )


def write_name_lists(lines: DataFrame, path: str) -> None:
    """Write each game's lines sorted by `line_no`. Long lists span several files, whose names preserve that order."""
    sorted_lines = lines.repartitionByRange("game_id", "line_no").sortWithinPartitions(
        "game_id", "line_no"
    )
    writer = sorted_lines.select("game_id", "line").write.partitionBy("game_id")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(path)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `<path>/game_id=<id>/*.csv` as `record_files`, one row per file, numbered by game and file name."""
    files = _game_file_reader(spark, "csv").text(path, wholetext=True)
    files_with_name = files.selectExpr(
        "game_id", "_metadata.file_name", "value AS content"
    )
    return RECORD_FILES.conform(
        number_rows(files_with_name, [], ["game_id", "file_name"], "file_id")
    )


def _read_json(
    spark: SparkSession, path: str, table: Table, required_columns: list[str]
) -> DataFrame:
    """Eagerly read and validate the whole file, so that invalid input fails before anything is overwritten."""
    df = materialize(
        spark.read.schema(table.schema)
        .options(multiLine=True, mode="FAILFAST")
        .json(path)
    )
    if invalid_row := df.where(
        " OR ".join(f"{column} IS NULL" for column in required_columns)
    ).first():
        raise ValueError(
            f"An entry in {path} lacks one of {', '.join(required_columns)}: {invalid_row.asDict()}"
        )
    return df


def _game_file_reader(spark: SparkSession, extension: str) -> DataFrameReader:
    return spark.read.schema("value string, game_id bigint").option(
        "pathGlobFilter", f"*.{extension}"
    )
