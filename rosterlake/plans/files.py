"""File import and export of records and rosters, for other runs and external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.model import FACTS, GAMES, RECORD_FILES, RECORD_VALUE_COLUMNS, Table
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.star import with_labels
from rosterlake.scratch import materialize
from rosterlake.sources.record_files import (
    index_records,
    parse_record_files,
    read_record_folders,
    write_record_folders,
)
from rosterlake.sources.store import Store

RECORD_FOLDER = "records.csv"
MALFORMED_CSV = Table(
    "quarantine_csv_records",
    "file_id bigint, record_no bigint, game_id bigint, text string",
)
FLAT_ROSTER = Table(
    "flat_roster",
    "game_id bigint, character_id bigint, database_name string, schema_name string, second_dim string, "
    "name string, gender string, affiliation string, release_date date, database string",
    "database",
)


def read_record_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the saved CSV files into a common schema, and quarantine records with too few or too many fields."""
    return parse_and_quarantine_records(
        Store(spark, data_dir), Store.for_output(spark, output_dir)
    )


def write_record_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each game's records as CSV under `records.csv` with a zero-based row index, then read them back."""
    source = Store(spark, data_dir)
    games = source.games()
    path = f"{Store.for_output(spark, output_dir).root}/{RECORD_FOLDER}"
    write_record_folders(
        index_records(source.records(*RECORD_VALUE_COLUMNS), games), games, path
    )
    return read_record_folders(spark, path)


def export_flat_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all loaded characters with labels in place of ids, partitioned by database. No fact row is dropped."""
    source = Store(spark, data_dir)
    star = source.loaded_star()
    roster = lookup_join(with_labels(star[FACTS], star), source.read(GAMES), "game_id")
    # Partition by a copy of the column, so that each partition's files are complete when shared on their own.
    roster = roster.withColumn("database", F.col("database_name"))
    return (
        Store.for_output(spark, output_dir)
        .overwrite(FLAT_ROSTER, roster)
        .drop("database")
    )


def parse_and_quarantine_records(source: Store, output: Store) -> DataFrame:
    """Parse the record files once, quarantine malformed records with their raw text, and return all records."""
    parsed = parse_record_files(source.read(RECORD_FILES))
    records = materialize(
        parsed.selectExpr("* EXCEPT (text)", "IF(well_formed, NULL, text) AS text")
    )
    output.overwrite(MALFORMED_CSV, records.where("NOT well_formed"))
    return records.drop("text")
