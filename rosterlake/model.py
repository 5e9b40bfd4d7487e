"""The data model: page layouts, table definitions, and each game's star schema with its two dimensions."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

INFOBOX_REGION = "infobox_region"
INFOBOX_FACTION = "infobox_faction"
LISTING_REGION = "listing_region"
LISTING_FACTION = "listing_faction"
RAGGED_LISTING = "ragged_listing"

# Layouts with one page per character, driven by a manually maintained name list.
NAME_LIST_LAYOUTS = (INFOBOX_REGION, INFOBOX_FACTION)

# Attributes collected for each character.
RECORD_VALUE_COLUMNS = ("name", "gender", "affiliation", "release_date")

# A character's natural key is its exact name within a game. Records are ordered by time, with the id as tiebreaker.
CHARACTER_KEY = ("name", "game_id")
COLLECTION_ORDER = ("staged_at", "record_id")


class SubpartitionSpec(NamedTuple):
    """An innermost partition `column` derived from a SQL `expression`. Updates rewrite only affected subpartitions."""

    column: str
    expression: str


def partition_by_day(timestamp_col: str) -> SubpartitionSpec:
    return SubpartitionSpec(
        "day", f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def partition_by_hash(n_buckets: int, *columns: str) -> SubpartitionSpec:
    """Partition by hash. The column name includes the bucket count, so a restart with a different count is rejected."""
    return SubpartitionSpec(
        f"bucket_of_{n_buckets}", f"pmod(xxhash64({', '.join(columns)}), {n_buckets})"
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, optional partition column and optional subpartitioning (`slices`)."""

    name: str
    schema: str
    partition: str | None = None
    slices: SubpartitionSpec | None = None

    @property
    def folder_columns(self) -> list[str]:
        return [
            column
            for column in (self.partition, self.slices and self.slices.column)
            if column
        ]

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(maxsplit=1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` by name, in schema order, and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )


# Configuration tables.
GAMES = Table(
    "games",
    "game_id bigint, database_name string, schema_name string, layout string, second_dim string, wiki_url string, "
    "player_name string, anchor_name string, stop_name string, male_marker string",
)
CORRECTIONS = Table(
    "corrections",
    "rule_id bigint, game_id bigint, match_name string, match_affiliation string, match_year int, "
    "set_column string, new_value string",
)
ROSTER_ADDRESSES = Table(
    "roster_addresses", "game_id bigint, listing_no bigint, url string"
)

# Raw input tables.
LIST_LINES = Table("list_lines", "line_id bigint, game_id bigint, line string")
PAGE_FETCHES = Table(
    "page_fetches",
    "fetch_id bigint, game_id bigint, url string, listing_no bigint, fetched_at timestamp, status int, "
    "reason string, redirect_url string, html string",
)
RECORD_FILES = Table("record_files", "file_id bigint, game_id bigint, content string")

# Record tables, with values still as strings. Collected records arrive with an id; extracts are numbered per game.
VALUES_SCHEMA = "name string, gender string, affiliation string, release_date string"
RECORD_SCHEMA = f"record_id bigint, game_id bigint, {VALUES_SCHEMA}"
CHARACTER_RECORDS = Table("character_records", f"{RECORD_SCHEMA}, staged_at timestamp")
EXTRACTED_RECORDS = Table(
    "extracted_records", f"game_id bigint, ordinal bigint, {VALUES_SCHEMA}", "game_id"
)

# `collected` holds the original values of records modified by cleaning.
COLLECTED_TYPE = (
    "struct<name:string,gender:string,affiliation:string,release_date:string>"
)
CLEANED_RECORDS = Table(
    "cleaned_records",
    f"{CHARACTER_RECORDS.schema}, collected {COLLECTED_TYPE}",
    "game_id",
)
CLEANED_EXTRACTS = Table(
    "cleaned_extracts",
    f"{EXTRACTED_RECORDS.schema}, collected {COLLECTED_TYPE}",
    "game_id",
)
REJECTED_RECORDS = Table(
    "quarantine_records",
    f"{RECORD_SCHEMA}, verdict string, cleaned_date string",
    "game_id",
)

# Star schema staging tables.
STAGED_GENDERS = Table(
    "staged_genders",
    "row_id bigint, game_id bigint, gender_id bigint, gender string",
    "game_id",
)
STAGED_AFFILIATIONS = Table(
    "staged_affiliations",
    "row_id bigint, game_id bigint, affiliation_id bigint, affiliation string",
    "game_id",
)
STAGED_FACTS = Table(
    "staged_facts",
    "row_id bigint, game_id bigint, character_id bigint, name string, gender_id bigint, affiliation_id bigint, "
    "release_date string",
    "game_id",
)

# Loaded dimension and fact tables.
GENDER_DIM = Table(
    "gender_dim", "game_id bigint, gender_id bigint, gender string", "game_id"
)
AFFILIATION_DIM = Table(
    "affiliation_dim",
    "game_id bigint, affiliation_id bigint, affiliation string",
    "game_id",
)
CHARACTER_INFO = Table(
    "character_info",
    "game_id bigint, character_id bigint, name string, gender_id bigint, affiliation_id bigint, release_date date",
    "game_id",
    # Blocks of 1M ids map round-robin to 256 subpartitions, so a small game uses one and new characters are co-located.
    SubpartitionSpec("id_block", "pmod(character_id DIV 1000000, 256)"),
)


@dataclass(frozen=True)
class StarTable:
    """A fact or dimension table. `key` is unique within a game; for a dimension, `name` is also the label column."""

    name: str
    key: str
    staged: Table
    loaded: Table

    @property
    def primary_key(self) -> list[str]:
        return ["game_id", self.key]

    @property
    def values(self) -> list[str]:
        return [
            column for column in self.loaded.columns if column not in self.primary_key
        ]


GENDER = StarTable("gender", "gender_id", STAGED_GENDERS, GENDER_DIM)
AFFILIATION = StarTable(
    "affiliation", "affiliation_id", STAGED_AFFILIATIONS, AFFILIATION_DIM
)
FACTS = StarTable("character", "character_id", STAGED_FACTS, CHARACTER_INFO)

DIMENSIONS = (GENDER, AFFILIATION)
LOAD_ORDER = (GENDER, AFFILIATION, FACTS)
LOADED_TABLES = tuple(table.loaded for table in LOAD_ORDER)

# One DataFrame per star schema table, covering any number of games.
StarSchema = dict[StarTable, DataFrame]


def published_name(name: str, second_dim: str) -> str:
    """Return the table or column name exposed in SQL, replacing 'affiliation': e.g. `region_dim` or `faction_id`."""
    return name.replace(AFFILIATION.name, second_dim)
