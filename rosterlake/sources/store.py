"""A directory of Parquet tables with declared schemas, on any file system that Spark supports."""

import hashlib
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from rosterlake.games import Games
from rosterlake.model import (
    CHARACTER_RECORDS,
    GAMES,
    LOAD_ORDER,
    StarSchema,
    StarTable,
    Table,
)
from rosterlake.operators.sizing import core_count, fits_one_file, fits_one_task
from rosterlake.scratch import hadoop_path, shared_folder
from rosterlake.session import apply_default_settings, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """Stores table `t` as the file or directory `<root>/t.parquet`, so one job's output can be another's input."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        apply_default_settings(self.spark)

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> "Store":
        """Return the store at `root`, or a new store in the cluster's shared directory if `root` is None."""
        if root is None:
            root = f"{shared_folder(spark)}/rosterlake-output-{uuid.uuid4().hex}"
            log.info("writing to %s", root)
        return cls(spark, root)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has_files(self, table: Table) -> bool:
        """Return whether any data was committed. A failed first write leaves a directory with only hidden files."""
        return self._first_entry(self.path(table)) is not None

    def read(self, table: Table) -> DataFrame:
        return self._scan(table).selectExpr(*table.columns)

    def read_folders(
        self, table: Table, partitions: Collection[str], include: bool = True
    ) -> DataFrame:
        """Read the given partitions (e.g. 'day=2025-01-06'), or all others if `include` is False.

        Partition pruning ensures that no other files are opened.
        """
        predicate = _partition_path(table).isin(*partitions)
        return (
            self._scan(table)
            .where(predicate if include else ~predicate)
            .selectExpr(*table.columns)
        )

    def fingerprint(self, *tables: Table) -> str:
        """Hash the tables' file names and modification times for change detection."""
        metadata = []
        for table in tables:
            file_system, location = hadoop_path(self.spark, self.path(table))
            metadata += [
                file_system.getFileStatus(location).getModificationTime(),
                *sorted(self.read(table).inputFiles()),
            ]
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def games(self) -> Games:
        return Games.from_table(self.read(GAMES))

    def records(self, *columns: str) -> DataFrame:
        """Read distinct character records with their IDs and `columns`. Deduplicates map-side before the shuffle."""
        return (
            self.read(CHARACTER_RECORDS)
            .select("record_id", "game_id", *columns)
            .distinct()
        )

    def staged_star(self) -> StarSchema:
        return {star_table: self.read(star_table.staged) for star_table in LOAD_ORDER}

    def loaded_star(self, star_tables: Sequence[StarTable] = LOAD_ORDER) -> StarSchema:
        return {star_table: self.read(star_table.loaded) for star_table in star_tables}

    def create(self, *tables: Table) -> None:
        """Create missing tables so that they can be read as empty. Existing tables are left unchanged."""
        for table in tables:
            file_system, location = hadoop_path(self.spark, self.path(table))
            if not file_system.exists(location):
                file_system.mkdirs(location)

    def copy_absent(self, source: "Store", *tables: Table) -> None:
        """Initialize each table that has no data files by copying it from `source`."""
        missing_tables = [table for table in tables if not self.has_files(table)]
        run_concurrently(
            self.spark,
            *(
                partial(self.append, table, source.read(table))
                for table in missing_tables
            ),
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        _build_writer(table, rows).mode("append").parquet(self._path_to_add_to(table))

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return a DataFrame that reads it back."""
        _build_writer(table, rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path(table))
        return self.read(table)

    def replace_partitions(
        self, table: Table, rows: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite only the partitions present in `rows`.

        Spark stages the new partitions and commits them once every task has succeeded, so a partition is never partly
        visible and a failed write leaves the existing data readable. Set `clustered` to skip the shuffle when rows are
        already clustered by partition.
        """
        writer = _build_writer(table, rows, clustered).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path_to_add_to(table)
        )

    def replace_folders(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str],
        clustered: bool = False,
    ) -> None:
        """Like `replace_partitions`, but also truncate anything under the top-level `partitions` that gets no rows."""
        path = self._path_to_add_to(table)
        overwrite_partitions(
            _repartition_for_write(table, rows, clustered),
            table.folder_columns,
            partitions,
            path,
            "parquet",
        )

    def replace_games(
        self, table: Table, rows: DataFrame, games: Games, clustered: bool = False
    ) -> None:
        """Replace all data for `games` with `rows` in a table partitioned by game."""
        self.replace_folders(table, rows, game_folders(games), clustered)

    def rows_beside(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in `rows`."""
        return self.read_folders(table, collect_partition_folders(table, rows))

    def upsert(self, table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently upsert `rows` into a partitioned table, matching on `keys`.

        Only affected partitions are read and rewritten. `rows` is evaluated three times, so it should be materialized.
        """
        rows = table.conform(rows)
        if self.has_files(table):
            rows = (
                self.rows_beside(table, rows)
                .join(rows, list(keys), "left_anti")
                .unionByName(rows)
            )
        self.replace_partitions(table, rows)

    def mark(self, event: str) -> None:
        """Write an empty marker file that records `event` across runs."""
        file_system, location = hadoop_path(self.spark, f"{self.root}/_marks/{event}")
        file_system.create(location).close()

    def is_marked(self, event: str) -> bool:
        file_system, location = hadoop_path(self.spark, f"{self.root}/_marks/{event}")
        return file_system.exists(location)

    def _scan(self, table: Table) -> DataFrame:
        schema = (
            f"{table.schema}, {table.slices.column} string"
            if table.slices
            else table.schema
        )
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _first_entry(self, directory: str) -> str | None:
        """Return the name of any data file or partition directory in `directory`, or None if there is none."""
        file_system, location = hadoop_path(self.spark, directory)
        entries = (
            file_system.listStatus(location) if file_system.exists(location) else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return next((name for name in names if not name.startswith(("_", "."))), None)

    def _path_to_add_to(self, table: Table) -> str:
        """Validate the table's existing partition layout and return its path.

        Spark would otherwise write partitions next to files with a different layout, then silently read only some.
        """
        directory = self.path(table)
        for column in (*table.folder_columns, ""):
            if (entry := self._first_entry(directory)) is None:
                break
            if entry.rpartition("=")[0] != column:
                raise ValueError(
                    f"{self.path(table)} is not laid out as this job writes it; use another folder."
                )
            directory = f"{directory}/{entry}"
        return self.path(table)


def game_folders(games: Games) -> set[str]:
    return {f"game_id={game.game_id}" for game in games}


def collect_partition_folders(table: Table, rows: DataFrame) -> set[str]:
    """Return the partition paths of `table` present in `rows`. Runs a Spark job that collects one row per partition."""
    return {
        row[0]
        for row in _with_derived_partition_column(table, rows)
        .select(_partition_path(table))
        .distinct()
        .collect()
    }


def overwrite_partitions(
    rows: DataFrame,
    partition_columns: Sequence[str],
    partitions: Collection[str],
    path: str,
    file_format: str,
    **options: str | bool,
) -> None:
    """Overwrite the partitions present in `rows`, and truncate any others under the top-level `partitions`."""
    file_system, pattern = hadoop_path(
        rows.sparkSession,
        "/".join([path, *(f"{column}=*" for column in partition_columns)]),
    )
    # Spark generates new file names on every write, so a remaining old file means its partition received no rows.
    old_files = {}
    for directory in (
        status.getPath() for status in file_system.globStatus(pattern) or ()
    ):
        segments = directory.toString().split("/")[-len(partition_columns) :]
        if segments[0] in partitions and (files := file_system.listStatus(directory)):
            old_files["/".join(segments)] = files[0].getPath()

    rows.write.save(
        path,
        file_format,
        "overwrite",
        partitionBy=partition_columns,
        partitionOverwriteMode="dynamic",
        **options,
    )
    for partition, old_file in old_files.items():
        if file_system.exists(old_file):
            rows.drop(*partition_columns).limit(0).write.save(
                f"{path}/{partition}", file_format, "overwrite", **options
            )


def _partition_path(table: Table) -> Column:
    return F.concat_ws(
        "/", *(F.expr(f"'{column}=' || {column}") for column in table.folder_columns)
    )


def _with_derived_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn(table.slices.column, F.expr(table.slices.expression))
        if table.slices
        else rows
    )


def _build_writer(
    table: Table, rows: DataFrame, clustered: bool = False
) -> DataFrameWriter:
    return _repartition_for_write(table, rows, clustered).write.partitionBy(
        table.folder_columns
    )


def _repartition_for_write(table: Table, rows: DataFrame, clustered: bool) -> DataFrame:
    """Conform `rows` to the table's schema and repartition as needed to avoid writing many small files."""
    rows = _with_derived_partition_column(table, table.conform(rows))
    if not table.folder_columns or (clustered and not fits_one_task(rows)):
        return rows
    if fits_one_file(rows):
        # Creating partition directories dominates small writes, so spread that work across all cores.
        return rows.repartition(core_count(rows), *table.folder_columns)
    # Rebalancing writes one file per small partition and splits large ones across as many tasks as needed.
    return rows.hint("rebalance", *table.folder_columns)
