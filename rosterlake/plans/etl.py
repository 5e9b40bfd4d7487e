"""End-to-end pipeline runs: extract, clean, transform and load for every configured game."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.games import Games
from rosterlake.model import (
    CLEANED_EXTRACTS,
    CORRECTIONS,
    EXTRACTED_RECORDS,
    FACTS,
    GAMES,
    LOADED_TABLES,
    RECORD_VALUE_COLUMNS,
    REJECTED_RECORDS,
    VALUES_SCHEMA,
    Table,
)
from rosterlake.operators.cleaning import (
    accepted,
    clean_records_with_lineage,
    clean_records,
    judge_records,
    rejected,
)
from rosterlake.operators.extractors import LINEAGE_COLUMNS
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.ordering import number_rows
from rosterlake.operators.star import denormalize_facts
from rosterlake.plans.extract import MISSED_PAGES, Extraction
from rosterlake.plans.files import parse_and_quarantine_records
from rosterlake.plans.load import replace_stars
from rosterlake.plans.refresh import merge_records
from rosterlake.plans.transform import read_staged_stars, stage_stars
from rosterlake.scratch import materialize, scratch_scope
from rosterlake.session import run_concurrently
from rosterlake.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_FILE_RECORDS = Table(
    "quarantine_file_records",
    f"file_id bigint, record_no bigint, game_id bigint, {VALUES_SCHEMA}, verdict string",
    "game_id",
)

# The records that transform stages for a merge, and the actions applied by the latest merge.
ACCEPTED_RECORDS = Table(
    "accepted_records",
    "game_id bigint, ordinal bigint, name string, gender string, affiliation string, release_date date",
)
MERGE_ACTIONS = Table(
    "merge_actions", "game_id bigint, character_id bigint, action string"
)

# Retry limit for a scheduled task, and the delay before each retry.
MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)

Tasks = Mapping[str, Callable[[], None]]


@dataclass(frozen=True)
class EtlPipeline:
    """The tasks of an ETL run. Each reads the previous task's output and overwrites its own, so it is safe to rerun.

    With `from_record_files`, extract and clean are skipped and transform reads the saved CSV files. With `merge`,
    characters are upserted into the loaded star schemas and keep their ids; otherwise the star schemas are replaced.
    With `as_of`, only fetches before that time are used.
    """

    source: Store
    output: Store
    from_record_files: bool = False
    merge: bool = False
    as_of: datetime | None = None

    def tasks(self) -> Tasks:
        upstream_tasks = (
            {}
            if self.from_record_files
            else {"extract": self.extract, "clean": self.clean}
        )
        return {**upstream_tasks, "transform": self.transform, "load": self.load}

    def extract(self) -> None:
        Extraction(self.source, as_of=self.as_of).stage(self.output)

    def clean(self) -> None:
        games = self.source.games()
        cleaned = clean_records(
            self._records(EXTRACTED_RECORDS), games, self.source.read(CORRECTIONS)
        )
        self.output.replace_games(CLEANED_EXTRACTS, cleaned, games, clustered=True)

    def transform(self) -> None:
        games = self.source.games()
        if self.from_record_files:
            records = games.rows_of(
                parse_and_quarantine_records(self.source, self.output).where(
                    "well_formed"
                )
            )
            records = number_rows(
                records, ["game_id"], ["file_id", "record_no"], "ordinal"
            )
        else:
            records = games.rows_of(self._records(CLEANED_EXTRACTS))
        quarantine_table = (
            REJECTED_FILE_RECORDS if self.from_record_files else REJECTED_RECORDS
        )
        stage = (
            self._stage_for_merge if self.merge else partial(stage_stars, self.output)
        )
        # Materialize to avoid reparsing all dates for every verdict filter and every write.
        stage(materialize(judge_records(records, games)), games, quarantine_table)

    def load(self) -> None:
        """Load the staged data. A game with no staged rows keeps its existing star schema.

        The game settings are copied too, so that reports and the SQL console need only the output directory.
        """
        games = self.source.games()
        if self.merge:
            self.output.create(*LOADED_TABLES)
            # All records of a run belong to one batch, so their order alone determines the latest.
            facts = merge_records(
                self.output,
                self._records(ACCEPTED_RECORDS).withColumn("staged_at", F.lit(0)),
            )
            self.output.overwrite(MERGE_ACTIONS, facts.where("action != 'kept'"))
        else:
            star = read_staged_stars(self.output, games)
            staged_games = games.found_in(
                union_all(df.select("game_id") for df in star.values())
            )
            replace_stars(self.output, star, staged_games)
        if self.output != self.source:
            self.output.overwrite(GAMES, games.to_frame())

    def _stage_for_merge(
        self, validated: DataFrame, games: Games, quarantine_table: Table
    ) -> None:
        """Stage accepted records and quarantine the rest. Skip blocked games to avoid re-merging stale records."""
        if not self.from_record_files:
            games = games.not_found_in(
                self.output.read(MISSED_PAGES).where("route = 'blocked'")
            )
        validated = games.rows_of(validated)
        run_concurrently(
            self.output.spark,
            partial(self.output.overwrite, ACCEPTED_RECORDS, accepted(validated)),
            partial(
                self.output.replace_games,
                quarantine_table,
                rejected(validated),
                games,
                clustered=True,
            ),
        )

    def _records(self, table: Table) -> DataFrame:
        """Read `table` with the ordinal as the per-game `record_id`, so later stages need not renumber the records."""
        return self.output.read(table).withColumn("record_id", F.col("ordinal"))


def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_record_files: bool = False,
    merge: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build, validate and load each game's star schema from fetched pages, and return the denormalized facts.

    Each extracted record is loaded, quarantined or filtered out as unreleased. A failed task fails the run. See
    `EtlPipeline` for the options. With `merge`, each fact has an `action`: 'inserted', 'updated' or 'kept'.
    """
    output = Store.for_output(spark, output_dir)
    for name, task in (
        EtlPipeline(Store(spark, data_dir), output, from_record_files, merge, as_of)
        .tasks()
        .items()
    ):
        _run_task(spark, name, task)
    facts = denormalize_facts(output.loaded_star())
    return (
        lookup_join(facts, output.read(MERGE_ACTIONS), FACTS.primary_key).fillna(
            "kept", "action"
        )
        if merge
        else facts
    )


def etl_merge_recrawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recrawl_from: datetime = datetime(2025, 1, 25, tzinfo=UTC),
) -> DataFrame:
    """Load the star schemas from the crawl as of `recrawl_from`, then merge the full crawl, keeping existing ids."""
    output_dir = Store.for_output(spark, output_dir).root
    etl_full_run(spark, data_dir, output_dir, as_of=recrawl_from)
    return etl_full_run(spark, data_dir, output_dir, merge=True)


def etl_from_record_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and load the star schemas from CSV files saved by earlier runs, skipping extract and clean."""
    return etl_full_run(spark, data_dir, output_dir, from_record_files=True)


def trace_record_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of every record in a full run, loaded or not: its fetches, table row, list line and rules.

    An accepted record's `ordinal` is its fact's character_id. `date_ordinal` identifies the record that supplied its
    date, and `line_id` the line that supplied its name or gender. Sources that do not apply are null.
    """
    source = Store(spark, data_dir)
    extraction = Extraction(source)
    records = extraction.records(
        [*RECORD_VALUE_COLUMNS, *LINEAGE_COLUMNS, "row_no"]
    ).withColumn("record_id", F.col("ordinal"))
    cleaned = clean_records_with_lineage(
        records, extraction.games, source.read(CORRECTIONS)
    )
    return judge_records(cleaned, extraction.games).selectExpr(
        "game_id",
        "ordinal",
        "name",
        "verdict",
        "page_fetch_id",
        "listing_fetch_id",
        "IF(listing_fetch_id IS NULL, NULL, row_no) AS row_no",
        "line_id",
        "source_record_id AS date_ordinal",
        "rule_ids",
    )


@dataclass(frozen=True)
class ResumableRun:
    """A run that writes a marker to `store` for each task attempt and success, so it can resume where it stopped."""

    store: Store
    run_id: str
    retry_delay: timedelta = RETRY_DELAY

    def run(self, tasks: Tasks) -> None:
        """Run the unfinished tasks in order. Abort if a task still fails after `MAX_RETRIES` retries."""
        for name, task in tasks.items():
            if self.store.is_marked(f"{self.run_id}/{name}-done"):
                log.info("task %s has finished before", name)
            else:
                self._run_with_retries(name, task)
                self.store.mark(f"{self.run_id}/{name}-done")

    def attempts(self, name: str) -> int:
        """Return the number of times a task has been started, across restarts of the run."""
        return next(
            n
            for n in count()
            if not self.store.is_marked(f"{self.run_id}/{name}-attempt-{n + 1}")
        )

    def _run_with_retries(self, name: str, task: Callable[[], None]) -> None:
        for retries_left in reversed(range(MAX_RETRIES + 1)):
            self.store.mark(f"{self.run_id}/{name}-attempt-{self.attempts(name) + 1}")
            try:
                return _run_task(self.store.spark, name, task)
            except Exception as error:
                if not retries_left:
                    raise
                log.warning(
                    "task %s failed and is retried in %s: %s",
                    name,
                    self.retry_delay,
                    error,
                )
                time.sleep(self.retry_delay.total_seconds())


def _run_task(spark: SparkSession, name: str, task: Callable[[], None]) -> None:
    start_time = time.monotonic()
    with scratch_scope(spark):
        task()
    log.info("task %s took %.1f s", name, time.monotonic() - start_time)
