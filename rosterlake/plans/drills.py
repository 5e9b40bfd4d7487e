"""Recovery drills: run real jobs on real data with injected failures and reruns at critical points.

Run these after migrating to a new cluster or file system to check that retries neither lose nor duplicate rows.
"""

import uuid
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.model import (
    AFFILIATION,
    CHARACTER_INFO,
    CLEANED_EXTRACTS,
    EXTRACTED_RECORDS,
    LOAD_ORDER,
    RECORD_VALUE_COLUMNS,
    STAGED_FACTS,
    StarTable,
)
from rosterlake.operators.joins import union_all
from rosterlake.plans.clean import clean_all_records
from rosterlake.plans.etl import EtlPipeline, ResumableRun
from rosterlake.plans.files import RECORD_FOLDER
from rosterlake.plans.load import consume_staged, summarize_tables
from rosterlake.sources.record_files import (
    index_records,
    read_record_folders,
    write_record_folders,
)
from rosterlake.sources.store import Store

_TASK_OUTPUTS = {
    "extract": EXTRACTED_RECORDS,
    "clean": CLEANED_EXTRACTS,
    "transform": STAGED_FACTS,
    "load": CHARACTER_INFO,
}


class InjectedFailure(Exception):
    """Raised by a drill to simulate a job failure."""


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, failing clean once after it writes, then stopping before load and resuming.

    Return the final output row count and the number of attempts for each game and task.
    """
    source = Store(spark, data_dir)
    output = Store.for_output(spark, output_dir)
    etl = EtlPipeline(source, output)
    run_id = f"drill-{uuid.uuid4().hex}"
    run = ResumableRun(output, run_id, retry_delay=timedelta(0))

    def clean_and_fail_once() -> None:
        etl.clean()
        if run.attempts("clean") == 1:
            raise InjectedFailure("clean has written its output")

    run.run(
        {
            "extract": etl.extract,
            "clean": clean_and_fail_once,
            "transform": etl.transform,
        }
    )
    ResumableRun(output, run_id, retry_delay=timedelta(0)).run(etl.tasks())

    row_counts = union_all(
        output.read(table)
        .groupBy("game_id")
        .agg(F.count("*").alias("rows_out"), F.lit(task).alias("task"))
        for task, table in _TASK_OUTPUTS.items()
    )
    attempts = F.map_from_arrays(
        F.lit(list(_TASK_OUTPUTS)),
        F.lit([run.attempts(task) for task in _TASK_OUTPUTS]),
    )
    tasks = (
        source.games()
        .to_frame()
        .select("game_id", F.explode(attempts).alias("task", "attempts"))
    )
    report = tasks.join(row_counts, ["game_id", "task"], "left").fillna(0, "rows_out")
    return report.select("game_id", "task", "rows_out", "attempts")


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail a load between committing the affiliations and marking them as consumed, then rerun it twice.

    Return the row count and distinct key count for each loaded table and game. The two must be equal.
    """
    warehouse = Store.for_output(spark, output_dir)
    staging = Store(spark, f"{warehouse.root}/staging")
    staging.copy_absent(Store(spark, data_dir), *(table.staged for table in LOAD_ORDER))

    def fail_after_affiliations(table: StarTable) -> None:
        if table == AFFILIATION:
            raise InjectedFailure("the affiliations are committed")

    with suppress(InjectedFailure):
        consume_staged(staging, warehouse, after_commit=fail_after_affiliations)
    consume_staged(staging, warehouse)
    consume_staged(staging, warehouse)
    return summarize_tables(warehouse.loaded_star())


def clean_all_records_twice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the clean stage twice on the same output to simulate a retry. The result must match a single run."""
    output_dir = Store.for_output(spark, output_dir).root
    clean_all_records(spark, data_dir, output_dir)
    return clean_all_records(spark, data_dir, output_dir)


def write_record_files_twice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV record files twice to the same path. Every record must be read back exactly once, unchanged."""
    source = Store(spark, data_dir)
    games = source.games()
    path = f"{Store.for_output(spark, output_dir).root}/{RECORD_FOLDER}"
    indexed = index_records(source.records(*RECORD_VALUE_COLUMNS), games)
    write_record_folders(indexed, games, path)
    write_record_folders(indexed, games, path)
    return read_record_folders(spark, path)
