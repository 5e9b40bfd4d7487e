"""Extract game characters from wiki pages into validated star schemas, and query them."""

import logging
import os
import sys
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rosterlake.jobs import find_jobs, writes_output
from rosterlake.model import (
    CORRECTIONS,
    GAMES,
    LIST_LINES,
    LOAD_ORDER,
    RECORD_FILES,
    ROSTER_ADDRESSES,
)
from rosterlake.operators.constraints import ConstraintError
from rosterlake.plans.console import predefined_queries
from rosterlake.plans.etl import RETRY_DELAY, EtlPipeline, ResumableRun
from rosterlake.plans.publish import load_to_database_server
from rosterlake.plans.reports import count_characters
from rosterlake.session import build_session
from rosterlake.sources import text_files
from rosterlake.sources.console import SqlConsole, split_statements, table_name
from rosterlake.sources.database import DatabaseServer
from rosterlake.sources.store import Store
from rosterlake.streaming import fetches, records

PASSWORD_ENV_VAR = "ROSTERLAKE_DB_PASSWORD"

TASKS = ("extract", "clean", "transform", "load")

STREAMING_JOBS = {
    "fetch_health": lambda source, output: fetches.fetch_health_job(output),
    "block_alerts": lambda source, output: fetches.block_alerts_job(output),
    "infobox_upsert": lambda source, output: fetches.infobox_upsert_job(output),
    "new_characters": records.new_characters_job,
    "star_load": records.star_load_job,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is list_jobs:
        return list_jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    # PySpark logs a full stack trace for every SQL error. The console already reports these errors.
    logging.getLogger("SQLQueryContextLogger").disabled = True
    spark = SparkSession.getActiveSession() or build_session(
        args.cores, dict(args.conf)
    )
    try:
        return args.command(spark, args) or 0
    except (AnalysisException, ConstraintError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def import_files(spark: SparkSession, args: Namespace) -> None:
    """Import manually maintained files, overwriting the corresponding input tables."""
    store = Store(spark, args.data_dir)
    inputs = [
        (GAMES, text_files.read_games, args.games),
        (CORRECTIONS, text_files.read_corrections, args.corrections),
        (ROSTER_ADDRESSES, text_files.read_roster_addresses, args.rosters),
        (LIST_LINES, text_files.read_name_lists, args.name_lists),
        (RECORD_FILES, text_files.read_csv_files, args.record_files),
    ]
    for table, reader, path in inputs:
        store.create(table)
        if path:
            print(
                f"{table.name}: {store.overwrite(table, reader(spark, path)).count()} rows"
            )


def run_etl(spark: SparkSession, args: Namespace) -> None:
    """Extract, clean, transform and load all games. A failed task is retried twice."""
    output = Store(spark, args.output or args.data_dir)
    etl = EtlPipeline(
        Store(spark, args.data_dir), output, args.from_record_files, args.merge
    )
    run = ResumableRun(
        output, args.run_id or uuid.uuid4().hex, timedelta(seconds=args.retry_seconds)
    )
    print(f"run id: {run.run_id}")
    run.run({name: task for name, task in etl.tasks().items() if name in args.tasks})
    if "load" in args.tasks:
        count_characters(spark, output.root).orderBy("game_id").show(
            args.rows, truncate=False
        )


def list_jobs() -> int:
    """List the available jobs and their descriptions."""
    for name, job in sorted(find_jobs().items()):
        print(f"{name:29} {job.__doc__.splitlines()[0]}")
    return 0


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run one job, and show or save its result."""
    job = find_jobs()[args.name]
    result_df = (
        job(spark, args.data_dir, args.output)
        if writes_output(job)
        else job(spark, args.data_dir)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def run_sql(spark: SparkSession, args: Namespace) -> int:
    """Query a database's star schemas. With no statement, list its tables and read ';'-terminated SQL from stdin."""
    console = SqlConsole(Store(spark, args.data_dir), args.database)
    if args.predefined:
        statements = [
            predefined_queries(game)[args.predefined] for game in console.games
        ]
    elif args.statement:
        statements = [args.statement]
    else:
        for game in console.games:
            print(", ".join(table_name(game, table) for table in LOAD_ORDER))
        statements = split_statements(sys.stdin)

    failures = 0
    for statement in statements:
        print(statement)
        result = console.run(statement)
        if result.error is None:
            result.rows.show(args.rows, truncate=False)
            print(f"answered in {result.seconds:.2f} s")
        else:
            print(result.error, file=sys.stderr)
            failures += 1
    return 1 if failures else 0


def publish(spark: SparkSession, args: Namespace) -> int:
    """Load the staged star schemas into a SQL database server over JDBC."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    server = DatabaseServer(
        args.url,
        {key: value for key, value in credentials.items() if value},
        args.text_type,
    )
    report_df = load_to_database_server(spark, args.data_dir, args.output, server)
    report_df.orderBy("game_id", "table_name").show(args.rows, truncate=False)
    return 0 if report_df.where("outcome != 'loaded'").isEmpty() else 1


def follow_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet files from a landing directory into a table, resuming from the last checkpoint."""
    job = STREAMING_JOBS[args.name](
        Store(spark, args.data_dir), Store(spark, args.output)
    )
    job.start(
        args.landing, args.interval, partitions=args.partitions
    ).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterlake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this many local threads instead of a cluster"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many result rows to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, choices: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help="one of: %(choices)s"
            )
        if command is not list_jobs:
            subparser.add_argument(
                "data_dir", metavar="DATA_DIR", help="the folder of input tables"
            )
        return subparser

    subparser = add_command("import", import_files)
    subparser.add_argument("--games", help="a JSON array of game settings")
    subparser.add_argument("--corrections", help="a JSON array of correction rules")
    subparser.add_argument(
        "--rosters", help="a JSON array of roster pages: game_id, listing_no and url"
    )
    subparser.add_argument("--name-lists", help="a folder of game_id=<id>/*.txt")
    subparser.add_argument("--record-files", help="a folder of game_id=<id>/*.csv")

    subparser = add_command("run", run_etl)
    subparser.add_argument(
        "--output", help="where stages and stars are stored (default: DATA_DIR)"
    )
    subparser.add_argument(
        "--from-record-files",
        action="store_true",
        help="skip extract and clean; use the kept CSV",
    )
    subparser.add_argument(
        "--merge",
        action="store_true",
        help="merge into the loaded stars, keeping every id",
    )
    subparser.add_argument(
        "--run-id", help="give an earlier run's id to skip the tasks that it finished"
    )
    subparser.add_argument(
        "--tasks",
        nargs="+",
        choices=TASKS,
        default=TASKS,
        help="run only these, from stored input",
    )
    subparser.add_argument(
        "--retry-seconds",
        type=float,
        default=RETRY_DELAY.total_seconds(),
        help="wait before a retry",
    )

    add_command("jobs", list_jobs)

    subparser = add_command("job", run_job, sorted(find_jobs()))
    subparser.add_argument(
        "--output",
        help="where the job stores tables (default: a new folder in spark.checkpoint.dir)",
    )
    subparser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )

    subparser = add_command("sql", run_sql)
    subparser.add_argument("database", metavar="DATABASE")
    subparser.add_argument("statement", metavar="STATEMENT", nargs="?")
    subparser.add_argument(
        "--predefined",
        choices=["gender", "affiliation", "total"],
        help="count characters per game",
    )

    subparser = add_command("publish", publish)
    subparser.add_argument(
        "--url",
        required=True,
        help="a JDBC url with {database} in place of the database's name",
    )
    subparser.add_argument(
        "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    subparser.add_argument(
        "--text-type",
        default="TEXT",
        help="the server's type for text (default: %(default)s)",
    )
    subparser.add_argument("--output", help="where refused rows are quarantined")

    subparser = add_command("stream", follow_stream, list(STREAMING_JOBS))
    subparser.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    subparser.add_argument(
        "--output",
        required=True,
        help="where the table and the stream's progress are stored",
    )
    subparser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    subparser.add_argument(
        "--partitions",
        type=int,
        help="the partitions of the stream's state, fixed by its first run",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
