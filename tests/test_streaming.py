"""Tests for streaming jobs with late data, duplicates and a crash between writing a batch and committing it."""

import os
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rosterlake.jobs import find_jobs
from rosterlake.model import (
    CHARACTER_RECORDS,
    DIMENSIONS,
    PAGE_FETCHES,
    REJECTED_RECORDS,
)
from rosterlake.operators.star import denormalize_facts
from rosterlake.session import run_concurrently
from rosterlake.sources.store import Store
from rosterlake.streaming import fetches, records, records_sql
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    to_multiset,
    make_character_page,
    make_fetch,
    list_parquet_files,
    game,
    run_sql,
    write_table,
)


@pytest.fixture
def output(spark, output_dir):
    return Store(spark, output_dir)


def run_stream_with_crash(job, first_batch, second_batch):
    landing_dir = Path(job.output.root, "landing")
    landing_dir.mkdir()

    def store_then_crash(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        raise OSError("planned")

    write_table(landing_dir / "1.parquet", job.table, first_batch)
    job.start(str(landing_dir)).awaitTermination()
    write_table(landing_dir / "2.parquet", job.table, second_batch)
    with pytest.raises(StreamingQueryException, match="planned"):
        replace(job, store_batch=store_then_crash).start(
            str(landing_dir)
        ).awaitTermination()
    job.start(str(landing_dir)).awaitTermination()


def test_hourly_counts_include_late_rows_and_ignore_duplicates(output):
    first_batch = [
        make_fetch(1, 1, "A", seconds=10**7),
        make_fetch(2, 1, "A", seconds=10**7, status=None),
    ]
    run_stream_with_crash(
        fetches.fetch_health_job(output),
        first_batch,
        [first_batch[0], make_fetch(3, 1, "A", seconds=1, status=403)],
    )
    hourly_df = output.read(fetches.FETCH_HEALTH)
    assert_rows_equal(
        hourly_df,
        [
            (1, make_timestamp(0), 0, 1, 0),
            (1, make_timestamp(10**7 // 3600 * 3600), 1, 0, 1),
        ],
    )


def test_replays_resume_and_process_new_files_exactly_once(
    spark, tables, tmp_path, output_dir
):
    jobs = {
        name: job for name, job in find_jobs().items() if name.startswith("stream_")
    }
    for path in Path(tables(games=[game(1)])).glob("*"):
        if path.stem not in (PAGE_FETCHES.name, CHARACTER_RECORDS.name):
            (tmp_path / path.name).symlink_to(path)

    def add_source_files(n):
        blocked_fetches = [
            make_fetch(10 * n + offset, 1, "A", status=429) for offset in (1, 2, 3)
        ]
        rows_by_table = {
            PAGE_FETCHES: [
                make_fetch(10 * n, 1, n, html=make_character_page("Ada")),
                *blocked_fetches,
            ],
            CHARACTER_RECORDS: [
                (
                    10 * n + k,
                    1,
                    "Ada",
                    "Female",
                    "North",
                    "May 2, 2021",
                    make_timestamp(n),
                )
                for k in range(3)
            ],
        }
        for table, rows in rows_by_table.items():
            (tmp_path / f"{table.name}.parquet").mkdir(exist_ok=True)
            write_table(
                path := tmp_path / f"{table.name}.parquet/{n}.parquet", table, rows
            )
            os.utime(path, (10**9, 10**9 - n * 10**7))

    def replay(name):
        """Run the job and return its sorted rows and the total number of committed batches."""
        rows = sorted(
            jobs[name](spark, str(tmp_path), f"{output_dir}/{name}").collect()
        )
        return rows, len(
            list(Path(output_dir, name).glob("_progress/*/commits/[0-9]*"))
        )

    def replay_all():
        return dict(
            zip(
                jobs, run_concurrently(spark, *(partial(replay, name) for name in jobs))
            )
        )

    add_source_files(0)
    assert [batch_count for _, batch_count in replay_all().values()] == [3] * 5
    add_source_files(1)
    add_source_files(2)
    results = replay_all()
    rerun_results = replay_all()
    assert results == rerun_results
    assert [row[2:] for row in results["stream_fetch_health"][0]] == [(3, 9, 0)]
    assert [row.blocked_count for row in results["stream_block_alerts"][0]] == [9]
    assert sorted(row.fetch_id for row in results["stream_infobox_upsert"][0]) == [
        0,
        10,
        20,
    ]
    assert [row.sightings for row in results["stream_new_characters"][0]] == [9]
    assert sorted(row.record_id for row in results["stream_star_load"][0]) == [
        0,
        1,
        2,
        10,
        11,
        12,
        20,
        21,
        22,
    ]


@pytest.mark.parametrize(
    "name", ["fetch_health", "block_alerts", "current_page_fields", "new_characters"]
)
def test_single_row_batch_rewrites_one_partition(
    spark, tables, output, tmp_path_factory, name
):
    job = {
        "fetch_health": fetches.fetch_health_job,
        "block_alerts": fetches.block_alerts_job,
        "current_page_fields": fetches.infobox_upsert_job,
        "new_characters": lambda output: records.new_characters_job(
            Store(spark, tables()), output
        ),
    }[name](output)

    def make_row(row_id, day):
        if job.table == CHARACTER_RECORDS:
            return row_id, 1, f"Name {day}", None, None, None, make_timestamp(row_id)
        status = 429 if name == "block_alerts" else 200
        return make_fetch(
            row_id,
            1,
            day,
            seconds=86_400 * day + row_id,
            status=status,
            html=make_character_page("Ada"),
        )

    landing_dir = tmp_path_factory.mktemp("landing")
    write_table(
        landing_dir / "1.parquet",
        job.table,
        [make_row(row_id, row_id % 6) for row_id in range(18)],
    )
    job.start(str(landing_dir)).awaitTermination()
    files_before = list_parquet_files(output.root, name)
    write_table(landing_dir / "2.parquet", job.table, [make_row(99, 3)])
    job.start(str(landing_dir)).awaitTermination()
    assert len({file.parent for file in files_before}) > 4
    assert (
        len(
            {
                file.parent
                for file in files_before ^ list_parquet_files(output.root, name)
            }
        )
        == 1
    )


def test_bulk_duplicates_are_reduced_before_stateful_deduplication(
    output, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_table(
        landing_dir / "1.parquet",
        PAGE_FETCHES,
        [make_fetch(1, 1, "A")] * 30_000 + [make_fetch(2, 1, "A")],
    )
    query = fetches.fetch_health_job(output).start(str(landing_dir))
    query.awaitTermination()
    [dedupe_state] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] < 10
    assert output.read(fetches.FETCH_HEALTH).first().ok_count == 2


def test_late_blocked_fetch_merges_two_alerts(output):
    first_batch = [
        make_fetch(seconds, 1, "A", status=429)
        for seconds in (0, 1, 2, 1202, 1203, 1204)
    ]
    run_stream_with_crash(
        fetches.block_alerts_job(output),
        first_batch,
        [first_batch[0], make_fetch(602, 1, "A", status=403)],
    )
    assert_rows_equal(
        output.read(fetches.BLOCK_ALERTS),
        [(1, make_timestamp(0), make_timestamp(1204), 7)],
    )


def test_late_blocked_fetch_merges_multi_day_alerts(output):
    blocked_fetches = [
        make_fetch(seconds, 1, "A", status=429)
        for seconds in range(0, 8 * 86_400 + 1, 600)
    ]
    other_game_fetches = [
        make_fetch(-n, 2, "A", seconds=5 * 86_400, status=403) for n in (1, 2, 3)
    ]
    late_fetch = blocked_fetches.pop(700)
    run_stream_with_crash(
        fetches.block_alerts_job(output),
        blocked_fetches + other_game_fetches,
        [late_fetch],
    )
    expected = [
        (1, make_timestamp(0), make_timestamp(8 * 86_400), 1153),
        (2, make_timestamp(5 * 86_400), make_timestamp(5 * 86_400), 3),
    ]
    assert_rows_equal(output.read(fetches.BLOCK_ALERTS), expected)


def test_infobox_upsert_updates_only_from_newer_pages_with_fields(output):
    def make_page_fetch(fetch_id, name, nation):
        return make_fetch(
            fetch_id, 1, name, html=make_character_page(name, nation=nation)
        )

    first_batch = [
        make_page_fetch(10, "Ada", "North"),
        make_page_fetch(11, "Bo", "North"),
        make_page_fetch(12, "Cy", "North"),
    ]
    second_batch = [
        make_page_fetch(1, "Ada", "Older"),
        make_page_fetch(21, "Bo", "Newer"),
        make_fetch(22, 1, "Cy", html="<h1>Cy</h1>"),
    ]
    run_stream_with_crash(fetches.infobox_upsert_job(output), first_batch, second_batch)
    stored_df = output.read(fetches.PAGE_FIELDS).select(
        "fetch_id", "name", "affiliation"
    )
    assert_rows_equal(
        stored_df, [(10, "Ada", "North"), (21, "Bo", "Newer"), (12, "Cy", "North")]
    )


def test_late_record_updates_first_seen_timestamp(spark, tables, output):
    source = Store(
        spark, tables(character_info=[(1, 1, "Known", 1, 1, date(2021, 5, 2))])
    )
    first_record, known_record, late_record = (
        (n, 1, name, None, None, None, make_timestamp(-n))
        for n, name in enumerate(["Bo", "Known", "Bo"])
    )
    run_stream_with_crash(
        records.new_characters_job(source, output),
        [first_record, known_record],
        [first_record, late_record],
    )
    assert_rows_equal(
        output.read(records.NEW_CHARACTERS), [(1, "Bo", make_timestamp(-2), 2, 2)]
    )


def test_star_load_preserves_dimension_ids_and_writes_each_record_once(
    spark, tables, output
):
    first_batch = [
        (1, 1, "Bo", "Male", "South", "May 2, 2021"),
        (2, 1, "Cy", "Male", "South", "soon"),
    ]
    second_batch = [
        *first_batch,
        (3, 1, "Ada", "Female", "South", "May 2, 2021"),
        (4, 1, "", "Other", "East", "May 2, 2021"),
    ]
    run_stream_with_crash(
        records.star_load_job(Store(spark, tables(games=[game(1)])), output),
        first_batch,
        second_batch,
    )
    facts_df = denormalize_facts(output.loaded_star()).select(
        "character_id", "gender_id", "gender", "affiliation_id"
    )
    assert_rows_equal(facts_df, [(1, 1, "Male", 1), (3, 2, "Female", 1)])
    assert_rows_equal(
        output.read(REJECTED_RECORDS).select("record_id", "verdict"),
        [(2, "bad_date"), (4, "no_name")],
    )


def test_streamed_star_schema_contains_accepted_records(spark, data_dir):
    facts_df = records.stream_star_load(spark, data_dir)
    assert_rows_equal(
        facts_df.drop("gender_id", "affiliation_id"),
        run_sql(data_dir, records_sql.STREAMED_FACTS),
    )
    for dimension in DIMENSIONS:
        members = to_multiset(facts_df.select("game_id", dimension.key, dimension.name))
        assert len(members) == len(
            {(game_id, member_id) for game_id, member_id, _ in members if member_id > 0}
        )
        assert len(members) == len({(game_id, label) for game_id, _, label in members})
