"""Streaming jobs that incrementally update tables from the crawl log."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.dates import period_start, utc_day
from rosterlake.functions.web import (
    FETCH_ORDER,
    PAGE_KEY,
    is_blocked,
    has_page_content,
    route,
)
from rosterlake.model import PAGE_FETCHES, Table, partition_by_day, partition_by_hash
from rosterlake.operators.extractors import INFOBOX_FIELDS
from rosterlake.operators.joins import last_per_key
from rosterlake.operators.pages import field_first_line, field_value, parse_page_parts
from rosterlake.operators.spans import merge_spans, aggregate_spans_by_period
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store
from rosterlake.streaming.copies import deduplicate_stream
from rosterlake.streaming.runner import KEY_BUCKETS, StreamJob

FETCH_HEALTH = Table(
    "fetch_health",
    "game_id bigint, hour_start timestamp, ok_count bigint, blocked_count bigint, skipped_count bigint",
    slices=partition_by_day("hour_start"),
)
_BURST_SCHEMA = (
    "game_id bigint, started_at timestamp, ended_at timestamp, blocked_count bigint"
)
BLOCK_ALERTS = Table(
    "block_alerts", _BURST_SCHEMA, slices=partition_by_day("started_at")
)
REFUSAL_SPANS = Table(
    "refusal_spans",
    f"{_BURST_SCHEMA}, period timestamp, batch_id bigint",
    slices=partition_by_day("started_at"),
)
PAGE_FIELDS = Table(
    "current_page_fields",
    "game_id bigint, url string, fetch_id bigint, fetched_at timestamp, name string, gender string, "
    "affiliation string, release_date string",
)

# Blocked requests at most BURST_GAP apart form a burst. A burst of at least MIN_BURST_SIZE raises an alert.
BURST_GAP = timedelta(minutes=10)
MIN_BURST_SIZE = 3

_STATUS_COLUMNS = ("fetch_id", "game_id", "fetched_at", "status")


def fetch_health_job(output: Store) -> StreamJob:
    """Build the hourly fetch count job. Each batch emits updated hours and rewrites only their day partitions."""
    output.create(FETCH_HEALTH)

    def count_fetches_by_hour(fetches: DataFrame) -> DataFrame:
        hour = period_start("fetched_at", timedelta(hours=1)).alias("hour_start")
        counts = (
            F.count_if(route() == outcome).alias(f"{outcome}_count")
            for outcome in ("ok", "blocked", "skipped")
        )
        return (
            deduplicate_stream(fetches, "fetch_id")
            .groupBy("game_id", hour)
            .agg(*counts)
        )

    def write_batch(hourly_counts: DataFrame, batch_id: int) -> None:
        output.upsert(FETCH_HEALTH, hourly_counts, ["game_id", "hour_start"])

    return StreamJob(
        "fetch_health",
        output,
        PAGE_FETCHES,
        _STATUS_COLUMNS,
        count_fetches_by_hour,
        "update",
        write_batch,
    )


def block_alerts_job(output: Store) -> StreamJob:
    """Build the job that counts blocked requests per game and ten-minute window, then merges these spans into bursts.

    Spark's session window would send all of a game's blocked requests to one task. Instead, each batch upserts its
    updated spans and rewrites alerts only for the days covered by the affected bursts.
    """
    output.create(BLOCK_ALERTS, REFUSAL_SPANS)

    def count_blocked_fetches(fetches: DataFrame) -> DataFrame:
        blocked_fetches = deduplicate_stream(fetches.where(is_blocked()), "fetch_id")
        return aggregate_spans_by_period(
            blocked_fetches,
            "fetched_at",
            BURST_GAP,
            F.count("*").alias("blocked_count"),
        )

    def write_batch(spans: DataFrame, batch_id: int) -> None:
        updated_spans = spans.withColumns(
            {
                "period": period_start("started_at", BURST_GAP),
                "batch_id": F.lit(batch_id),
            }
        )
        output.upsert(REFUSAL_SPANS, updated_spans, ["game_id", "period"])
        bursts, days = _find_changed_bursts(
            output, _collect_covered_days(spans), batch_id
        )

        existing_alerts = output.read_folders(BLOCK_ALERTS, _day_partitions(days))
        is_superseded = "old.game_id = new.game_id AND old.started_at BETWEEN new.started_at AND new.ended_at"
        unchanged_alerts = existing_alerts.alias("old").join(
            bursts.alias("new"), F.expr(is_superseded), "left_anti"
        )
        alerts = unchanged_alerts.unionByName(
            bursts.where(F.col("blocked_count") >= MIN_BURST_SIZE)
        )
        output.replace_folders(BLOCK_ALERTS, alerts, _day_partitions(days))

    return StreamJob(
        "block_alerts",
        output,
        PAGE_FETCHES,
        _STATUS_COLUMNS,
        count_blocked_fetches,
        "update",
        write_batch,
    )


def infobox_upsert_job(output: Store, buckets: int = KEY_BUCKETS) -> StreamJob:
    """Build the job that upserts infobox fields from each page's latest fetch. The target table is its only state."""
    table = replace(PAGE_FIELDS, slices=partition_by_hash(buckets, *PAGE_KEY))
    output.create(table)

    def extract_infobox_fields(fetches: DataFrame) -> DataFrame:
        pages = fetches.where(has_page_content() & F.isnull("listing_no")).select(
            *PAGE_KEY, *FETCH_ORDER, "html"
        )
        infobox_pages = parse_page_parts(pages, "heading", "fields").where(
            "size(fields) > 0"
        )
        return infobox_pages.select(
            *PAGE_KEY,
            *FETCH_ORDER,
            F.col("heading").alias("name"),
            field_value(*_get_candidate_fields("gender")).alias("gender"),
            field_value(*_get_candidate_fields("affiliation")).alias("affiliation"),
            field_first_line(*_get_candidate_fields("release_date")).alias(
                "release_date"
            ),
        )

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        combined_pages = output.rows_beside(table, pages).unionByName(pages)
        output.replace_partitions(
            table, last_per_key(combined_pages, PAGE_KEY, FETCH_ORDER)
        )

    columns = (*_STATUS_COLUMNS, "url", "listing_no", "html")
    return StreamJob(
        "infobox_upsert",
        output,
        PAGE_FETCHES,
        columns,
        extract_infobox_fields,
        "append",
        write_batch,
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the crawl log into hourly counts of each game's ok, blocked and skipped requests."""
    output = Store.for_output(spark, output_dir)
    fetch_health_job(output).replay(Store(spark, data_dir))
    return output.read(FETCH_HEALTH)


def stream_block_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the crawl log into alerts for bursts of blocked requests. Late data can extend or merge bursts."""
    output = Store.for_output(spark, output_dir)
    block_alerts_job(output).replay(Store(spark, data_dir))
    return output.read(BLOCK_ALERTS)


def stream_infobox_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the crawl log into a table of each character page's latest name, gender, affiliation and release date."""
    output = Store.for_output(spark, output_dir)
    infobox_upsert_job(output).replay(Store(spark, data_dir))
    return output.read(PAGE_FIELDS)


def _find_changed_bursts(
    output: Store, days: set[date], batch_id: int
) -> tuple[DataFrame, set[date]]:
    """Return the complete bursts that contain a span from this batch, and the days they cover.

    Spans are read with a margin around `days`, which doubles until no such burst reaches the edge of the scanned range.
    """
    margin_days = 1
    while True:
        scanned_days = _expand_days(days, margin_days)
        spans = output.read_folders(REFUSAL_SPANS, _day_partitions(scanned_days))
        merged_spans = merge_spans(
            spans.selectExpr(
                *BLOCK_ALERTS.columns, f"int(batch_id = {batch_id}) AS new"
            ),
            BURST_GAP,
        )
        bursts = materialize(merged_spans.where("new > 0").drop("new"))
        days = _collect_covered_days(bursts)
        if _expand_days(days, 1) <= scanned_days:
            return bursts, days
        margin_days *= 2


def _collect_covered_days(spans: DataFrame) -> set[date]:
    days = spans.select(
        F.explode(F.sequence(utc_day("started_at"), utc_day("ended_at"))).alias("day")
    )
    return {row.day for row in days.distinct().collect()}


def _expand_days(days: Iterable[date], margin_days: int) -> set[date]:
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }


def _day_partitions(days: Iterable[date]) -> set[str]:
    return {f"day={day}" for day in days}


def _get_candidate_fields(column: str) -> list[str]:
    """Return all layouts' infobox fields for `column` in priority order, so the stream needs no per-game config."""
    return list(
        dict.fromkeys(
            field
            for layout_fields in INFOBOX_FIELDS.values()
            for field in layout_fields.get(column, [])
        )
    )
