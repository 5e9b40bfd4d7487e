"""Sessionize each game's events without sorting the raw events.

Events are first pre-aggregated in parallel into one span per short period. Adjacent spans are then merged into
sessions, first within each day and then across days. Window partitions are bounded by time range, not event count.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.dates import to_microseconds, period_start

_SPAN_COLUMNS = ("game_id", "started_at", "ended_at")


def aggregate_spans_by_period(
    events: DataFrame, time_col: str, duration: timedelta, *counts: Column
) -> DataFrame:
    """Aggregate the first and last timestamp and `counts` per game and non-empty period. Supports streaming input."""
    periods = events.groupBy(
        "game_id", period_start(time_col, duration).alias("period")
    )
    return periods.agg(
        F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at"), *counts
    ).drop("period")


def merge_spans(
    spans: DataFrame,
    max_gap: timedelta,
    gap_counts: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Merge spans at most `max_gap` apart and sum their counts. The aggregation period must not exceed `max_gap`.

    `gap_counts` maps count columns to predicates on the gap in microseconds. Each merged gap that matches adds one.
    """
    with_day = spans.withColumn("day", period_start("started_at", timedelta(days=1)))
    return _merge_adjacent_spans(
        _merge_adjacent_spans(with_day, ["day"], max_gap, gap_counts or {}),
        [],
        max_gap,
        gap_counts or {},
    )


def _merge_adjacent_spans(
    spans: DataFrame,
    partition_cols: list[str],
    max_gap: timedelta,
    gap_counts: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    count_cols = [
        column
        for column in spans.columns
        if column not in (*_SPAN_COLUMNS, *partition_cols)
    ]
    window = Window.partitionBy("game_id", *partition_cols).orderBy("started_at")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(window))
    same_session = F.col("gap") <= to_microseconds(max_gap)
    adjusted_counts = {
        name: F.col(name)
        + F.when(same_session & predicate(F.col("gap")), 1).otherwise(0)
        for name, predicate in gap_counts.items()
    }
    return (
        spans.withColumn("gap", gap)
        .withColumn("chain", F.sum(F.when(same_session, 0).otherwise(1)).over(window))
        .withColumns(adjusted_counts)
        .groupBy("game_id", *partition_cols, "chain")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .drop(*partition_cols, "chain")
    )
