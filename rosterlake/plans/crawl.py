"""Jobs that report crawl metrics and build the refetch worklist."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.functions.dates import to_microseconds
from rosterlake.functions.web import (
    FETCH_ORDER,
    REDIRECT_STATUSES,
    HTTP_NOT_FOUND,
    PAGE_KEY,
    is_blocked,
    is_http_ok,
    route,
)
from rosterlake.model import LIST_LINES, NAME_LIST_LAYOUTS, PAGE_FETCHES, Table
from rosterlake.operators.joins import last_per_key, lookup_join
from rosterlake.operators.name_lists import listed_pages
from rosterlake.operators.ordering import segment_groups, with_running_totals
from rosterlake.operators.pages import latest_fetches, resolve_redirect_targets
from rosterlake.operators.spans import merge_spans, aggregate_spans_by_period
from rosterlake.scratch import materialize
from rosterlake.sources.crawler import MIN_REQUEST_DELAY
from rosterlake.sources.store import Store

FAILED_FETCHES = Table(
    "failed_fetches",
    "fetch_id bigint, game_id bigint, url string, fetched_at timestamp, route string, status int, reason string",
)
WORKLIST = Table(
    "refetch_worklist",
    "game_id bigint, url string, cause string, failed_attempts bigint, first_line_id bigint",
    "game_id",
)

SESSION_GAP = timedelta(minutes=5)


def route_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each game's ok, blocked and skipped fetches, and write the blocked and skipped ones to a report.

    `urls` counts pages with any fetch on a route; `latest_fetches` counts pages whose latest fetch is on that route.
    """
    fetches = _read_distinct_fetches(spark, data_dir, "reason").withColumn(
        "route", route()
    )
    Store.for_output(spark, output_dir).overwrite(
        FAILED_FETCHES, fetches.where("route != 'ok'")
    )
    page_stats = fetches.groupBy(*PAGE_KEY, "route").agg(
        F.count("*").alias("fetches"), F.max(F.struct(*FETCH_ORDER)).alias("last")
    )
    return (
        page_stats.withColumn(
            "is_latest",
            F.col("last") == F.max("last").over(Window.partitionBy(*PAGE_KEY)),
        )
        .groupBy("game_id", "route")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.count("*").alias("urls"),
            F.count_if("is_latest").alias("latest_fetches"),
            F.max("last.fetched_at").alias("last_at"),
        )
    )


def crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's fetches on gaps over five minutes, and count blocks and delay violations per session.

    `hasty_fetches` counts fetches made less than `MIN_REQUEST_DELAY` after the previous one.
    """
    counts = [
        F.count("*").alias("fetches"),
        # In a period of MIN_REQUEST_DELAY, every fetch violates the delay except possibly the first.
        (F.count("*") - 1).alias("hasty_fetches"),
        F.count_if(is_blocked()).alias("blocked_fetches"),
    ]
    spans = aggregate_spans_by_period(
        _read_distinct_fetches(spark, data_dir),
        "fetched_at",
        MIN_REQUEST_DELAY,
        *counts
    )
    sessions = merge_spans(
        spans,
        SESSION_GAP,
        {"hasty_fetches": lambda gap: gap < to_microseconds(MIN_REQUEST_DELAY)},
    )
    # The window stays small: a game has at most one session per five minutes, regardless of fetch volume.
    session_no = (
        F.row_number()
        .over(Window.partitionBy("game_id").orderBy("started_at"))
        .cast("bigint")
    )
    return sessions.select(
        "game_id", session_no.alias("session_no"), *sessions.drop("game_id").columns
    )


def block_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each blocked request, return the page's next successful fetch, the wait time and the retry count."""
    fetches = _read_distinct_fetches(spark, data_dir)
    blocked_page_fetches = lookup_join(
        fetches,
        fetches.where(is_blocked()).select(*PAGE_KEY).distinct(),
        PAGE_KEY,
        "left_semi",
    )
    desc_order = [F.desc(column) for column in FETCH_ORDER]
    segmented = segment_groups(blocked_page_fetches, PAGE_KEY, desc_order)
    numbered = with_running_totals(
        segmented, PAGE_KEY, desc_order, sums={"turn": F.lit(1)}
    )
    successful_fetch = F.when(is_http_ok(), F.struct("turn", *FETCH_ORDER))
    return (
        with_running_totals(
            numbered, PAGE_KEY, desc_order, maxima={"recovery": successful_fetch}
        )
        .where(is_blocked())
        .selectExpr(
            "fetch_id",
            "game_id",
            "recovery.fetch_id AS recovered_fetch_id",
            "(unix_micros(recovery.fetched_at) - unix_micros(fetched_at)) / 1e6 AS wait_seconds",
            "turn - recovery.turn AS retries",
        )
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page whose latest fetch is a redirect to its final URL.

    `outcome` is 'page', 'unfetched' or 'failed' depending on that URL's fetch status, or 'loop' for a redirect loop.
    """
    latest = materialize(
        latest_fetches(Store(spark, data_dir).read(PAGE_FETCHES), "redirect_url")
    )
    outcome = F.when(is_http_ok(), "page").otherwise("failed")
    target_outcomes = latest.select(
        "game_id", F.col("url").alias("target"), outcome.alias("found")
    )
    resolved = lookup_join(
        resolve_redirect_targets(latest),
        target_outcomes,
        ["game_id", "target"],
        hot_keys=True,
    )
    return resolved.selectExpr(
        "game_id",
        "source AS url",
        "target AS final_url",
        "int(hops) AS hops",
        "IF(target IS NULL, 'loop', coalesce(found, 'unfetched')) AS outcome",
    )


def refetch_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listed pages that need refetching by game, with the cause and failure count since the last success."""
    source = Store(spark, data_dir)
    games = source.games().with_layout(*NAME_LIST_LAYOUTS)
    is_success = (is_http_ok() & (F.col("html") != "")).eqNullSafe(True)
    # Materialize without the response bodies so the HTML is read only once.
    fetch_log = games.rows_of(source.read(PAGE_FETCHES))
    fetches = materialize(
        fetch_log.select(*PAGE_KEY, *FETCH_ORDER, "status", is_success.alias("good"))
    )
    sort_key = F.struct(*FETCH_ORDER)
    latest = last_per_key(
        fetches,
        PAGE_KEY,
        FETCH_ORDER,
        F.max(F.when(F.col("good"), sort_key)).alias("last_good"),
    )
    cause = (
        F.when(F.isnull("fetch_id"), "never_fetched")
        .when(is_blocked(), "blocked")
        .when(F.col("status").isin(*REDIRECT_STATUSES), "moved")
        .when(F.col("status") == HTTP_NOT_FOUND, "not_found")
        .when(is_http_ok(), "empty")
        .otherwise("error")
    )
    pending = materialize(
        listed_pages(source.read(LIST_LINES), games)
        .join(latest, list(PAGE_KEY), "left")
        .where("good IS NOT TRUE")
        .select(*PAGE_KEY, "first_line_id", "last_good", cause.alias("cause"))
    )
    failures = (
        lookup_join(
            fetches.where("NOT good").distinct(),
            pending,
            PAGE_KEY,
            "inner",
            hot_keys=True,
        )
        .where(F.isnull("last_good") | (sort_key > F.col("last_good")))
        .groupBy("first_line_id")
        .agg(F.count("*").alias("failed_attempts"))
    )
    output = Store.for_output(spark, output_dir)
    return output.overwrite(
        WORKLIST,
        pending.join(failures, "first_line_id", "left").fillna(0, "failed_attempts"),
    )


def _read_distinct_fetches(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated fetches without their response bodies."""
    return (
        Store(spark, data_dir)
        .read(PAGE_FETCHES)
        .select(*PAGE_KEY, *FETCH_ORDER, "status", *columns)
        .distinct()
    )
