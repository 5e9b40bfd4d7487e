"""Parse titles, infobox fields and table cells from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.web import (
    FETCH_ORDER,
    PAGE_KEY,
    is_blocked,
    has_page_content,
    is_http_ok,
)
from rosterlake.model import PAGE_FETCHES, RAGGED_LISTING, Table
from rosterlake.operators.joins import first_per_key, last_per_key, lookup_join
from rosterlake.operators.pages import parse_page_parts, select_fetches_with_html
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store

USABLE_PAGES = Table(
    "usable_pages",
    "game_id bigint, url string, fetch_id bigint, listing_no bigint, fetched_at timestamp, html_length bigint, "
    "html string",
)

# Explode very wide cells in batches, so that array sizes stay bounded regardless of colspan.
_COLUMN_BATCH_SIZE = 10_000


def usable_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of every page usable for extraction, and return the page metadata.

    A page is usable if its latest fetch returned a body. Games with a currently blocked page are excluded.
    """
    fetches = Store(spark, data_dir).read(PAGE_FETCHES)
    fetch_counts = fetches.groupBy(*PAGE_KEY, *FETCH_ORDER, "status").count()
    latest = materialize(last_per_key(fetch_counts, PAGE_KEY, FETCH_ORDER))
    unblocked = lookup_join(
        latest,
        latest.where(is_blocked()).select("game_id").distinct(),
        "game_id",
        "left_anti",
    )
    # Deduplicate only the fetches logged more than once, to avoid shuffling the other HTML bodies.
    deduplicated = select_fetches_with_html(
        fetches, unblocked.where("count > 1")
    ).distinct()
    pages = (
        select_fetches_with_html(fetches, unblocked.where("count = 1"))
        .union(deduplicated)
        .withColumn("html_length", F.length("html"))
    )
    return (
        Store.for_output(spark, output_dir).overwrite(USABLE_PAGES, pages).drop("html")
    )


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first heading and the title element of every successful fetch, or null where missing."""
    return _parse_distinct_fetches(
        Store(spark, data_dir).read(PAGE_FETCHES).where(is_http_ok()),
        "heading",
        "main_title",
    )


def infobox_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every infobox field of every fetched page, with its full value and its first line.

    An empty field produces a row with an empty string; a missing field produces no row.
    """
    pages = _parse_distinct_fetches(
        Store(spark, data_dir).read(PAGE_FETCHES).where(has_page_content()), "fields"
    )
    return pages.select("fetch_id", F.explode("fields").alias("field", "text")).select(
        "fetch_id", "field", "text.*"
    )


def listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of every table on listing pages, indexed by table body, row and cell, excluding headers."""
    pages = _parse_distinct_fetches(
        _read_listing_fetches(Store(spark, data_dir)), "table_rows"
    )
    rows = pages.select("fetch_id", F.inline("table_rows")).withColumn(
        "cell_count", F.size("cells")
    )
    cells = rows.select("*", F.posexplode("cells").alias("position", "cell_text"))
    return cells.selectExpr(
        "fetch_id",
        "body_no",
        "row_no",
        "position + 1 AS cell_no",
        "cell_count",
        "cell_text",
    )


def listing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand ragged roster tables into a grid with headers, repeating merged cells across their rowspan and colspan."""
    source = Store(spark, data_dir)
    rosters = (
        source.games()
        .with_layout(RAGGED_LISTING)
        .rows_of(_read_listing_fetches(source))
    )
    cells = _parse_distinct_fetches(rosters, "roster_headers", "roster_cells").select(
        "*", F.inline("roster_cells")
    )
    expanded_cells = (
        cells.withColumn("row_no", F.expr("explode(sequence(top, bottom))"))
        .withColumn(
            "stretch",
            F.expr(f"explode(sequence(bigint(first), last, {_COLUMN_BATCH_SIZE}))"),
        )
        .withColumn(
            "column_no",
            F.expr(
                f"explode(sequence(stretch, least(last, stretch + {_COLUMN_BATCH_SIZE} - 1)))"
            ),
        )
        .selectExpr(
            "fetch_id",
            "row_no",
            "int(column_no) AS column_no",
            "try_element_at(roster_headers, int(column_no)) AS header",
            "cell_text",
            "row_no != top OR column_no != first AS spanned",
            "top",
        )
    )
    # Cells in the same row never overlap, so ordering by start row is enough to keep the first overlapping cell.
    return first_per_key(
        expanded_cells, ["fetch_id", "row_no", "column_no"], ["top"]
    ).drop("top")


def _read_listing_fetches(source: Store) -> DataFrame:
    return (
        source.read(PAGE_FETCHES)
        .where(has_page_content())
        .where("listing_no IS NOT NULL")
    )


def _parse_distinct_fetches(fetches: DataFrame, *parts: str) -> DataFrame:
    return parse_page_parts(fetches.select("fetch_id", "html"), *parts).dropDuplicates(
        ["fetch_id"]
    )
