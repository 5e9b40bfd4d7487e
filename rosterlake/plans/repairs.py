"""Remediation reports for recovering data that a pipeline run skipped or rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.dates import TBA_MARKER, parse_date
from rosterlake.functions.text import (
    cut_after_year,
    drop_remark,
    fold_name,
    has_content,
    text_shape,
)
from rosterlake.functions.web import PAGE_KEY, is_http_ok, extract_page_title
from rosterlake.model import (
    DIMENSIONS,
    LIST_LINES,
    NAME_LIST_LAYOUTS,
    PAGE_FETCHES,
    STAGED_FACTS,
)
from rosterlake.operators.joins import first_per_key, lookup_join
from rosterlake.operators.name_lists import build_listed_urls
from rosterlake.operators.pages import latest_fetches, resolve_redirect_targets
from rosterlake.operators.star import with_labels, with_member_ids
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store


def suggest_list_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections from the crawl data for name list lines whose URL was not fetched successfully.

    `cause` is 'moved' if the line's URL redirects to a successfully fetched wiki page. Otherwise it is 'spelling':
    the title of such a page matches the line, ignoring case and whitespace. The first match in sort order is used.
    """
    source = Store(spark, data_dir)
    games = source.games().with_layout(*NAME_LIST_LAYOUTS)
    fetches = materialize(
        latest_fetches(games.rows_of(source.read(PAGE_FETCHES)), "redirect_url")
    )
    ok_pages = games.with_settings(fetches.where(is_http_ok()), "wiki_url")
    ok_pages = ok_pages.select(
        *PAGE_KEY, extract_page_title("wiki_url", "url").alias("title")
    )
    titles = ok_pages.where(has_content("title"))

    targets = titles.withColumnRenamed("url", "target")
    redirects = lookup_join(
        resolve_redirect_targets(fetches),
        targets,
        ["game_id", "target"],
        "inner",
        hot_keys=True,
    )
    title_lookup = titles.groupBy("game_id", fold_name("title").alias("folded")).agg(
        F.min("title").alias("respelled")
    )
    lines = build_listed_urls(source.read(LIST_LINES), games).withColumn(
        "folded", fold_name("line")
    )
    unmatched_lines = lines.join(ok_pages, list(PAGE_KEY), "left_anti")
    joined = lookup_join(
        unmatched_lines,
        redirects.selectExpr("game_id", "source AS url", "title AS moved"),
        PAGE_KEY,
    )
    return (
        lookup_join(joined, title_lookup, ["game_id", "folded"])
        .withColumn("suggested_line", F.coalesce("moved", "respelled"))
        .where("suggested_line IS NOT NULL")
        .selectExpr(
            "line_id",
            "game_id",
            "line",
            "suggested_line",
            "IF(moved IS NULL, 'spelling', 'moved') AS cause",
        )
    )


def unreadable_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable release dates by text pattern to detect new date formats in a source.

    'Sept 5, 2023' has the pattern 'a 9, 9'. `repairable` counts the records whose date parses after stripping a remark
    or everything after the year; `example` is the first record's date string. 'TBA' and nulls are excluded.
    """
    records = (
        Store(spark, data_dir)
        .records("release_date")
        .where(F.col("release_date") != TBA_MARKER)
    )
    # Materialize so each distinct string is parsed once. Otherwise Spark pushes the filter below the aggregation.
    date_counts = materialize(
        records.groupBy("game_id", "release_date").agg(
            F.count("*").alias("records"), F.min("record_id").alias("first")
        )
    )
    repaired = F.coalesce(
        parse_date(drop_remark("release_date")),
        parse_date(cut_after_year("release_date"), "long"),
    )
    return (
        date_counts.where(parse_date("release_date").isNull())
        .groupBy("game_id", text_shape("release_date").alias("shape"))
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.when(repaired.isNotNull(), F.col("records")).otherwise(0)).alias(
                "repairable"
            ),
            F.min_by("release_date", "first").alias("example"),
        )
    )


def translate_staged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap staged facts' foreign keys to the loaded dimensions so a separately built star schema can be appended.

    Each id is mapped to its staged label, then to the lowest loaded id with that label. A fact is `translated` if
    both ids were resolved; otherwise the unmatched id is null. No facts are dropped or duplicated.
    """
    source = Store(spark, data_dir)
    staged_dims = {
        dimension: first_per_key(
            source.read(dimension.staged), dimension.primary_key, ["row_id"]
        ).drop("row_id")
        for dimension in DIMENSIONS
    }
    labelled_facts = with_labels(source.read(STAGED_FACTS), staged_dims).drop(
        *(dim.key for dim in DIMENSIONS)
    )
    return with_member_ids(labelled_facts, source.loaded_star(DIMENSIONS)).selectExpr(
        *STAGED_FACTS.columns,
        "gender_id IS NOT NULL AND affiliation_id IS NOT NULL AS translated"
    )
