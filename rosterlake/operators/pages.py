"""Select pages from the crawl log and parse their HTML into parts.

The HTML is by far the largest column and the most expensive to read. The relevant fetches are therefore selected using
the narrow columns first, and only their bodies are parsed, each for the parts that its layout needs.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rosterlake.functions import markup
from rosterlake.functions.web import (
    FETCH_ORDER,
    REDIRECT_STATUSES,
    PAGE_KEY,
    is_blocked,
    has_page_content,
    route,
)
from rosterlake.games import Games
from rosterlake.operators.graphs import resolve_chains
from rosterlake.operators.joins import last_per_key, lookup_join
from rosterlake.operators.sizing import is_broadcast_candidate, repartition_if_small
from rosterlake.scratch import materialize

# Serialize the markup module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def parse_page_parts(
    pages: DataFrame, *parts: str, only: Mapping[str, Column] | None = None
) -> DataFrame:
    """Replace column `html` with the named parts from `markup.EXTRACTORS`. Null HTML yields nulls.

    A part with a predicate in `only` is parsed only for matching rows and is null for the rest.
    """
    passthrough_schema = pages.drop("html").schema
    parts_schema = StructType.fromDDL(
        ", ".join(f"{part} {markup.EXTRACTORS[part][1]}" for part in parts)
    )
    parsers = [
        (field.name, markup.EXTRACTORS[field.name][0], to_arrow_type(field.dataType))
        for field in parts_schema
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Dictionary-encode the bodies so that duplicates within a batch are parsed only once.
            bodies = batch["html"].dictionary_encode()
            distinct_bodies = bodies.dictionary.to_numpy(zero_copy_only=False)
            result = batch.select(passthrough_schema.names)
            for name, parse, arrow_type in parsers:
                selected = pc.if_else(
                    batch[name], bodies.indices, None
                ).dictionary_encode()
                values = pa.array(
                    map(parse, distinct_bodies[selected.dictionary.to_numpy()]),
                    arrow_type,
                )
                result = result.append_column(name, values.take(selected.indices))
            yield result

    predicates = {part: (only or {}).get(part, F.lit(True)) for part in parts}
    return (
        repartition_if_small(pages)
        .withColumns(predicates)
        .mapInArrow(
            parse_batches, StructType(passthrough_schema.fields + parts_schema.fields)
        )
    )


def field_value(*names: str) -> Column:
    """Return the value of the first of these infobox fields present on the page, or null if none is."""
    return F.coalesce(*(F.col("fields")[name]["value"] for name in names))


def field_first_line(*names: str) -> Column:
    """Return the first line of the first of these infobox fields present on the page, or null if none is."""
    return F.coalesce(*(F.col("fields")[name]["first_line"] for name in names))


def latest_fetches(fetches: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest fetch of each page, with its status and the given columns."""
    return last_per_key(
        fetches.select(*PAGE_KEY, *FETCH_ORDER, "status", *columns),
        PAGE_KEY,
        FETCH_ORDER,
    )


def select_fetches_with_html(fetches: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the fetches that have page content and whose `fetch_id` is in `selected`, including duplicates.

    If the ids can be broadcast, other rows are filtered out in the scan stage and no HTML is shuffled.
    """
    pages = fetches.where(has_page_content()).select(
        *PAGE_KEY, *FETCH_ORDER, "listing_no", "html"
    )
    return lookup_join(pages, selected.select("fetch_id"), "fetch_id", "left_semi")


def resolve_redirect_targets(latest: DataFrame) -> DataFrame:
    """Resolve each currently redirecting URL (`source`) to its final `target` and `hops`; both are null for a loop."""
    redirects = latest.where(
        F.col("status").isin(*REDIRECT_STATUSES) & F.isnotnull("redirect_url")
    )
    return resolve_chains(
        redirects.selectExpr("game_id", "url AS source", "redirect_url AS target")
    )


class CurrentPages(NamedTuple):
    """The latest fetch of every page, and the games that are not blocked.

    A game is blocked if its site refused the latest request for any of its pages, leaving its crawl incomplete.
    """

    fetches: DataFrame
    latest: DataFrame
    open_games: Games

    def usable(
        self, *parts: str, only: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Materialize the pages eligible for extraction, with `parts` parsed as in `parse_page_parts`.

        A failed fetch never falls back to an earlier success. Stale bodies and those of blocked games are not parsed.
        """
        bodies = select_fetches_with_html(
            self.open_games.rows_of(self.fetches), self.latest
        )
        if is_broadcast_candidate(self.latest.select("fetch_id")):
            return materialize(
                parse_page_parts(bodies, *parts, only=only).dropDuplicates(["fetch_id"])
            )
        # The join has already partitioned by fetch_id, so deduplicating here needs no extra shuffle.
        return materialize(
            parse_page_parts(bodies.dropDuplicates(["fetch_id"]), *parts, only=only)
        )

    def missed(self) -> DataFrame:
        """Return the pages that were not served, with their `route`: 'blocked' or 'skipped'."""
        return self.latest.withColumn("route", route()).where("route != 'ok'")


def build_current_pages(fetches: DataFrame, games: Games) -> CurrentPages:
    """Materialize the latest fetch of each page of `games`, without reading any HTML."""
    latest = materialize(latest_fetches(games.rows_of(fetches), "reason"))
    return CurrentPages(fetches, latest, games.not_found_in(latest.where(is_blocked())))
