"""DuckDB SQL equivalents of the `repairs` plans."""

from rosterlake.plans.clean_sql import (
    DISTINCT_RECORDS,
    parse_any_date,
    parse_long_date,
    collapse_whitespace,
    without_remark,
)
from rosterlake.plans.crawl_sql import LATEST_FETCHES, RESOLVED_REDIRECTS


def _normalize_text(text: str) -> str:
    return f"trim({collapse_whitespace(f'lower({text})')}, ' ')"


LIST_REPAIRS = f"""
WITH served AS MATERIALIZED (
    SELECT game_id, url, if(starts_with(url, wiki_url), replace(url[length(wiki_url) + 1:], '_', ' '), '') AS title
    FROM {LATEST_FETCHES} JOIN games USING (game_id) WHERE status = 200),
titled AS (SELECT *, {_normalize_text("title")} AS folded FROM served WHERE folded != ''),
moved AS (
    SELECT r.game_id, r.url, title AS moved
    FROM ({RESOLVED_REDIRECTS}) r JOIN titled t ON t.game_id = r.game_id AND t.url = final_url),
lines AS (
    SELECT line_id, game_id, line, wiki_url || replace(line, ' ', '_') AS url, {_normalize_text("line")} AS folded
    FROM list_lines JOIN games USING (game_id) WHERE layout IN ('infobox_region', 'infobox_faction'))
SELECT line_id, game_id, line, coalesce(moved, respelled) AS suggested_line,
       if(moved IS NULL, 'spelling', 'moved') AS cause
FROM (FROM lines ANTI JOIN served USING (game_id, url)) LEFT JOIN moved USING (game_id, url)
LEFT JOIN (SELECT game_id, folded, min(title) AS respelled FROM titled GROUP BY ALL) USING (game_id, folded)
WHERE suggested_line IS NOT NULL"""

_DATE_SHAPE = collapse_whitespace(
    r"regexp_replace(regexp_replace(release_date, '[\pL\pM]+', 'a', 'g'), '\p{Nd}+', '9', 'g')"
)

UNREADABLE_DATE_SHAPES = f"""
SELECT game_id, {_DATE_SHAPE} AS shape, count(*) AS records,
       count(coalesce({parse_any_date("without_remark")}, {parse_long_date("up_to_year")})) AS repairable,
       arg_min(release_date, record_id) AS example
FROM (SELECT *, {without_remark("release_date")} AS without_remark,
             regexp_extract(release_date, '(?s)^[^,]*,.{{0,5}}') AS up_to_year
      FROM {DISTINCT_RECORDS})
WHERE release_date != 'TBA' AND {parse_any_date("release_date")} IS NULL GROUP BY ALL"""


def _loaded_id_subquery(dimension: str) -> str:
    return f"""(
    SELECT min({dimension}_id) FROM {dimension}_dim d
    WHERE d.game_id = f.game_id AND d.{dimension} = (
        SELECT first({dimension} ORDER BY row_id) FROM staged_{dimension}s s
        WHERE s.game_id = f.game_id AND s.{dimension}_id = f.{dimension}_id))"""


TRANSLATED_FACTS = f"""
SELECT *, gender_id IS NOT NULL AND affiliation_id IS NOT NULL AS translated
FROM (SELECT * REPLACE ({_loaded_id_subquery("gender")} AS gender_id, {_loaded_id_subquery("affiliation")} AS affiliation_id)
      FROM staged_facts f)"""
