"""DuckDB SQL equivalent of the `pages` plan that requires no HTML parsing."""

from rosterlake.plans.crawl_sql import LATEST_FETCHES

USABLE_PAGES = f"""
SELECT game_id, url, fetch_id, listing_no, fetched_at, length(html) AS html_length
FROM {LATEST_FETCHES}
WHERE status = 200 AND html IS NOT NULL
  AND game_id NOT IN (SELECT game_id FROM {LATEST_FETCHES} WHERE status IN (403, 429))"""
