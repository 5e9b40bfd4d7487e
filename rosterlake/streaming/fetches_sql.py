"""DuckDB SQL equivalents of the final results of the `fetches` streaming jobs."""

_FETCHES = "(SELECT DISTINCT fetch_id, game_id, fetched_at, status FROM page_fetches)"

FETCH_HEALTH = f"""
SELECT game_id, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (status = 200) AS ok_count, count(*) FILTER (status IN (403, 429)) AS blocked_count,
       count(*) FILTER (coalesce(status, 0) NOT IN (200, 403, 429)) AS skipped_count
FROM {_FETCHES} GROUP BY ALL"""

BLOCK_ALERTS = f"""
WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
               PARTITION BY game_id ORDER BY fetched_at, fetch_id) AS gap
    FROM {_FETCHES} WHERE status IN (403, 429)),
bursts AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY game_id ORDER BY fetched_at, fetch_id) AS burst
    FROM gaps)
SELECT game_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS blocked_count
FROM bursts GROUP BY game_id, burst HAVING blocked_count >= 3"""
