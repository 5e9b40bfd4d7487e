"""DuckDB reference queries for `crawl`."""

# Deduplicated fetches, numbered chronologically per page as `turn`.
_FETCHES = """(
    SELECT *, row_number() OVER (PARTITION BY game_id, url ORDER BY fetched_at, fetch_id) AS turn,
           count(*) OVER (PARTITION BY game_id, url) AS turns
    FROM (SELECT DISTINCT * FROM page_fetches))"""

LATEST_FETCHES = f"(FROM {_FETCHES} WHERE turn = turns)"

LISTED_PAGES = """(
    SELECT game_id, wiki_url || replace(line, ' ', '_') AS url, min(line_id) AS first_line_id
    FROM list_lines JOIN games USING (game_id)
    WHERE layout IN ('infobox_region', 'infobox_faction') AND line != '' GROUP BY ALL)"""

FETCH_ROUTES = f"""
SELECT game_id, CASE WHEN status = 200 THEN 'ok' WHEN status IN (403, 429) THEN 'blocked' ELSE 'skipped' END AS route,
       count(*) AS fetches, count(DISTINCT url) AS urls, count(*) FILTER (turn = turns) AS latest_fetches,
       max(fetched_at) AS last_at
FROM {_FETCHES} GROUP BY ALL"""

CRAWL_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
               PARTITION BY game_id ORDER BY fetched_at, fetch_id) AS gap
    FROM {_FETCHES}),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 300000000) OVER (
               PARTITION BY game_id ORDER BY fetched_at, fetch_id) AS session_no
    FROM gaps)
SELECT game_id, session_no, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (gap < 5000000) AS hasty_fetches, count(*) FILTER (status IN (403, 429)) AS blocked_fetches
FROM numbered GROUP BY ALL"""

BLOCK_RECOVERIES = f"""
SELECT b.fetch_id, b.game_id, s.fetch_id AS recovered_fetch_id,
       (epoch_us(s.fetched_at) - epoch_us(b.fetched_at)) / 1e6 AS wait_seconds, s.turn - b.turn AS retries
FROM (FROM {_FETCHES} WHERE status IN (403, 429)) b
ASOF LEFT JOIN (FROM {_FETCHES} WHERE status = 200) s ON s.game_id = b.game_id AND s.url = b.url AND b.turn < s.turn"""

RESOLVED_REDIRECTS = f"""
WITH RECURSIVE latest AS MATERIALIZED {LATEST_FETCHES},
moves AS (SELECT game_id, url, redirect_url FROM latest WHERE status IN (301, 302) AND redirect_url IS NOT NULL),
walks AS (
    SELECT game_id, url, redirect_url AS reached, [url] AS passed FROM moves
    UNION ALL
    SELECT w.game_id, w.url, m.redirect_url, list_append(passed, reached)
    FROM walks w JOIN moves m ON m.game_id = w.game_id AND m.url = reached WHERE NOT list_contains(passed, reached)),
ends AS (FROM walks w WHERE NOT EXISTS (FROM moves m WHERE m.game_id = w.game_id AND m.url = reached))
SELECT m.game_id, m.url, reached AS final_url, len(passed)::INT AS hops,
       CASE WHEN reached IS NULL THEN 'loop' WHEN l.url IS NULL THEN 'unfetched' WHEN l.status = 200 THEN 'page'
            ELSE 'failed' END AS outcome
FROM moves m LEFT JOIN ends e USING (game_id, url) LEFT JOIN latest l ON l.game_id = m.game_id AND l.url = reached"""

REFETCH_WORKLIST = f"""
WITH pages AS (
    SELECT game_id, url, last(status ORDER BY turn) AS last_status,
           count(*) - coalesce(max(turn) FILTER (status = 200 AND html != ''), 0) AS failures
    FROM {_FETCHES} GROUP BY ALL)
SELECT game_id, url,
       CASE WHEN failures IS NULL THEN 'never_fetched' WHEN last_status IN (403, 429) THEN 'blocked'
            WHEN last_status IN (301, 302) THEN 'moved' WHEN last_status = 404 THEN 'not_found'
            WHEN last_status = 200 THEN 'empty' ELSE 'error' END AS cause,
       coalesce(failures, 0) AS failed_attempts, first_line_id
FROM {LISTED_PAGES} LEFT JOIN pages USING (game_id, url) WHERE failures IS DISTINCT FROM 0"""
