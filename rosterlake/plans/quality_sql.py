"""DuckDB SQL equivalents of the `quality` plans."""

from rosterlake.plans.clean_sql import (
    DISTINCT_RECORDS,
    parse_any_date,
    collapse_whitespace,
    trimmed,
    without_remark,
)

QUALITY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT game_id, '{column}' AS column_name, count(*) AS records, count(*) - count({column}) AS null_count,
           count(*) FILTER ({trimmed(column)} = '') AS blank_count,
           count(*) FILTER ({column} IN ('Any', 'Unknown', 'None', 'TBA')) AS placeholder_count,
           count(*) FILTER ({trimmed(column)} != {column}) AS untrimmed_count,
           count(DISTINCT {column}) AS distinct_count, max(length({column})) AS max_length
    FROM {DISTINCT_RECORDS} GROUP BY game_id"""
    for column in ["name", "gender", "affiliation", "release_date"]
)

DUPLICATE_CHARACTERS = f"""
SELECT game_id, trim({collapse_whitespace("lower(name)")}, ' ') AS name_key, count(*) AS records,
       count(DISTINCT name) AS spellings, last(record_id ORDER BY staged_at, record_id) AS latest_record_id,
       count(DISTINCT gender) > 1 OR count(DISTINCT affiliation) > 1 AS conflicting
FROM {DISTINCT_RECORDS} WHERE name_key != '' GROUP BY ALL HAVING records > 1"""

UPCOMING_CHARACTERS = f"""
SELECT game_id, name, record_id, expected_date,
       (expected_date - (staged_at AT TIME ZONE 'UTC')::DATE)::INT AS days_ahead
FROM (SELECT *, {parse_any_date("date_text")} AS expected_date
      FROM (SELECT *, {without_remark("release_date")} AS date_text FROM {DISTINCT_RECORDS} WHERE name != ''
            QUALIFY row_number() OVER (PARTITION BY game_id, name ORDER BY staged_at DESC, record_id DESC) = 1))
WHERE date_text = 'TBA' OR days_ahead > 0"""

# DuckDB's edit distance is byte-based, so it only prefilters candidate pairs; the exact check compares code points.
LABEL_VARIANTS = f"""
WITH RECURSIVE labels AS MATERIALIZED (
    SELECT game_id, {without_remark("affiliation")} AS label, count(*) AS records
    FROM {DISTINCT_RECORDS} WHERE label != '' GROUP BY ALL),
candidates AS MATERIALIZED (
    SELECT a.game_id, a.label, b.label AS other, lower(a.label) AS x, lower(b.label) AS y
    FROM labels a JOIN labels b
        ON a.game_id = b.game_id AND abs(length(lower(a.label)) - length(lower(b.label))) <= 1),
neighbours AS MATERIALIZED (
    SELECT DISTINCT game_id, label, other
    FROM (SELECT *, unnest(range(least(length(x), length(y)) + 1)) AS cut FROM candidates
          WHERE levenshtein(x, y) <= 4)
    WHERE left(x, cut) = left(y, cut)
      AND substr(x, cut + if(length(x) >= length(y), 2, 1)) = substr(y, cut + if(length(y) >= length(x), 2, 1))),
connected AS (
    FROM neighbours
    UNION SELECT c.game_id, c.label, n.other
    FROM connected c JOIN neighbours n ON n.game_id = c.game_id AND n.label = c.other)
SELECT l.game_id, l.label, l.records, first(o.label ORDER BY o.records DESC, o.label) AS canonical_label,
       count(*) AS group_size
FROM labels l JOIN connected c USING (game_id, label) JOIN labels o ON o.game_id = c.game_id AND o.label = c.other
GROUP BY ALL"""
