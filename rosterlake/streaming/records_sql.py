"""DuckDB SQL equivalents of the final results of the `records` streaming jobs."""

from rosterlake.plans.clean_sql import DISTINCT_RECORDS, parse_long_date

NEW_CHARACTERS = f"""
SELECT game_id, name, min(staged_at) AS first_seen_at,
       first(record_id ORDER BY staged_at, record_id) AS first_record_id, count(*) AS sightings
FROM {DISTINCT_RECORDS} ANTI JOIN character_info USING (game_id, name) WHERE name != '' GROUP BY ALL"""

# Omits the dimension surrogate keys, which depend on arrival order.
STREAMED_FACTS = f"""
SELECT * FROM (
    SELECT record_id, game_id, name, gender, affiliation, {parse_long_date("release_date")} AS release_date
    FROM {DISTINCT_RECORDS} JOIN games USING (game_id) WHERE layout IN ('infobox_region', 'listing_region', 'infobox_faction'))
WHERE name != '' AND gender != '' AND affiliation != '' AND release_date IS NOT NULL"""
