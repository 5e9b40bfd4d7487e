"""DuckDB SQL equivalents of the `files` plans."""

from rosterlake.plans.clean_sql import DISTINCT_RECORDS

INDEXED_RECORDS = f"""
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY record_id) - 1 AS row_index,
       nullif(name, '') AS name, nullif(gender, '') AS gender, nullif(affiliation, '') AS affiliation,
       nullif(release_date, '') AS release_date
FROM {DISTINCT_RECORDS} JOIN games USING (game_id)"""

FLAT_ROSTER = """
SELECT game_id, character_id, database_name, schema_name, second_dim, name, gender, affiliation, release_date
FROM character_info LEFT JOIN games USING (game_id) LEFT JOIN gender_dim USING (game_id, gender_id)
LEFT JOIN affiliation_dim USING (game_id, affiliation_id)"""
