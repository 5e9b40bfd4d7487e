"""DuckDB reference queries for `console`."""

SESSION_TRANSCRIPT = """
WITH largest AS (
    SELECT game_id, count(character_id) AS characters, count(DISTINCT name) FILTER (gender = 'Female') AS female_names
    FROM games LEFT JOIN character_info USING (game_id) LEFT JOIN gender_dim USING (game_id, gender_id)
    GROUP BY game_id ORDER BY characters DESC, game_id LIMIT 1)
SELECT unnest([1, 2, 3, 4, 5, 6]) AS statement_no, game_id,
       unnest([true, false, false, false, true, true]) AS succeeded,
       unnest([characters, NULL, NULL, NULL, female_names, characters]) AS answer
FROM largest"""

LARGEST_DATABASE_OVERVIEW = """
SELECT game_id, gender, count(*) AS characters, count(DISTINCT affiliation) AS affiliations,
       max(release_date) AS last_release
FROM character_info JOIN games USING (game_id) JOIN gender_dim USING (game_id, gender_id)
JOIN affiliation_dim USING (game_id, affiliation_id)
WHERE database_name = (SELECT database_name FROM games LEFT JOIN character_info USING (game_id)
                       GROUP BY database_name ORDER BY count(character_id) DESC, database_name LIMIT 1)
GROUP BY ALL"""
