"""DuckDB SQL equivalents of the `reports` plans."""

COUNT_PER_GENDER = """
SELECT game_id, gender_id, gender, count(*) AS gender_count
FROM character_info JOIN gender_dim USING (game_id, gender_id) GROUP BY ALL"""

COUNT_PER_AFFILIATION = """
SELECT *, rank() OVER (PARTITION BY game_id ORDER BY affiliation_count DESC) AS count_rank
FROM (SELECT game_id, affiliation_id, second_dim, affiliation, count(*) AS affiliation_count
      FROM character_info JOIN affiliation_dim USING (game_id, affiliation_id) JOIN games USING (game_id)
      GROUP BY ALL)"""

CHARACTER_COUNTS = """
SELECT game_id, database_name, schema_name, count(character_id) AS character_number
FROM games LEFT JOIN character_info USING (game_id) GROUP BY ALL"""

CATALOG_TABLES = " UNION ALL ".join(
    f"""
    SELECT game_id, {name_expr} AS table_name, database_name, schema_name,
           (SELECT count(*) FROM {table} t WHERE t.game_id = g.game_id) AS row_count
    FROM games g"""
    for table, name_expr in [
        ("character_info", "'character_info'"),
        ("gender_dim", "'gender_dim'"),
        ("affiliation_dim", "second_dim || '_dim'"),
    ]
)

AFFILIATION_GENDER_CROSSTAB = """
SELECT game_id, affiliation_id, affiliation,
       count(*) FILTER (gender = 'Female') AS female_count, count(*) FILTER (gender = 'Male') AS male_count,
       count(*) FILTER (gender = 'Any') AS any_count, count(*) FILTER (gender = 'Genderless') AS genderless_count,
       count(character_id) FILTER (coalesce(gender, '') NOT IN ('Female', 'Male', 'Any', 'Genderless')) AS other_count,
       count(character_id) AS total
FROM affiliation_dim LEFT JOIN character_info USING (game_id, affiliation_id)
LEFT JOIN gender_dim USING (game_id, gender_id) GROUP BY ALL"""

GENDER_SHARE_BY_YEAR = """
WITH shares AS (
    SELECT *, characters / sum(characters) OVER (PARTITION BY game_id, release_year) AS share
    FROM (SELECT game_id, year(release_date)::INT AS release_year, coalesce(d.gender, 'Unknown') AS gender,
                 count(*) AS characters
          FROM character_info LEFT JOIN gender_dim d USING (game_id, gender_id) GROUP BY ALL))
SELECT *, (SELECT sum(if(p.gender = s.gender, p.share, 0)) FROM shares p
           WHERE p.game_id = s.game_id AND p.release_year = s.release_year - 1) AS previous_share
FROM shares s"""

ROSTER_GROWTH_BY_MONTH = """
WITH releases AS (
    SELECT game_id, date_trunc('month', release_date) AS release_month, count(*) AS n FROM character_info GROUP BY ALL),
months AS (
    SELECT game_id, unnest(generate_series(min(release_month), max(release_month), INTERVAL 1 MONTH)) AS month_start
    FROM releases GROUP BY game_id)
SELECT game_id, month_start::DATE AS month_start,
       sum(if(release_month = m.month_start, n, 0))::BIGINT AS released, sum(n)::BIGINT AS roster_size,
       sum(if(release_month > m.month_start - INTERVAL 12 MONTH, n, 0))::BIGINT AS released_12_months
FROM months m JOIN releases USING (game_id) WHERE release_month <= m.month_start GROUP BY ALL"""

ROSTER_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, {key_expr} AS scope_key, count(*) AS characters, count(DISTINCT name) AS distinct_names,
           min(release_date) AS first_release, max(release_date) AS last_release
    FROM character_info JOIN games USING (game_id) GROUP BY scope_key"""
    for scope, key_expr in [
        ("game", "game_id::VARCHAR"),
        ("database", "database_name"),
        ("all", "'all'"),
    ]
)

RELEASE_CADENCE = """
SELECT game_id, count(*) AS release_days, avg(gap) AS mean_gap, median(gap::DOUBLE) AS median_gap,
       max(gap)::INT AS longest_gap,
       first(release_date ORDER BY gap DESC, release_date) FILTER (gap IS NOT NULL) AS longest_gap_start
FROM (SELECT *, lead(release_date) OVER (PARTITION BY game_id ORDER BY release_date) - release_date AS gap
      FROM (SELECT DISTINCT game_id, release_date FROM character_info))
GROUP BY game_id"""

NEWEST_PER_AFFILIATION = """
SELECT game_id, affiliation_id,
       row_number() OVER (PARTITION BY game_id, affiliation_id ORDER BY release_date DESC, character_id DESC)::INT
           AS place,
       affiliation, character_id, name, release_date
FROM character_info LEFT JOIN affiliation_dim USING (game_id, affiliation_id) QUALIFY place <= 3"""

SHARED_NAMES = """
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS total FROM (SELECT DISTINCT game_id, name FROM character_info))
SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared_names,
       a.total - count(*) AS only_a, b.total - count(*) AS only_b,
       count(*) / (a.total + b.total - count(*)) AS overlap, min(a.name) AS first_shared_name
FROM names a JOIN names b ON a.name = b.name AND a.game_id < b.game_id
GROUP BY a.game_id, b.game_id, a.total, b.total"""
