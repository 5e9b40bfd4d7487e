"""DuckDB SQL equivalents of the `preload` plans."""

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS table_name, s.game_id, s.{key} AS key_id, count(*) AS staged_rows,
           min(row_id) AS first_row_id, count(t.game_id) > 0 AS in_target
    FROM {staged} s LEFT JOIN {target} t ON t.game_id = s.game_id AND t.{key} = s.{key}
    WHERE s.{key} IS NOT NULL GROUP BY ALL HAVING staged_rows > 1 OR in_target"""
    for staged, target, key in [
        ("staged_genders", "gender_dim", "gender_id"),
        ("staged_affiliations", "affiliation_dim", "affiliation_id"),
        ("staged_facts", "character_info", "character_id"),
    ]
)

NULL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT game_id, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
           min(row_id) FILTER ({column} IS NULL) AS first_row_id
    FROM staged_facts GROUP BY game_id"""
    for column in [
        "character_id",
        "name",
        "gender_id",
        "affiliation_id",
        "release_date",
    ]
)

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT row_id, '{dim_name}' AS dim_name, game_id, character_id, {dim_name}_id AS missing_id
    FROM staged_facts ANTI JOIN staged_{dim_name}s USING (game_id, {dim_name}_id) WHERE {dim_name}_id IS NOT NULL"""
    for dim_name in ["gender", "affiliation"]
)
