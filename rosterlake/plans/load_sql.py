"""DuckDB SQL equivalents of the `load` plans."""


def _load_outcomes_cte(into_loaded_tables: bool) -> str:
    """Build the WITH clause for the `judged` CTE: every staged row with its `id` and `outcome`."""

    def build_dimension_query(dim_name: str) -> str:
        return f"""
        SELECT '{dim_name}_dim' AS table_name, row_id, s.game_id, s.{dim_name}_id AS id,
               CASE WHEN s.{dim_name}_id IS NULL THEN 'null_value'
                    WHEN row_number() OVER (PARTITION BY s.game_id, s.{dim_name}_id ORDER BY row_id) > 1
                        THEN 'duplicate_key'
                    WHEN t.game_id IS NULL THEN 'appended'
                    WHEN s.{dim_name} IS NOT DISTINCT FROM t.{dim_name} THEN 'already_loaded'
                    ELSE 'key_conflict' END AS outcome
        FROM staged_{dim_name}s s
        LEFT JOIN {dim_name}_dim t ON {into_loaded_tables} AND t.game_id = s.game_id AND t.{dim_name}_id = s.{dim_name}_id"""

    def build_orphan_check(dim_name: str) -> str:
        return f"""NOT EXISTS (FROM {dim_name}s m WHERE m.game_id = f.game_id AND m.id = f.{dim_name}_id
                               AND m.outcome IN ('appended', 'already_loaded'))"""

    return rf"""
    WITH genders AS ({build_dimension_query("gender")}), affiliations AS ({build_dimension_query("affiliation")}),
    checked AS (
        SELECT *, CASE WHEN character_id IS NULL OR name IS NULL OR gender_id IS NULL OR affiliation_id IS NULL
                            OR release_date IS NULL THEN 'null_value'
                       WHEN NOT regexp_full_match(release_date, '\d{{4}}-\d\d-\d\d') OR release_date LIKE '0000%'
                            OR try_cast(release_date AS DATE) IS NULL THEN 'bad_date'
                       WHEN {build_orphan_check("gender")} THEN 'unknown_gender'
                       WHEN {build_orphan_check("affiliation")} THEN 'unknown_affiliation' END AS fault
        FROM staged_facts f),
    judged AS (
        FROM genders UNION ALL FROM affiliations UNION ALL
        SELECT 'character_info', row_id, s.game_id, s.character_id,
               CASE WHEN fault IS NOT NULL THEN fault
                    WHEN row_number() OVER (PARTITION BY s.game_id, s.character_id, fault ORDER BY row_id) > 1
                        THEN 'duplicate_key'
                    WHEN t.game_id IS NULL THEN 'appended'
                    WHEN s.name = t.name AND s.gender_id = t.gender_id AND s.affiliation_id = t.affiliation_id
                         AND try_cast(s.release_date AS DATE) = t.release_date THEN 'already_loaded'
                    ELSE 'key_conflict' END
        FROM checked s LEFT JOIN character_info t
            ON {into_loaded_tables} AND t.game_id = s.game_id AND t.character_id = s.character_id)"""


FRESH_LOAD_OUTCOMES = f"""{_load_outcomes_cte(into_loaded_tables=False)}
SELECT table_name, row_id, game_id, replace(outcome, 'appended', 'loaded') AS outcome FROM judged"""

APPEND_OUTCOMES = f"{_load_outcomes_cte(into_loaded_tables=True)} SELECT table_name, row_id, game_id, outcome FROM judged"

LOADED_TABLE_SUMMARY = f"""{_load_outcomes_cte(into_loaded_tables=False)}
SELECT table_name, game_id, count(*) AS row_count, count(DISTINCT id) AS key_count, min(id) AS min_id, max(id) AS max_id
FROM judged WHERE outcome = 'appended' GROUP BY ALL"""

STRICT_LOAD_OUTCOMES = f"""{_load_outcomes_cte(into_loaded_tables=False)},
tables AS (
    SELECT game_id, table_name, position, database_name, count(row_id) AS staged_rows,
           coalesce(bool_or(outcome != 'appended'), false) AS faulty
    FROM (SELECT *, unnest(['gender_dim', 'affiliation_dim', 'character_info']) AS table_name,
                 unnest([1, 2, 3]) AS position FROM games)
    LEFT JOIN judged USING (game_id, table_name) GROUP BY ALL),
verdicts AS (
    SELECT *, CASE WHEN EXISTS (FROM tables e WHERE e.database_name = t.database_name AND e.faulty
                                AND (e.game_id, e.position) < (t.game_id, t.position)) THEN 'skipped'
                   WHEN faulty THEN 'failed' ELSE 'loaded' END AS outcome
    FROM tables t)
SELECT game_id, table_name, database_name, outcome, staged_rows, if(outcome = 'loaded', staged_rows, 0) AS loaded_rows
FROM verdicts"""
