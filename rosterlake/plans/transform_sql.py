"""DuckDB SQL equivalents of the `transform` jobs."""

from rosterlake.plans.clean_sql import RECORD_VERDICTS, DISTINCT_RECORDS


def rebuilt_star_cte(verdicts_sql: str) -> str:
    """Return a WITH clause that builds `genders`, `affiliations` and `facts` from the `verdicts_sql` query."""

    def build_dimension_sql(column: str) -> str:
        return f"""
        SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY {column}) AS {column}_id, {column}
        FROM (SELECT DISTINCT game_id, {column} FROM numbered WHERE verdict != 'unreleased' AND {column} IS NOT NULL)"""

    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY record_id) AS character_id FROM ({verdicts_sql})),
    genders AS ({build_dimension_sql("gender")}),
    affiliations AS ({build_dimension_sql("affiliation")}),
    facts AS (
        SELECT game_id, character_id, name, gender_id, gender, affiliation_id, affiliation, release_date
        FROM numbered JOIN genders USING (game_id, gender) JOIN affiliations USING (game_id, affiliation)
        WHERE verdict = 'accepted')"""


_RAGGED_GAMES = "(SELECT game_id FROM games WHERE layout = 'ragged_listing')"

REGULAR_STAR_FACTS = f"{rebuilt_star_cte(RECORD_VERDICTS)} SELECT * FROM facts WHERE game_id NOT IN {_RAGGED_GAMES}"

RELEASED_STAR_FACTS = f"{rebuilt_star_cte(RECORD_VERDICTS)} SELECT * FROM facts WHERE game_id IN {_RAGGED_GAMES}"

DIMENSION_MEMBERS = f"""
SELECT game_id, dim_name, row_number() OVER (PARTITION BY game_id, dim_name ORDER BY label) AS member_id, label,
       count(*) AS record_count
FROM (SELECT game_id, 'gender' AS dim_name, gender AS label FROM {DISTINCT_RECORDS}
      UNION ALL SELECT game_id, 'affiliation', affiliation FROM {DISTINCT_RECORDS})
WHERE label != '' GROUP BY game_id, dim_name, label"""

SURROGATE_KEYS = f"""
SELECT *, gender_id IS NOT NULL AND affiliation_id IS NOT NULL AS resolved
FROM (SELECT record_id, game_id,
             (SELECT min(gender_id) FROM gender_dim d WHERE d.game_id = r.game_id AND d.gender = r.gender) AS gender_id,
             (SELECT min(affiliation_id) FROM affiliation_dim d
              WHERE d.game_id = r.game_id AND d.affiliation = r.affiliation) AS affiliation_id
      FROM {DISTINCT_RECORDS} r)"""
