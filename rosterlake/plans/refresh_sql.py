"""DuckDB SQL equivalents of the `refresh` plans."""

from rosterlake.plans.clean_sql import RECORD_VERDICTS, DISTINCT_RECORDS, trimmed
from rosterlake.plans.transform_sql import rebuilt_star_cte

_LOADED_MEMBERS = """(
    SELECT game_id, 'gender' AS dim_name, gender_id AS member_id, gender AS label FROM gender_dim
    UNION ALL SELECT game_id, 'affiliation', affiliation_id, affiliation FROM affiliation_dim)"""


def _reload_counts(table: str, rebuilt_query: str) -> str:
    reloaded = f"({rebuilt_query} UNION ALL FROM {table} WHERE game_id NOT IN (SELECT game_id FROM numbered))"
    return f"""
    SELECT game_id, '{table}' AS table_name,
           (SELECT count(*) FROM {table} t WHERE t.game_id = g.game_id) AS rows_before,
           (SELECT count(*) FROM {reloaded} t WHERE t.game_id = g.game_id) AS rows_after,
           (SELECT count(*) FROM (FROM {table} INTERSECT FROM {reloaded}) t WHERE t.game_id = g.game_id) AS rows_same
    FROM games g"""


RELOAD_COUNTS = f"""{rebuilt_star_cte(RECORD_VERDICTS)}
{_reload_counts("gender_dim", "FROM genders")} UNION ALL
{_reload_counts("affiliation_dim", "FROM affiliations")} UNION ALL
{_reload_counts("character_info", "SELECT * EXCLUDE (gender, affiliation) FROM facts")}"""

ID_DRIFT = f"""{rebuilt_star_cte(RECORD_VERDICTS)},
rebuilt AS (
    SELECT game_id, 'gender' AS dim_name, gender_id AS new_id, gender AS label FROM genders
    UNION ALL SELECT game_id, 'affiliation', affiliation_id, affiliation FROM affiliations),
uses AS (
    SELECT game_id, 'gender' AS dim_name, gender_id AS member_id, count(*) AS n FROM character_info GROUP BY ALL
    UNION ALL SELECT game_id, 'affiliation', affiliation_id, count(*) FROM character_info GROUP BY ALL)
SELECT game_id, dim_name, member_id AS old_id, label, new_id,
       CASE WHEN new_id IS NULL THEN 'dropped' WHEN new_id = member_id THEN 'same' ELSE 'moved' END AS fate,
       coalesce(n, 0) AS facts
FROM {_LOADED_MEMBERS} LEFT JOIN rebuilt USING (game_id, dim_name, label)
LEFT JOIN uses USING (game_id, dim_name, member_id)"""

_MERGE_CTE = f"""
WITH accepted AS MATERIALIZED (
    SELECT v.*, staged_at FROM ({RECORD_VERDICTS}) v JOIN {DISTINCT_RECORDS} USING (record_id) WHERE verdict = 'accepted'),
new_labels AS (
    (SELECT game_id, 'gender' AS dim_name, gender AS label FROM accepted
     UNION SELECT game_id, 'affiliation', affiliation FROM accepted)
    EXCEPT SELECT game_id, dim_name, label FROM {_LOADED_MEMBERS}),
members AS (
    SELECT *, false AS is_new FROM {_LOADED_MEMBERS}
    UNION ALL
    SELECT game_id, dim_name,
           row_number() OVER (PARTITION BY game_id, dim_name ORDER BY label) + (
               SELECT coalesce(max(member_id), 0) FROM {_LOADED_MEMBERS} m
               WHERE m.game_id = n.game_id AND m.dim_name = n.dim_name),
           label, true
    FROM new_labels n),
incoming AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY game_id, name ORDER BY staged_at DESC, record_id DESC) = 1),
loaded AS (
    FROM character_info LEFT JOIN gender_dim USING (game_id, gender_id)
    LEFT JOIN affiliation_dim USING (game_id, affiliation_id)
    QUALIFY row_number() OVER (PARTITION BY game_id, name ORDER BY character_id) = 1),
compared AS (
    SELECT game_id, name, record_id, character_id, i.gender, i.affiliation, i.release_date,
           concat_ws(',', if(i.gender IS DISTINCT FROM l.gender, 'gender', NULL),
                     if(i.affiliation IS DISTINCT FROM l.affiliation, 'affiliation', NULL),
                     if(i.release_date IS DISTINCT FROM l.release_date, 'release_date', NULL)) AS differing,
           CASE WHEN character_id IS NULL THEN 'new' WHEN record_id IS NULL THEN 'missing'
                WHEN differing != '' THEN 'changed' ELSE 'unchanged' END AS change_kind
    FROM incoming i FULL JOIN loaded l USING (game_id, name))"""

ROSTER_CHANGES = f"""{_MERGE_CTE}
SELECT game_id, name, change_kind, record_id, character_id,
       if(change_kind = 'changed', differing, NULL) AS changed_columns
FROM compared"""

MERGED_DIMENSIONS = f"{_MERGE_CTE} SELECT * FROM members"

MERGED_FACTS = f"""{_MERGE_CTE},
written AS (
    SELECT game_id,
           coalesce(character_id, row_number() OVER (PARTITION BY game_id, change_kind ORDER BY record_id) + (
               SELECT coalesce(max(character_id), 0) FROM character_info f
               WHERE f.game_id = c.game_id)) AS character_id,
           name,
           (SELECT min(member_id) FROM members m
            WHERE m.game_id = c.game_id AND dim_name = 'gender' AND label = c.gender) AS gender_id,
           (SELECT min(member_id) FROM members m
            WHERE m.game_id = c.game_id AND dim_name = 'affiliation' AND label = c.affiliation) AS affiliation_id,
           release_date, if(change_kind = 'new', 'inserted', 'updated') AS action
    FROM compared c WHERE change_kind IN ('new', 'changed'))
SELECT * FROM written
UNION ALL SELECT *, 'kept' FROM character_info ANTI JOIN written USING (game_id, character_id)"""

DEDUPLICATED_FACTS = f"""
WITH members AS (
    SELECT *, if(label IS NULL, member_id, min(member_id) OVER equal_labels) AS id
    FROM {_LOADED_MEMBERS} WINDOW equal_labels AS (PARTITION BY game_id, dim_name, {trimmed("label")})),
repointed AS (
    SELECT f.game_id, character_id, name, release_date,
           coalesce(g.id, gender_id) AS new_gender_id, coalesce(a.id, affiliation_id) AS new_affiliation_id,
           new_gender_id != gender_id OR new_affiliation_id != affiliation_id AS moved
    FROM character_info f
    LEFT JOIN members g ON g.game_id = f.game_id AND g.dim_name = 'gender' AND g.member_id = gender_id
    LEFT JOIN members a ON a.game_id = f.game_id AND a.dim_name = 'affiliation' AND a.member_id = affiliation_id)
SELECT game_id, character_id, min(character_id) OVER equal_facts AS kept_character_id,
       name, new_gender_id AS gender_id, new_affiliation_id AS affiliation_id, release_date,
       CASE WHEN kept_character_id != character_id THEN 'removed' WHEN moved THEN 'repointed' ELSE 'kept' END AS action
FROM repointed WINDOW equal_facts AS (PARTITION BY game_id, name, new_gender_id, new_affiliation_id, release_date)"""
