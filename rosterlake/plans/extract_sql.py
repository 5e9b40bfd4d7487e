"""DuckDB SQL equivalent of the `extract` plan that requires no HTML parsing."""

from rosterlake.plans.clean_sql import trimmed

GENDER_LINES = f"""
SELECT *, CASE WHEN name IS NULL THEN 'malformed'
               WHEN line_id = max(line_id) OVER (PARTITION BY game_id, name) THEN 'used'
               ELSE 'superseded' END AS outcome
FROM (SELECT line_id, game_id, if(len(pieces) = 2, {trimmed("pieces[1]")}, NULL) AS name,
             if(len(pieces) = 2, {trimmed("pieces[2]")}, NULL) AS gender
      FROM (SELECT *, string_split(line, '-') AS pieces FROM list_lines) JOIN games USING (game_id)
      WHERE layout = 'ragged_listing')"""
