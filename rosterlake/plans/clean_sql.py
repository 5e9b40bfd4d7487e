"""DuckDB reference queries for `clean`, plus text and date helpers shared with the other SQL modules."""

_SPACE = r"[\t-\r\x{85}\pZ]"
_MONTHS = "january february march april may june july august september october november december".split()


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def collapse_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '{_SPACE}+', ' ', 'g')"


def without_remark(expr: str) -> str:
    return trimmed(f"string_split({expr}, '(')[1]")


def _parse_date(expr: str, pattern: str, field_order: str, months: list[str]) -> str:
    day, month, year = (
        f"regexp_extract({collapse_whitespace(expr)}, '^{pattern}$', {field_order.index(field) + 1})"
        for field in "dmy"
    )
    century = f"CASE WHEN length({year}) = 4 THEN '' WHEN {year} >= '69' THEN '19' ELSE '20' END"
    month_no = f"list_position({months}, lower({month}))"
    return f"try_cast({century} || nullif({year}, '0000') || '-' || {month_no} || '-' || {day} AS DATE)"


def parse_long_date(expr: str) -> str:
    return _parse_date(expr, r"([A-Za-z]+) (\d\d?), (\d{4})", "mdy", _MONTHS)


def parse_day_first_date(expr: str) -> str:
    return _parse_date(expr, r"(\d\d?) ([A-Za-z]+) (\d{4})", "dmy", _MONTHS)


def parse_short_date(expr: str) -> str:
    return _parse_date(
        expr, r"(\d\d?)-([A-Za-z]+)-(\d\d)", "dmy", [month[:3] for month in _MONTHS]
    )


def parse_any_date(expr: str) -> str:
    return f"coalesce({parse_long_date(expr)}, {parse_day_first_date(expr)}, {parse_short_date(expr)})"


def with_verdicts(cleaned_query: str) -> str:
    """Build SQL that returns the rows of `cleaned_query` with typed values and a validation `verdict`."""
    return f"""
    SELECT *, CASE WHEN announced THEN 'unreleased' WHEN name IS NULL THEN 'no_name'
                   WHEN gender IS NULL THEN 'no_gender' WHEN affiliation IS NULL THEN 'no_affiliation'
                   WHEN release_date IS NULL THEN 'bad_date' ELSE 'accepted' END AS verdict
    FROM (
        SELECT record_id, game_id, nullif(name, '') AS name, nullif(gender, '') AS gender,
               nullif(affiliation, '') AS affiliation,
               CASE WHEN layout = 'ragged_listing'
                    THEN coalesce({parse_short_date("c.release_date")}, {parse_day_first_date("c.release_date")})
                    ELSE {parse_long_date("c.release_date")} END AS release_date,
               layout = 'ragged_listing' AND c.release_date = 'TBA' AS announced
        FROM ({cleaned_query}) c JOIN games USING (game_id))"""


DISTINCT_RECORDS = "(SELECT DISTINCT * FROM character_records)"

PARSED_RELEASE_DATES = f"""
SELECT record_id,
       CASE WHEN long IS NOT NULL THEN 'long' WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN short IS NOT NULL THEN 'short' END AS date_form,
       coalesce(long, day_first, short) AS parsed_date
FROM (SELECT record_id, {parse_long_date("release_date")} AS long, {parse_day_first_date("release_date")} AS day_first,
             {parse_short_date("release_date")} AS short
      FROM {DISTINCT_RECORDS})"""

CLEANED_FACTION_RECORDS = f"""
SELECT record_id, game_id, name, gender, {without_remark("affiliation")} AS affiliation,
       nullif(regexp_extract(release_date, '(?s)^[^,]*,.{{0,5}}'), '') AS release_date
FROM {DISTINCT_RECORDS} JOIN games USING (game_id) WHERE layout = 'listing_faction'"""

FORWARD_FILLED_LAUNCH_DATES = f"""
WITH walked AS (
    SELECT record_id, game_id, row_number() OVER so_far AS ordinal,
           count(*) FILTER (name = stop_name) OVER so_far = 0 AS at_launch,
           max(record_id) FILTER (name = anchor_name) OVER so_far AS anchor_id
    FROM {DISTINCT_RECORDS} JOIN games USING (game_id) WHERE layout = 'ragged_listing'
    WINDOW so_far AS (PARTITION BY game_id ORDER BY record_id))
SELECT w.record_id, w.game_id, ordinal, at_launch, s.record_id AS source_record_id, s.release_date
FROM walked w LEFT JOIN {DISTINCT_RECORDS} s ON s.record_id = if(at_launch, anchor_id, w.record_id)"""

# The state of each record after each of its game's rules is applied. Turn 0 is the initial state.
_CORRECTION_STEPS_CTE = f"""
WITH RECURSIVE
rules AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY rule_id) AS turn FROM corrections),
dated AS (
    SELECT record_id, r.game_id, name, gender, affiliation, {without_remark("c.release_date")} AS release_date
    FROM {DISTINCT_RECORDS} r JOIN ({FORWARD_FILLED_LAUNCH_DATES}) c USING (record_id)),
turns AS (
    SELECT *, year({parse_any_date("release_date")}) AS release_year, 0::BIGINT AS turn, NULL::BIGINT AS rule_id,
           false AS met, false AS altered
    FROM dated
    UNION ALL
    SELECT record_id, game_id,
           if(meets AND set_column = 'name', new_value, name),
           if(meets AND set_column = 'gender', new_value, gender),
           if(meets AND set_column = 'affiliation', new_value, affiliation),
           release_date, release_year, turn + 1, next_rule, meets,
           meets AND new_value IS DISTINCT FROM CASE set_column WHEN 'name' THEN name WHEN 'gender' THEN gender
                                                WHEN 'affiliation' THEN affiliation ELSE new_value END
    FROM (SELECT t.*, r.rule_id AS next_rule, set_column, new_value,
                 coalesce((match_name IS NULL OR match_name = name)
                          AND (match_affiliation IS NULL OR match_affiliation = affiliation)
                          AND (match_year IS NULL OR match_year = release_year), false) AS meets
          FROM turns t JOIN rules r ON r.game_id = t.game_id AND r.turn = t.turn + 1))"""

CLEANED_RAGGED_RECORDS = f"""{_CORRECTION_STEPS_CTE}
SELECT record_id, game_id, name, gender, affiliation, release_date
FROM turns QUALIFY turn = max(turn) OVER (PARTITION BY record_id)"""

CORRECTION_EFFECTS = f"""{_CORRECTION_STEPS_CTE}
SELECT rule_id, c.game_id, count(record_id) AS matched, count(*) FILTER (altered) AS changed,
       min(record_id) AS first_record_id
FROM corrections c LEFT JOIN (FROM turns WHERE met) USING (rule_id) GROUP BY ALL"""

CLEANED_RECORDS = f"""
FROM ({CLEANED_FACTION_RECORDS}) UNION ALL FROM ({CLEANED_RAGGED_RECORDS}) UNION ALL
SELECT record_id, game_id, name, gender, affiliation, release_date
FROM {DISTINCT_RECORDS} JOIN games USING (game_id) WHERE layout NOT IN ('listing_faction', 'ragged_listing')"""

RECORD_VERDICTS = (
    f"SELECT * EXCLUDE (announced) FROM ({with_verdicts(CLEANED_RECORDS)})"
)
