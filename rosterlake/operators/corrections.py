"""Apply manual correction rules to records.

Each game's rules run in id order, and each rule sees the output of the previous ones. All rules are folded over a
record in a single pass. Since few records match any rule, only candidate records are joined to their game's rules;
the rest skip both the fold and the date parsing it requires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.dates import parse_date
from rosterlake.functions.text import null_if_empty
from rosterlake.operators.joins import lookup_join

_CORRECTABLE_COLUMNS = ("name", "gender", "affiliation")

# The accumulator holds the record's values, its release year and the rules matched so far.
_APPLY_RULES_SQL = """
    aggregate(rules, start, (record, rule) -> IF(
        (rule.match_name IS NULL OR rule.match_name = record.name)
            AND (rule.match_affiliation IS NULL OR rule.match_affiliation = record.affiliation)
            AND (rule.match_year IS NULL OR rule.match_year = record.year),
        struct(
            coalesce(rule.name, record.name) AS name,
            coalesce(rule.gender, record.gender) AS gender,
            coalesce(rule.affiliation, record.affiliation) AS affiliation,
            record.year AS year,
            concat(record.hits, array(struct(
                rule.rule_id AS rule_id,
                coalesce(
                    nullif(rule.name, record.name),
                    nullif(rule.gender, record.gender),
                    nullif(rule.affiliation, record.affiliation)
                ) IS NOT NULL AS changed
            ))) AS hits
        ),
        record
    ))"""


def apply_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply each game's correction rules to the name, gender and affiliation of its records.

    Adds `rule_ids`: the comma-separated ids of the rules that changed a value, in order, or null if none did.
    """
    corrected = {
        name: F.coalesce(f"corrected.{name}", name) for name in _CORRECTABLE_COLUMNS
    }
    effective_rule_ids = F.filter("corrected.hits", lambda hit: hit["changed"])[
        "rule_id"
    ].cast("array<string>")
    rule_ids = null_if_empty(F.array_join(effective_rule_ids, ",")).alias("rule_ids")
    return (
        _with_corrected_values(records, corrections)
        .withColumns(corrected)
        .select(*records.columns, rule_ids)
    )


def match_correction_rules(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the rules in order and return one row per (record, rule) match, flagging whether it `changed` a value."""
    return _with_corrected_values(records, corrections).select(
        "record_id", F.inline("corrected.hits")
    )


def _with_corrected_values(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add `corrected`, the accumulator after the last rule, or null for records that cannot match any rule."""
    # A record is unchanged until its first match, so prefiltering on its input values cannot miss chained rules.
    may_match = F.expr(
        "meets_any OR array_contains(names, name) OR array_contains(affiliations, affiliation)"
    )
    initial_state = F.struct(
        *_CORRECTABLE_COLUMNS,
        F.year(parse_date("release_date")).alias("year"),
        F.array()
        .cast("array<struct<rule_id: bigint, changed: boolean>>")
        .alias("hits"),
    )
    return (
        lookup_join(
            records,
            _group_rules_by_game(corrections),
            F.expr("game_id = rules_game_id") & may_match,
        )
        .withColumn("start", F.when(F.isnotnull("rules"), initial_state))
        .withColumn("corrected", F.expr(_APPLY_RULES_SQL))
    )


def _group_rules_by_game(corrections: DataFrame) -> DataFrame:
    """Collect each game's small set of manual rules in id order, with the names and affiliations they match on."""

    def new_value_expr(column: str) -> Column:
        return F.expr(f"IF(set_column = '{column}', new_value, NULL) AS {column}")

    rule = F.struct(
        "rule_id",
        "match_name",
        "match_affiliation",
        "match_year",
        *map(new_value_expr, _CORRECTABLE_COLUMNS),
    )
    return corrections.groupBy(F.col("game_id").alias("rules_game_id")).agg(
        F.sort_array(F.collect_list(rule)).alias("rules"),
        F.expr("collect_set(match_name) AS names"),
        F.expr(
            "collect_set(match_affiliation) FILTER (WHERE match_name IS NULL) AS affiliations"
        ),
        F.expr("any(match_name IS NULL AND match_affiliation IS NULL) AS meets_any"),
    )
