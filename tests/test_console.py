"""Test that the SQL console only runs read-only queries on one database. The malicious statements are synthetic."""

import pytest

from rosterlake.plans import console_sql
from rosterlake.plans.console import (
    QueryError,
    predefined_queries,
    sql_console_session,
    sql_free_text,
)
from rosterlake.sources.console import SqlConsole, split_statements
from rosterlake.sources.store import Store
from tests.support import assert_rows_equal, game, run_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sql_console_session, console_sql.SESSION_TRANSCRIPT),
        (sql_free_text, console_sql.LARGEST_DATABASE_OVERVIEW),
    ],
    ids=["scripted_session", "default_overview"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    actual = job(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)


def test_ad_hoc_query_preserves_row_order(spark, odd_dir):
    query = """
        WITH everyone AS (TABLE game_1.character_info UNION ALL SELECT * FROM "game_2"."character_info")
        SELECT character_id FROM everyone ORDER BY 1 DESC; -- newest first"""
    expected = run_sql(
        odd_dir,
        "SELECT character_id FROM character_info WHERE game_id = 2 ORDER BY 1 DESC",
    )
    assert (
        sql_free_text(spark, odd_dir, "studio", query).toArrow().to_pylist()
        == expected.to_pylist()
    )


def test_error_messages_include_cause(spark, odd_dir):
    with pytest.raises(QueryError, match="DIVIDE_BY_ZERO"):
        sql_free_text(
            spark,
            odd_dir,
            "studio",
            "SELECT 1 / (character_id - 1000) FROM game_2.character_info",
        )
    with pytest.raises(ValueError, match="nowhere"):
        sql_free_text(spark, odd_dir, "nowhere", "SELECT 1")


def test_predefined_queries_use_game_specific_affiliation_dimension(spark, odd_dir):
    console = SqlConsole(Store(spark, odd_dir), "studio")
    [game_config] = console.games.where(lambda config: config.game_id == 2)
    results = {
        name: console.run(query).rows
        for name, query in predefined_queries(game_config).items()
    }
    assert results["affiliation"].columns == ["faction", "faction_count"]
    assert_rows_equal(results["total"], [(26,)])
    for dimension in ("gender", "affiliation"):
        reference_sql = f"""
            SELECT {dimension}, count(*) FROM character_info JOIN {dimension}_dim USING (game_id, {dimension}_id)
            WHERE game_id = 2 GROUP BY {dimension}_id, {dimension}"""
        assert_rows_equal(results[dimension], run_sql(odd_dir, reference_sql))


def test_rejects_writes_code_execution_and_external_reads(spark, odd_dir, tmp_path):
    SqlConsole(Store(spark, odd_dir), "007")
    console = SqlConsole(Store(spark, odd_dir), "studio")
    forbidden_statements = [
        "DROP VIEW game_2.gender_dim",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1); DROP VIEW game_2.gender_dim; (SELECT 1",
        f"WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/made' USING csv SELECT * FROM t",
        "EXECUTE IMMEDIATE 'DROP VIEW game_2.gender_dim'",
        "BEGIN DROP VIEW game_2.gender_dim; END",
        f"SELECT TRANSFORM(1) USING 'touch {tmp_path}/made' AS x",
        "SELECT (SELECT java_method('java.lang.System', 'setProperty', 'made', 'yes'))",
        "VALUES (reflect('java.lang.System', 'setProperty', 'made', 'yes'))",
        f"SELECT * FROM parquet.`{odd_dir}/games.parquet`",
        "SELECT * FROM game_5.character_info",
        "",
    ]
    assert [
        statement
        for statement in forbidden_statements
        if console.run(statement).error is None
    ] == []
    assert (
        not list(tmp_path.iterdir()) and spark._jvm.System.getProperty("made") is None
    )
    assert_rows_equal(
        console.run("SELECT count(*) FROM game_2.gender_dim").rows, [(5,)]
    )


def test_console_schemas_are_isolated_from_other_consoles_and_caller(spark, tables):
    def make_store(*databases):
        games = [
            game(n, database_name=database, schema_name="s")
            for n, database in enumerate(databases, 1)
        ]
        genders = [(n, key, "Any") for n in range(1, 4) for key in range(n)]
        return Store(spark, tables(games=games, gender_dim=genders))

    initial_schemas = spark.catalog.listDatabases()
    store1 = make_store("a", "b", "b")
    store2 = make_store("x", "x", "a")
    consoles = [
        SqlConsole(store1, "a"),
        SqlConsole(store1, "b"),
        SqlConsole(store1, "b", 3),
        SqlConsole(store2, "a"),
    ]
    assert [
        console.run("SELECT count(*) FROM s.gender_dim").rows.first()[0]
        for console in consoles
    ] == [1, 2, 3, 3]
    assert_rows_equal(
        consoles[1].run("SELECT count(*) FROM s_3.gender_dim").rows, [(3,)]
    )
    assert (
        spark.catalog.listDatabases()
        == initial_schemas
        == spark.getActiveSession().catalog.listDatabases()
    )


def test_split_statements_handles_multiline_statements():
    lines = "\nSELECT 1\n  FROM t; -- one\nSELECT ';'\nFROM u\n\nSELECT 3".splitlines(
        keepends=True
    )
    assert list(split_statements(lines)) == [
        "SELECT 1\n  FROM t; -- one",
        "SELECT ';'\nFROM u",
        "SELECT 3",
    ]
