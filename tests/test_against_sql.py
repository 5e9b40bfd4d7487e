"""Compare each job that has a SQL equivalent with its DuckDB reference query, on sample and edge-case data."""

import pytest

from rosterlake.plans import (
    clean,
    clean_sql,
    crawl,
    crawl_sql,
    drills,
    extract,
    extract_sql,
    files,
    files_sql,
    load_sql,
    pages,
    pages_sql,
    preload,
    preload_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    repairs,
    repairs_sql,
    reports,
    reports_sql,
    transform,
    transform_sql,
)
from rosterlake.streaming import fetches, fetches_sql, records, records_sql
from tests.support import assert_rows_equal, run_sql

REFERENCE_QUERIES = {
    clean.carry_forward_launch_date: clean_sql.FORWARD_FILLED_LAUNCH_DATES,
    clean.clean_faction_records: clean_sql.CLEANED_FACTION_RECORDS,
    clean.clean_ragged_records: clean_sql.CLEANED_RAGGED_RECORDS,
    clean.correction_rule_audit: clean_sql.CORRECTION_EFFECTS,
    clean.parse_release_dates: clean_sql.PARSED_RELEASE_DATES,
    clean.validate_records: clean_sql.RECORD_VERDICTS,
    crawl.block_recovery_times: crawl_sql.BLOCK_RECOVERIES,
    crawl.crawl_sessions: crawl_sql.CRAWL_SESSIONS,
    crawl.refetch_worklist: crawl_sql.REFETCH_WORKLIST,
    crawl.resolve_redirects: crawl_sql.RESOLVED_REDIRECTS,
    crawl.route_fetches: crawl_sql.FETCH_ROUTES,
    drills.clean_all_records_twice: clean_sql.CLEANED_RECORDS,
    drills.load_resume_after_stop: load_sql.LOADED_TABLE_SUMMARY,
    drills.write_record_files_twice: files_sql.INDEXED_RECORDS,
    extract.read_gender_lists: extract_sql.GENDER_LINES,
    fetches.stream_block_alerts: fetches_sql.BLOCK_ALERTS,
    fetches.stream_fetch_health: fetches_sql.FETCH_HEALTH,
    files.export_flat_roster: files_sql.FLAT_ROSTER,
    pages.usable_pages: pages_sql.USABLE_PAGES,
    preload.foreign_key_orphans: preload_sql.FOREIGN_KEY_ORPHANS,
    preload.not_null_report: preload_sql.NULL_COUNTS,
    preload.primary_key_violations: preload_sql.PRIMARY_KEY_VIOLATIONS,
    quality.cluster_label_variants: quality_sql.LABEL_VARIANTS,
    quality.duplicate_characters: quality_sql.DUPLICATE_CHARACTERS,
    quality.record_quality_profile: quality_sql.QUALITY_PROFILE,
    quality.upcoming_characters: quality_sql.UPCOMING_CHARACTERS,
    records.stream_new_characters: records_sql.NEW_CHARACTERS,
    refresh.dedupe_loaded_stars: refresh_sql.DEDUPLICATED_FACTS,
    refresh.detect_roster_changes: refresh_sql.ROSTER_CHANGES,
    refresh.dimension_id_drift: refresh_sql.ID_DRIFT,
    refresh.etl_drop_and_reload: refresh_sql.RELOAD_COUNTS,
    refresh.upsert_characters: refresh_sql.MERGED_FACTS,
    refresh.upsert_dimensions: refresh_sql.MERGED_DIMENSIONS,
    repairs.suggest_list_repairs: repairs_sql.LIST_REPAIRS,
    repairs.translate_staged_ids: repairs_sql.TRANSLATED_FACTS,
    repairs.unreadable_date_shapes: repairs_sql.UNREADABLE_DATE_SHAPES,
    reports.affiliation_gender_crosstab: reports_sql.AFFILIATION_GENDER_CROSSTAB,
    reports.catalog_tables: reports_sql.CATALOG_TABLES,
    reports.count_characters: reports_sql.CHARACTER_COUNTS,
    reports.count_per_affiliation: reports_sql.COUNT_PER_AFFILIATION,
    reports.count_per_gender: reports_sql.COUNT_PER_GENDER,
    reports.gender_share_by_year: reports_sql.GENDER_SHARE_BY_YEAR,
    reports.newest_per_affiliation: reports_sql.NEWEST_PER_AFFILIATION,
    reports.release_cadence: reports_sql.RELEASE_CADENCE,
    reports.roster_growth_by_month: reports_sql.ROSTER_GROWTH_BY_MONTH,
    reports.roster_rollup: reports_sql.ROSTER_ROLLUP,
    reports.shared_names_between_games: reports_sql.SHARED_NAMES,
    transform.build_dimensions: transform_sql.DIMENSION_MEMBERS,
    transform.lookup_surrogate_keys: transform_sql.SURROGATE_KEYS,
    transform.star_build: transform_sql.REGULAR_STAR_FACTS,
    transform.star_build_released: transform_sql.RELEASED_STAR_FACTS,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(result_of, data_dir, job):
    expected = run_sql(data_dir, REFERENCE_QUERIES[job])
    actual = result_of(job)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
