"""Test every job that parses markup or CSV against a Python reference, on both sample and edge-case data."""

from functools import partial

import pytest

from rosterlake.plans import drills, etl, extract, files, layouts, pages, wikis
from rosterlake.streaming import fetches
from tests import brute_force
from tests.support import assert_rows_equal, to_multiset

REFERENCE_IMPLEMENTATIONS = {
    pages.page_titles: brute_force.page_titles,
    pages.infobox_fields: brute_force.infobox_fields,
    pages.listing_cells: brute_force.listing_cells,
    pages.listing_grid: brute_force.listing_grid,
    extract.extract_infobox_region: partial(
        brute_force.extracted_records, layout="infobox_region"
    ),
    extract.extract_infobox_faction: partial(
        brute_force.extracted_records, layout="infobox_faction"
    ),
    extract.extract_listing_region: partial(
        brute_force.extracted_records, layout="listing_region"
    ),
    extract.extract_listing_faction: partial(
        brute_force.extracted_records, layout="listing_faction"
    ),
    extract.extract_ragged_listing: partial(
        brute_force.extracted_records, layout="ragged_listing"
    ),
    extract.extract_all_games: brute_force.extraction_outcomes,
    extract.default_gender_audit: brute_force.defaulted_genders,
    extract.listing_infobox_conflicts: brute_force.gender_conflicts,
    wikis.refresh_name_lists: brute_force.added_list_lines,
    wikis.discover_linked_pages: brute_force.linked_pages,
    wikis.infobox_field_history: brute_force.field_history,
    layouts.layout_drift_report: brute_force.layout_drift,
    fetches.stream_infobox_upsert: brute_force.newest_page_fields,
    files.read_record_files: brute_force.file_records,
    etl.etl_full_run: brute_force.facts_from_pages,
    etl.etl_from_record_files: brute_force.facts_from_files,
    drills.etl_restart_after_stop: brute_force.task_deliveries,
}


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
def test_job_matches_brute_force(result_of, data_dir, job):
    expected = to_multiset(REFERENCE_IMPLEMENTATIONS[job](data_dir))
    assert expected
    assert_rows_equal(result_of(job), expected.elements())
