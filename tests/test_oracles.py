"""Each query against its SQL statement, run in DuckDB over the same tables."""

import os

import pytest

from taxflow.plans import enrichment as EN
from taxflow.plans import landing as LA
from taxflow.plans import payers as PA
from taxflow.plans import reports as RP
from taxflow.plans import sorting as SO
from taxflow.plans import validation as VA
from taxflow.plans import worksheets as WO
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (RP.scan_enriched_typed, RP.SCAN_ENRICHED_TYPED_SQL),
    (RP.state_sums, RP.STATE_SUMS_SQL),
    (RP.state_peaks, RP.STATE_PEAKS_SQL),
    (RP.state_min_tax, RP.STATE_MIN_TAX_SQL),
    (RP.state_counts, RP.STATE_COUNTS_SQL),
    (RP.state_distinct_zips, RP.STATE_DISTINCT_ZIPS_SQL),
    (RP.state_tax_p95, RP.STATE_TAX_P95_SQL),
    (RP.state_households_max_total, RP.STATE_HOUSEHOLDS_MAX_TOTAL_SQL),
    (RP.city_zip_members, RP.CITY_ZIP_MEMBERS_SQL),
    (RP.payment_measures, RP.PAYMENT_MEASURES_SQL),
    (RP.state_totals_ignore_case, RP.STATE_TOTALS_IGNORE_CASE_SQL),
    (RP.top_cities_by_tax, RP.TOP_CITIES_BY_TAX_SQL),
    (RP.top_zips_by_tax, RP.TOP_ZIPS_BY_TAX_SQL),
    (RP.state_tax_ranking, RP.STATE_TAX_RANKING_SQL),
    (RP.state_tax_distribution, RP.STATE_TAX_DISTRIBUTION_SQL),
    (RP.national_city_totals, RP.NATIONAL_CITY_TOTALS_SQL),
    (RP.state_city_tax, RP.STATE_CITY_TAX_SQL),
    (RP.state_city_peaks, RP.STATE_CITY_PEAKS_SQL),
    (RP.state_city_totals, RP.STATE_CITY_TOTALS_SQL),
    (RP.state_city_totals_by_peak, RP.STATE_CITY_TOTALS_BY_PEAK_SQL),
    (RP.city_top_zips, RP.CITY_TOP_ZIPS_SQL),
    (RP.city_zip_totals, RP.CITY_ZIP_TOTALS_SQL),
    (RP.ordered_state_groups, RP.ORDERED_STATE_GROUPS_SQL),
    (RP.state_buckets, RP.STATE_BUCKETS_SQL),
    (SO.sort_bucket_sizes, SO.SORT_BUCKET_SIZES_SQL),
    (EN.clean_lines, EN.CLEAN_LINES_SQL),
    (EN.clean_and_enrich, EN.CLEAN_AND_ENRICH_SQL),
    (EN.zip_directory_guard, EN.ZIP_DIRECTORY_GUARD_SQL),
    (EN.rejected_line_reasons, EN.REJECTED_LINE_REASONS_SQL),
    (EN.zip_join_misses, EN.ZIP_JOIN_MISSES_SQL),
    (EN.cleaning_yield_by_file, EN.CLEANING_YIELD_BY_FILE_SQL),
    (EN.states_paid_most_tax, EN.STATES_PAID_MOST_TAX_SQL),
    (EN.state_tax_by_year, EN.STATE_TAX_BY_YEAR_SQL),
    (EN.tax_parse_failures, EN.TAX_PARSE_FAILURES_SQL),
    (EN.city_name_collisions, EN.CITY_NAME_COLLISIONS_SQL),
    (EN.state_share_by_year, EN.STATE_SHARE_BY_YEAR_SQL),
    (LA.payer_zip_changes, LA.PAYER_ZIP_CHANGES_SQL),
    (EN.state_tax_growth, EN.STATE_TAX_GROWTH_SQL),
    (LA.redelivery_differences, LA.REDELIVERY_DIFFERENCES_SQL),
    (EN.recover_rejected_lines, EN.RECOVER_REJECTED_LINES_SQL),
    (PA.state_tax_change_sources, PA.STATE_TAX_CHANGE_SOURCES_SQL),
    (RP.zip_payment_report, RP.ZIP_PAYMENT_REPORT_SQL),
    (WO.refresh_worksheets, WO.REFRESH_WORKSHEETS_SQL),
    (PA.top_payer_tax_shares, PA.TOP_PAYER_TAX_SHARES_SQL),
    (PA.complete_payer_panel, PA.COMPLETE_PAYER_PANEL_SQL),
    (PA.release_zip_statistics, PA.RELEASE_ZIP_STATISTICS_SQL),
    (EN.prepare_zip_directory, EN.PREPARE_ZIP_DIRECTORY_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same(query(spark, path), path, sql)


CHECK_CASES = [
    (VA.check_merged_size, VA.CHECK_MERGED_SIZE_SQL),
    (VA.check_merged_sorted, VA.CHECK_MERGED_SORTED_SQL),
    (VA.merged_sort_inversions, VA.MERGED_SORT_INVERSIONS_SQL),
    (VA.check_households_range, VA.CHECK_HOUSEHOLDS_RANGE_SQL),
    (VA.households_out_of_range_rows, VA.HOUSEHOLDS_OUT_OF_RANGE_ROWS_SQL),
    (VA.validate_merged_file, VA.VALIDATE_MERGED_FILE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CHECK_CASES, ids=[c[0].__name__ for c in CHECK_CASES])
def test_check_matches_sql(spark, query, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same(query(spark, path), path, sql)


LANDING_CASES = [
    (LA.late_arriving_files, LA.LATE_ARRIVING_FILES_SQL),
    (LA.duplicate_lines_across_deliveries, LA.DUPLICATE_LINES_ACROSS_DELIVERIES_SQL),
    (LA.payer_retention_by_year, LA.PAYER_RETENTION_BY_YEAR_SQL),
    (LA.payer_year_span, LA.PAYER_YEAR_SPAN_SQL),
    (LA.blank_field_rates_by_year, LA.BLANK_FIELD_RATES_BY_YEAR_SQL),
    (LA.zip_pool_entries, LA.ZIP_POOL_ENTRIES_SQL),
    (LA.name_pool_entries, LA.NAME_POOL_ENTRIES_SQL),
    (LA.zip_pool_coverage, LA.ZIP_POOL_COVERAGE_SQL),
    (LA.enriched_latest_delivery, LA.ENRICHED_LATEST_DELIVERY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", LANDING_CASES, ids=[c[0].__name__ for c in LANDING_CASES])
def test_landing_matches_sql(spark, query, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same(query(spark, path), path, sql)
