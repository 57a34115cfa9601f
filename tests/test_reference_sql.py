"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from feedworks.plans import audits, cleaning, feeds, files, report

from compare import assert_same_rows, duck

CASES = {
    "normalize_dates": (cleaning.normalize_dates, cleaning.NORMALIZE_DATES_SQL),
    "clean_amounts": (cleaning.clean_amounts, cleaning.CLEAN_AMOUNTS_SQL),
    "normalize_keys": (cleaning.normalize_keys, cleaning.NORMALIZE_KEYS_SQL),
    "fill_measures": (cleaning.fill_measures, cleaning.FILL_MEASURES_SQL),
    "allocate_segments": (cleaning.allocate_segments, cleaning.ALLOCATE_SEGMENTS_SQL),
    "distinct_codes": (feeds.distinct_codes, feeds.DISTINCT_CODES_SQL),
    "split_valid": (feeds.split_valid, feeds.SPLIT_VALID_SQL),
    "match_allowlist": (feeds.match_allowlist, feeds.MATCH_ALLOWLIST_SQL),
    "daily_order_totals": (feeds.daily_order_totals, feeds.DAILY_ORDER_TOTALS_SQL),
    "enrich_show_codes": (feeds.enrich_show_codes, feeds.ENRICH_SHOW_CODES_SQL),
    "daily_segment_totals": (feeds.daily_segment_totals, feeds.DAILY_SEGMENT_TOTALS_SQL),
    "daily_unit_totals": (feeds.daily_unit_totals, feeds.DAILY_UNIT_TOTALS_SQL),
    "crm_gate": (feeds.crm_gate, feeds.CRM_GATE_SQL),
    "duplicate_order_audit": (audits.duplicate_order_audit, audits.DUPLICATE_ORDER_AUDIT_SQL),
    "lookup_fanout_audit": (audits.lookup_fanout_audit, audits.LOOKUP_FANOUT_AUDIT_SQL),
    "late_row_report": (audits.late_row_report, audits.LATE_ROW_REPORT_SQL),
    "unmatched_shows": (audits.unmatched_shows, audits.UNMATCHED_SHOWS_SQL),
    "suggest_show_titles": (audits.suggest_show_titles, audits.SUGGEST_SHOW_TITLES_SQL),
    "ad_sales_comparison": (report.ad_sales_comparison, report.AD_SALES_COMPARISON_SQL),
    "report_totals": (report.report_totals, report.REPORT_TOTALS_SQL),
    "kpi_summary": (report.kpi_summary, report.KPI_SUMMARY_SQL),
    "top_report_rows": (report.top_report_rows, report.TOP_REPORT_ROWS_SQL),
    "union_facts": (report.union_facts, report.UNION_FACTS_SQL),
    "sales_report": (report.sales_report, report.SALES_REPORT_SQL),
    "filter_facts": (report.filter_facts, report.FILTER_FACTS_SQL),
    "revenue_per_order": (report.revenue_per_order_job, report.REVENUE_PER_ORDER_SQL),
    "code_revenue_ranking": (report.code_revenue_ranking, report.CODE_REVENUE_RANKING_SQL),
    "monthly_client_revenue": (report.monthly_client_revenue, report.MONTHLY_CLIENT_REVENUE_SQL),
    "scan_manifest": (files.scan_manifest, files.SCAN_MANIFEST_SQL),
    "classify_files": (files.classify_files, files.CLASSIFY_FILES_SQL),
    "latest_file_per_role": (files.latest_file_per_role, files.LATEST_FILE_PER_ROLE_SQL),
    "check_empty_files": (files.check_empty_files, files.CHECK_EMPTY_FILES_SQL),
    "route_arrivals": (files.route_arrivals, files.ROUTE_ARRIVALS_SQL),
    "arrival_run_ids": (files.arrival_run_ids, files.ARRIVAL_RUN_IDS_SQL),
    "latest_versions": (files.latest_versions, files.LATEST_VERSIONS_SQL),
    "stale_lock_report": (files.stale_lock_report, files.STALE_LOCK_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    from conftest import data_root

    root = data_root() / scale
    if not root.exists():
        pytest.skip(f"no {scale} tables")
    root = str(root)
    job, sql = CASES[name]
    df = job(spark, root)
    got = [tuple(r) for r in df.collect()]
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(got, expected, df.columns)
