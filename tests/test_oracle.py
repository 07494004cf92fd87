"""Each query against its DuckDB statement, as multisets, on two data sets."""

import pytest

from rowaudit import catalog
from rowaudit.operators import checks
from rowaudit.plans import jobs, refresh, reports, review
from rowaudit.sources import tables
from rowaudit.streaming import audit_stream
from tests.compare import duck_rows, same_multiset, spark_rows
from tests.conftest import data_folder

CASES = {
    "scan_raw": (catalog.scan_raw, tables.SCAN_RAW_SQL),
    "scan_tiers": (catalog.scan_tiers, tables.SCAN_TIERS_SQL),
    "width_violations": (catalog.width_violations, checks.WIDTH_VIOLATIONS_SQL),
    "stage_overwrite": (catalog.stage_overwrite, tables.SCAN_RAW_SQL),
    "publish_tiers": (catalog.publish_tiers, tables.SCAN_TIERS_SQL),
    "export_csv": (catalog.export_csv, tables.EXPORT_CSV_SQL),
    "audit_dry_run": (catalog.audit_dry_run, jobs.AUDIT_DRY_RUN_SQL),
    "volume_reconciliation": (catalog.volume_reconciliation, reports.VOLUME_RECONCILIATION_SQL),
    "health_score": (catalog.health_score, reports.HEALTH_SCORE_SQL),
    "rejection_breakdown": (catalog.rejection_breakdown, reports.REJECTION_BREAKDOWN_SQL),
    "revenue_by_tier": (catalog.revenue_by_tier, reports.REVENUE_BY_TIER_SQL),
    "top_products": (catalog.top_products, reports.TOP_PRODUCTS_SQL),
    "processing_latency": (catalog.processing_latency, reports.PROCESSING_LATENCY_SQL),
    "recoverable_revenue": (catalog.recoverable_revenue, reports.RECOVERABLE_REVENUE_SQL),
    "product_error_hotspots": (catalog.product_error_hotspots, reports.PRODUCT_ERROR_HOTSPOTS_SQL),
    "daily_volume": (catalog.daily_volume, reports.DAILY_VOLUME_SQL),
    "top_email_domains": (catalog.top_email_domains, reports.TOP_EMAIL_DOMAINS_SQL),
    "errors_by_weekday": (catalog.errors_by_weekday, reports.ERRORS_BY_WEEKDAY_SQL),
    "missing_value_records": (catalog.missing_value_records, reports.MISSING_VALUE_RECORDS_SQL),
    "health_summary": (catalog.health_summary, reports.HEALTH_SUMMARY_SQL),
    "dashboard_snapshot": (catalog.dashboard_snapshot, reports.HEALTH_SUMMARY_SQL),
    "reason_frequencies": (catalog.reason_frequencies, reports.REASON_FREQUENCIES_SQL),
    "blocked_revenue_by_reason": (catalog.blocked_revenue_by_reason, reports.BLOCKED_REVENUE_BY_REASON_SQL),
    "health_by_processing_day": (catalog.health_by_processing_day, reports.HEALTH_BY_PROCESSING_DAY_SQL),
    "rejection_trend_by_day": (catalog.rejection_trend_by_day, reports.REJECTION_TREND_BY_DAY_SQL),
    "classify_first_failure": (catalog.classify_first_failure, checks.CLASSIFY_FIRST_FAILURE_SQL),
    "rule_completeness": (catalog.rule_completeness, checks.RULE_COMPLETENESS_SQL),
    "rule_quantity": (catalog.rule_quantity, checks.RULE_QUANTITY_SQL),
    "rule_price": (catalog.rule_price, checks.RULE_PRICE_SQL),
    "rule_email": (catalog.rule_email, checks.RULE_EMAIL_SQL),
    "split_clean_quarantine": (catalog.split_clean_quarantine, checks.SPLIT_CLEAN_QUARANTINE_SQL),
    "run_counts": (catalog.run_counts, checks.RUN_COUNTS_SQL),
    "rule_failure_matrix": (catalog.rule_failure_matrix, checks.RULE_FAILURE_MATRIX_SQL),
    "rule_combination_counts": (catalog.rule_combination_counts, checks.RULE_COMBINATION_COUNTS_SQL),
    "reaudit_clean_tier": (catalog.reaudit_clean_tier, checks.REAUDIT_CLEAN_TIER_SQL),
    "reaudit_quarantine": (catalog.reaudit_quarantine, checks.REAUDIT_QUARANTINE_SQL),
    "duplicate_transactions": (catalog.duplicate_transactions, checks.DUPLICATE_TRANSACTIONS_SQL),
    "top_products_folded": (catalog.top_products_folded, reports.TOP_PRODUCTS_FOLDED_SQL),
    "tier_multiset_check": (catalog.tier_multiset_check, checks.TIER_MULTISET_CHECK_SQL),
    "customer_error_hotspots": (catalog.customer_error_hotspots, reports.CUSTOMER_ERROR_HOTSPOTS_SQL),
    "missing_by_column": (catalog.missing_by_column, checks.MISSING_BY_COLUMN_SQL),
    "product_revenue_at_risk": (catalog.product_revenue_at_risk, reports.PRODUCT_REVENUE_AT_RISK_SQL),
    "approx_latency_quantiles": (catalog.approx_latency_quantiles, reports.APPROX_LATENCY_QUANTILES_SQL),
    "reason_drift": (catalog.reason_drift, checks.REASON_DRIFT_SQL),
    "repeated_tier_rows": (catalog.repeated_tier_rows, checks.REPEATED_TIER_ROWS_SQL),
    "audit_and_report": (catalog.audit_and_report, refresh.AUDIT_AND_REPORT_SQL),
    "backfill_daily_runs": (catalog.backfill_daily_runs, refresh.BACKFILL_DAILY_RUNS_SQL),
    "compare_last_run": (catalog.compare_last_run, review.COMPARE_LAST_RUN_SQL),
    "price_outliers": (catalog.price_outliers, review.PRICE_OUTLIERS_SQL),
    "steward_worklists": (catalog.steward_worklists, review.STEWARD_WORKLISTS_SQL),
    "stream_reason_frequencies": (catalog.stream_reason_frequencies, audit_stream.STREAM_REASON_FREQUENCIES_SQL),
    "stream_rejections_late_aware": (
        catalog.stream_rejections_late_aware,
        audit_stream.STREAM_REJECTIONS_LATE_AWARE_SQL,
    ),
    "stream_health_by_staging_hour": (
        catalog.stream_health_by_staging_hour,
        audit_stream.STREAM_HEALTH_BY_STAGING_HOUR_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, name, folder):
    job, sql = CASES[name]
    path = data_folder(folder)
    problem = same_multiset(spark_rows(job(spark, path)), duck_rows(path, sql))
    assert problem is None, f"{name} on {folder}: {problem}"
