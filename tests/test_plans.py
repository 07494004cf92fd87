"""Physical plans: everything stays in the JVM, top-k avoids full sorts,
filters and column pruning reach the Parquet scan."""

import re

import pytest

from rowaudit import catalog
from tests.conftest import data_folder

READ_ONLY = [
    "scan_raw", "scan_tiers", "width_violations", "classify_first_failure", "rule_completeness", "rule_quantity",
    "rule_price", "rule_email", "split_clean_quarantine", "run_counts", "rule_failure_matrix",
    "rule_combination_counts", "missing_by_column", "duplicate_transactions", "tier_multiset_check",
    "reaudit_clean_tier", "reaudit_quarantine", "audit_dry_run", "volume_reconciliation", "health_score",
    "health_summary", "rejection_breakdown", "reason_frequencies", "blocked_revenue_by_reason",
    "recoverable_revenue", "revenue_by_tier", "top_products", "top_products_folded", "product_revenue_at_risk",
    "top_email_domains", "malformed_email_sample", "boundary_violations", "top_blocked_transactions",
    "missing_value_records", "processing_latency", "daily_volume", "health_by_processing_day",
    "errors_by_weekday", "rejection_trend_by_day", "product_error_hotspots", "customer_error_hotspots",
    "approx_distinct_customers_by_domain", "approx_latency_quantiles", "sampled_health_estimate",
    "surrogate_ids", "generate_dirty_sales", "reason_drift", "repeated_tier_rows",
]
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "name",
    ["top_products", "top_products_folded", "top_email_domains", "malformed_email_sample", "boundary_violations",
     "top_blocked_transactions", "product_error_hotspots", "customer_error_hotspots"],
)
def test_top_k_takes_ordered(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_folder("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    # The few rows that it keeps may be sorted again; its input may be sorted within tasks only.
    assert not re.search(r"\bSort \[.*\], true", plan.split("TakeOrderedAndProject", 1)[1]), plan


def test_failure_matrix_matches_addresses_once(spark):
    plan = catalog.rule_failure_matrix(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") == 1, plan


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("malformed_email_sample", "EqualTo(Rejection_Reason,Malformed Email)"),
        ("recoverable_revenue", "EqualTo(Rejection_Reason,Malformed Email)"),
        ("missing_value_records", "EqualTo(Rejection_Reason,Missing/Null Values)"),
        ("boundary_violations", "In(Rejection_Reason"),
        ("rule_quantity", "LessThanOrEqual(Quantity,0)"),
    ],
)
def test_filters_reach_the_scan(spark, name, pushed):
    assert pushed in _plan(getattr(catalog, name)(spark, data_folder("sf0.001")))


def test_counting_reads_no_columns(spark):
    plan = _plan(catalog.volume_reconciliation(spark, data_folder("sf0.001")))
    assert plan.count("ReadSchema: struct<>") == 3


def test_reports_read_only_needed_columns(spark):
    plan = _plan(catalog.top_products(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<Product_Name:string,Quantity:int,Unit_Price:decimal(18,2)>" in plan
