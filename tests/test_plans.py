"""Physical-plan checks: no Cartesian products or nested-loop joins, no row-at-a-time
Python UDFs, filters pushed into the landing scans, and single-partition windows only
over calendar-sized aggregates."""

from __future__ import annotations

import pytest

from starflow import jobs

BATCH_JOBS = [
    "bronze_order_items", "silver_orders", "silver_products", "dim_customer_tracked",
    "dim_products", "dim_date", "fact_sales", "fact_sales_literal_key", "star_sales",
    "sales_by_customer_version", "quality_metrics", "rejected_rows", "table_profile",
    "payments_contract", "orphan_references", "repeated_key_report", "untranslated_categories",
    "timeline_violations", "payment_reconciliation", "revenue_by_category", "monthly_sales",
    "monthly_growth", "sales_by_state", "seller_scorecard", "top_products_per_category",
    "basket_size_distribution", "freight_share_by_route", "product_pairs", "payment_type_mix",
    "installment_profile", "purchase_heatmap", "order_lifecycle", "late_deliveries",
    "delivery_times_by_state", "review_score_by_delay", "review_response_times",
    "review_comment_terms", "repeat_customers", "customer_rfm", "cohort_retention",
    "zip_centroids", "geolocation_outliers", "seller_customer_distance",
    "city_spelling_variants", "approx_buyers_by_month", "approx_delivery_percentiles",
    "approx_heavy_sellers", "events_first_per_user", "events_latest_per_user",
    "events_history_per_user", "validate_emails", "category_revenue_by_version",
    "seller_shipping_sla", "person_current_city",
]

# Running totals over the monthly aggregate (one row per calendar month): the
# only window without a partition, over a table whose size is the calendar span.
SINGLE_PARTITION_ALLOWED = {"monthly_growth"}
# Unicode normalisation has no Spark built-in; it runs as an Arrow-batched pandas UDF.
ARROW_UDF_ALLOWED = {"review_comment_terms", "city_spelling_variants", "person_current_city"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> int:
    """Window operators printed with two bracket groups (expressions, order) and no
    partition list between them."""
    count = 0
    for line in plan.splitlines():
        text = line.split("Window [", 1)
        if len(text) < 2 or "WindowGroupLimit" in line:
            continue
        groups, depth = 0, 0
        for ch in "[" + text[1]:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups += 1
        count += groups == 2
    return count


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in ARROW_UDF_ALLOWED:
        assert "ArrowEvalPython" not in plan
    if name not in SINGLE_PARTITION_ALLOWED:
        assert _unpartitioned_windows(plan) == 0


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_bronze_filters_reach_the_scan(spark, sf0001):
    plan = _formatted(jobs.bronze_orders(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)" in plan


def test_report_scan_reads_only_needed_columns(spark, sf0001):
    plan = _formatted(jobs.purchase_heatmap(spark, sf0001))
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string" in plan
    plan = _formatted(jobs.zip_centroids(spark, sf0001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(geolocation_lat" in plan


def test_unpartitioned_window_detection(spark, sf0001):
    assert _unpartitioned_windows(_plan(jobs.monthly_growth(spark, sf0001))) == 1
