"""Job entry points: each takes ``(spark, landing_dir)`` and returns a DataFrame.

``landing_dir`` is a folder holding the landing tables (``landing_*.parquet``)
and, for the reusable keyed operators, an ``events.parquet`` table.  Each job
treats the landing tables as one delivery (see
:class:`starflow.plans.warehouse.BatchWarehouse`); incremental runs live in
:mod:`starflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.operators import keyed
from starflow.plans import (
    approx, buyers, delivery, forecast, integrity, models, payments, places, sales, sellers)
from starflow.plans import bronze as bronze_layer
from starflow.plans.warehouse import BatchWarehouse
from starflow.streaming import feed, refresh
from starflow.sources.landing import ENTITIES, Landing, landing_path, landing_table_name


def _w(spark: SparkSession, landing_dir: str) -> BatchWarehouse:
    return BatchWarehouse(spark, landing_dir)


# Bronze --------------------------------------------------------------------

def bronze_customers(spark, landing_dir): return _w(spark, landing_dir).bronze("customers")
def bronze_geolocation(spark, landing_dir): return _w(spark, landing_dir).bronze("geolocation")
def bronze_orders(spark, landing_dir): return _w(spark, landing_dir).bronze("orders")
def bronze_order_items(spark, landing_dir): return _w(spark, landing_dir).bronze("order_items")
def bronze_order_reviews(spark, landing_dir): return _w(spark, landing_dir).bronze("order_reviews")
def bronze_payments(spark, landing_dir): return _w(spark, landing_dir).bronze("payments")
def bronze_products(spark, landing_dir): return _w(spark, landing_dir).bronze("products")
def bronze_product_category(spark, landing_dir): return _w(spark, landing_dir).bronze("product_category")
def bronze_sellers(spark, landing_dir): return _w(spark, landing_dir).bronze("sellers")


# Silver --------------------------------------------------------------------

def silver_customers(spark, landing_dir): return _w(spark, landing_dir).silver("customers")
def silver_geolocation(spark, landing_dir): return _w(spark, landing_dir).silver("geolocation")
def silver_orders(spark, landing_dir): return _w(spark, landing_dir).silver("orders")
def silver_order_items(spark, landing_dir): return _w(spark, landing_dir).silver("order_items")
def silver_order_review(spark, landing_dir): return _w(spark, landing_dir).silver("order_reviews")
def silver_payments(spark, landing_dir): return _w(spark, landing_dir).silver("payments")
def silver_products(spark, landing_dir): return _w(spark, landing_dir).silver("products")
def silver_product_category(spark, landing_dir): return _w(spark, landing_dir).silver("product_category")
def silver_sellers(spark, landing_dir): return _w(spark, landing_dir).silver("sellers")


# Gold ----------------------------------------------------------------------

def dim_customer(spark, landing_dir): return _w(spark, landing_dir).gold("dim_customer")
def dim_customer_tracked(spark, landing_dir): return _w(spark, landing_dir).gold("dim_customer_tracked")
def dim_seller(spark, landing_dir): return _w(spark, landing_dir).gold("dim_seller")
def dim_seller_tracked(spark, landing_dir): return _w(spark, landing_dir).gold("dim_seller_tracked")
def dim_products(spark, landing_dir): return _w(spark, landing_dir).gold("dim_products")
def dim_date(spark, landing_dir): return _w(spark, landing_dir).gold("dim_date")
def dim_orders(spark, landing_dir): return _w(spark, landing_dir).gold("dim_orders")
def dim_payments(spark, landing_dir): return _w(spark, landing_dir).gold("dim_payments")
def dim_review(spark, landing_dir): return _w(spark, landing_dir).gold("dim_review")
def fact_sales(spark, landing_dir): return _w(spark, landing_dir).gold("fact_sales")
def fact_sales_literal_key(spark, landing_dir): return _w(spark, landing_dir).gold("fact_sales_literal_key")


# Quality -------------------------------------------------------------------

def quality_metrics(spark, landing_dir) -> DataFrame:
    return bronze_layer.all_metrics(Landing(spark, landing_dir))


def rejected_rows(spark, landing_dir) -> DataFrame:
    return bronze_layer.all_rejects(Landing(spark, landing_dir))


def validate_emails(spark, landing_dir) -> DataFrame:
    return integrity.validate_emails(Landing(spark, landing_dir)["customers"])


def table_profile(spark, landing_dir) -> DataFrame:
    # The tables' own schemas, so that columns nobody declared are reported too.
    names = list(ENTITIES) + ["payment_feed"]
    return integrity.profile_tables(
        {landing_table_name(e): spark.read.parquet(landing_path(landing_dir, e)) for e in names})


def payments_contract(spark, landing_dir) -> DataFrame:
    return feed.payments_contract(spark, landing_dir)


def orphan_references(spark, landing_dir) -> DataFrame:
    return integrity.orphan_references(Landing(spark, landing_dir))


def repeated_key_report(spark, landing_dir) -> DataFrame:
    return integrity.repeated_key_report(Landing(spark, landing_dir))


def untranslated_categories(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return integrity.untranslated_categories(w.silver("products"), w.silver("product_category"))


def timeline_violations(spark, landing_dir) -> DataFrame:
    return delivery.timeline_violations(Landing(spark, landing_dir)["orders"])


def payment_reconciliation(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return payments.payment_reconciliation(w.silver("order_items"), w.bronze("payments"))


# Star and sales ------------------------------------------------------------

def star_sales(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.star_sales(w.gold("fact_sales"), w.current("dim_orders"),
                            w.current("dim_customer"), w.current("dim_products"))


def sales_by_customer_version(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.sales_by_customer_version(w.gold("fact_sales"), w.gold("dim_customer_tracked"))


def category_revenue_by_version(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.category_revenue_by_version(w.gold("fact_sales"), w.gold("dim_products"))


def seller_shipping_sla(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.seller_shipping_sla(w.silver("order_items"), w.silver("orders"))


def revenue_by_category(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.revenue_by_category(w.silver("order_items"), w.silver("products"))


def monthly_sales(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.monthly_sales(w.silver("order_items"), w.silver("orders"))


def monthly_growth(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.monthly_growth(w.silver("order_items"), w.silver("orders"))


def sales_by_state(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.sales_by_state(w.silver("order_items"), w.silver("orders"), w.silver("customers"))


def seller_scorecard(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.seller_scorecard(w.silver("order_items"), w.silver("orders"),
                                  w.silver("order_reviews"))


def top_products_per_category(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.top_products_per_category(w.silver("order_items"), w.silver("products"))


def basket_size_distribution(spark, landing_dir) -> DataFrame:
    return sales.basket_size_distribution(_w(spark, landing_dir).silver("order_items"))


def freight_share_by_route(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sales.freight_share_by_route(w.silver("order_items"), w.silver("orders"),
                                        w.silver("customers"), w.silver("sellers"))


def product_pairs(spark, landing_dir) -> DataFrame:
    return sales.product_pairs(_w(spark, landing_dir).silver("order_items"))


# Payments ------------------------------------------------------------------

def payment_type_mix(spark, landing_dir) -> DataFrame:
    return payments.payment_type_mix(_w(spark, landing_dir).silver("payments"))


def installment_profile(spark, landing_dir) -> DataFrame:
    return payments.installment_profile(_w(spark, landing_dir).silver("payments"))


# Orders, delivery and reviews ----------------------------------------------

def purchase_heatmap(spark, landing_dir) -> DataFrame:
    return delivery.purchase_heatmap(_w(spark, landing_dir).silver("orders"))


def order_lifecycle(spark, landing_dir) -> DataFrame:
    return delivery.order_lifecycle(_w(spark, landing_dir).silver("orders"))


def late_deliveries(spark, landing_dir) -> DataFrame:
    return delivery.late_deliveries(_w(spark, landing_dir).silver("orders"))


def delivery_times_by_state(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return delivery.delivery_times_by_state(w.silver("orders"), w.silver("customers"))


def review_score_by_delay(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return delivery.review_score_by_delay(w.silver("order_reviews"), w.silver("orders"))


def review_response_times(spark, landing_dir) -> DataFrame:
    return delivery.review_response_times(_w(spark, landing_dir).silver("order_reviews"))


def review_comment_terms(spark, landing_dir) -> DataFrame:
    return delivery.review_comment_terms(_w(spark, landing_dir).silver("order_reviews"))


# Buyers --------------------------------------------------------------------

def repeat_customers(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return buyers.repeat_customers(w.silver("orders"), w.silver("customers"), w.silver("order_items"))


def customer_rfm(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return buyers.customer_rfm(w.silver("orders"), w.silver("customers"), w.silver("order_items"))


def cohort_retention(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return buyers.cohort_retention(w.silver("orders"), w.silver("customers"))


# Places --------------------------------------------------------------------

def zip_centroids(spark, landing_dir) -> DataFrame:
    return places.zip_centroids(Landing(spark, landing_dir)["geolocation"])


def geolocation_outliers(spark, landing_dir) -> DataFrame:
    return places.geolocation_outliers(Landing(spark, landing_dir)["geolocation"])


def seller_customer_distance(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return places.seller_customer_distance(
        w.silver("order_items"), w.silver("orders"), w.silver("customers"), w.silver("sellers"),
        places.zip_centroids(w.landing["geolocation"]))


def person_current_city(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    land = w.landing
    return places.person_current_city(w.silver("orders"), w.silver("customers"),
                                      land["customers"], land["sellers"], land["geolocation"])


def city_spelling_variants(spark, landing_dir) -> DataFrame:
    land = Landing(spark, landing_dir)
    return places.city_spelling_variants(land["customers"], land["sellers"], land["geolocation"])


# Approximate ---------------------------------------------------------------

def approx_buyers_by_month(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return approx.approx_buyers_by_month(w.silver("orders"), w.silver("customers"))


def approx_delivery_percentiles(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return approx.approx_delivery_percentiles(w.silver("orders"), w.silver("customers"))


def approx_heavy_sellers(spark, landing_dir) -> DataFrame:
    return approx.approx_heavy_sellers(_w(spark, landing_dir).silver("order_items"))


# Reusable keyed operators over an event table ------------------------------

EVENT_KEY = ("user_id",)
EVENT_SEQUENCE = "ts"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/events.parquet")


def events_first_per_user(spark, data_dir) -> DataFrame:
    return keyed.first_per_key(_events(spark, data_dir), EVENT_KEY, EVENT_SEQUENCE)


def events_latest_per_user(spark, data_dir) -> DataFrame:
    return keyed.latest_per_key(_events(spark, data_dir), EVENT_KEY, EVENT_SEQUENCE)


def events_history_per_user(spark, data_dir) -> DataFrame:
    return keyed.history(_events(spark, data_dir), EVENT_KEY, EVENT_SEQUENCE)


# Sellers, backlog and payments over all that arrived ----------------------------

def seller_record_at_purchase(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sellers.seller_record_at_purchase(w.bronze("order_items"), w.landing["orders"])


def seller_repeat_buyers(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return sellers.seller_repeat_buyers(w.bronze("order_items"), w.bronze("orders"), w.bronze("customers"))


def open_orders_by_day(spark, landing_dir) -> DataFrame:
    return delivery.open_orders_by_day(_w(spark, landing_dir).landing["orders"])


def payment_allocation(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return payments.payment_allocation(w.bronze("payments"), w.bronze("order_items"))


# Learning ----------------------------------------------------------------------

def customer_segments(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return models.customer_segments(w.silver("orders"), w.silver("customers"), w.silver("order_items"))


def review_score_model(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return models.review_score_model(w.silver("orders"), w.silver("order_items"),
                                     w.silver("order_reviews"))


def late_delivery_model(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return models.late_delivery_model(w.silver("orders"), w.silver("order_items"),
                                      w.silver("customers"), w.silver("sellers"),
                                      w.silver("products"))


def demand_forecast(spark, landing_dir) -> DataFrame:
    w = _w(spark, landing_dir)
    return forecast.demand_forecast(forecast.weekly_demand(
        w.bronze("order_items"), w.landing["orders"], w.landing["products"]))


# Incremental and live --------------------------------------------------------

def full_refresh(spark, landing_dir) -> DataFrame:
    return refresh.full_refresh(spark, landing_dir)


def streaming_daily_revenue(spark, landing_dir) -> DataFrame:
    return refresh.streaming_daily_revenue(spark, landing_dir)


def order_status_board(spark, landing_dir) -> DataFrame:
    return refresh.order_status_board(spark, landing_dir)


def hourly_orders_stream(spark, landing_dir) -> DataFrame:
    return refresh.hourly_orders_stream(spark, landing_dir)


# Reference SQL of the event operators (DuckDB over the ``events`` view).  The
# events carry no ties on (user_id, ts), so every row is fixed.
EVENTS_FIRST_PER_USER_SQL = """
SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
"""

EVENTS_LATEST_PER_USER_SQL = """
SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
"""

EVENTS_HISTORY_PER_USER_SQL = """
SELECT event_id, ts, user_id, event_type, value, props, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL AS is_current
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC) AS rn
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1)
"""
