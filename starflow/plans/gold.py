"""Gold layer: the star schema.

Every gold table has a *source* step -- lookups of silver versions against
current silver tables -- and a *merge*:

* ``history``  -- type 2: every distinct (key, ingest_at) is a version with a
  half-open validity interval;
* ``first``    -- first-seen: the first version of a key is kept, later ones
  ignored (the dimension still carries history columns, one open version);
* ``latest``   -- type 1: the latest row per key (the sales fact).

The source steps take the *versions* of the driving silver table (its change
log: one row per key and delivery) so that history is not lost between
deliveries, and current snapshots of the lookup tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.columns import date_key, iso_week, line_total, upper_case, weekday_name
from starflow.operators.keyed import (
    bookkeeping, first_seen_history, history, latest_per_key, lookup_left, lookup_unique)
from starflow.operators.quality import filter_not_null

Lookups = Mapping[str, DataFrame]


def _clock(clock: Column | None) -> Column:
    return clock if clock is not None else F.current_timestamp()


def _geo_lookup(geolocation: DataFrame, zip_name: str, city_name: str, state_name: str) -> DataFrame:
    return geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(zip_name),
        upper_case("geolocation_city").alias(city_name),
        F.col("geolocation_state").alias(state_name),
    )


def customer_source(customers: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    """Customers with city upper-cased and the zip's city and state looked up."""
    geo = _geo_lookup(lookups["geolocation"], "customer_zip_code_prefix", "geo_city", "geo_state")
    rows = customers.withColumn("customer_city", upper_case("customer_city"))
    return lookup_unique(rows, geo, ["customer_zip_code_prefix"]).select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "geo_city", "geo_state", "ingest_at", *bookkeeping(customers))


def seller_source(sellers: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    """Sellers with a zip, with the zip's city (upper-cased) and state looked up."""
    geo = _geo_lookup(lookups["geolocation"], "seller_zip_code_prefix",
                      "geolocation_city", "geolocation_state")
    rows = filter_not_null(sellers, "seller_id", "seller_zip_code_prefix")
    return lookup_unique(rows, geo, ["seller_zip_code_prefix"]).select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
        "geolocation_city", "geolocation_state", "ingest_at", *bookkeeping(sellers))


def product_source(products: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    """Products named by their category and its English translation.

    A category with several translations gives several rows per version; the
    merge keeps the one with the greatest English name.
    """
    names = lookups["product_category"].select(
        "product_category_name", "product_category_name_english")
    rows = filter_not_null(products, "product_id")
    return lookup_left(rows, names, ["product_category_name"]).select(
        "product_id",
        F.col("product_category_name").alias("product_name"),
        F.col("product_category_name_english").alias("product_name_english"),
        "ingest_at", *bookkeeping(products))


def date_source(orders: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    """One calendar row per purchase: key yyyymmdd plus calendar parts."""
    ts = F.col("order_purchase_timestamp")
    return orders.where(ts.isNotNull()).select(
        ts.alias("full_date"),
        date_key(ts).alias("date_key"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.quarter(ts).alias("quarter"),
        iso_week(ts).alias("week_of_year"),
        weekday_name(ts).alias("day_of_week"),
        _clock(clock).alias("ingest_at"),
        *bookkeeping(orders),
    )


def orders_source(orders: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    return orders.select(
        "order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date", "ingest_at", *bookkeeping(orders))


def payments_source(payments: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    return payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "ingest_at",
        *bookkeeping(payments))


def review_source(reviews: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    return reviews.select(
        "order_id", "review_id", "review_score", "rating", "review_comment_message",
        "review_creation_date", "review_answer_timestamp", "ingest_at", *bookkeeping(reviews))


FACT_PRODUCT_MEASURES = (
    "product_name_length", "product_description_length", "product_photos_qty",
    "product_weight_g", "product_weight_kg", "product_length_cm", "product_height_cm",
    "product_width_cm", "product_volume_cm3")


def fact_sales_source(items: DataFrame, lookups: Lookups, clock=None) -> DataFrame:
    """Item lines with the order's customer, its payment and the product measures.

    The product lookup comes first, while lines are narrow.  Both order lookups
    join on ``order_id``, so Spark shuffles the lines once for the two of them and
    for a merge by order and line number.
    """
    orders = lookups["orders"].select("order_id", "customer_id")
    payments = lookups["payments"].select("order_id", "payment_sequential", "payment_value")
    products = lookups["products"].select("product_id", *FACT_PRODUCT_MEASURES)
    enriched = lookup_left(items, products, ["product_id"])
    enriched = lookup_left(lookup_left(enriched, orders, ["order_id"]), payments, ["order_id"])
    return enriched.select(
        "order_id", "customer_id", "order_item_id", "product_id", "seller_id", "price",
        "freight_value", line_total("price", "freight_value").alias("total_price"),
        "payment_sequential", "payment_value", *FACT_PRODUCT_MEASURES,
        _clock(clock).alias("fact_ingest_at"), *bookkeeping(items))


@dataclass(frozen=True)
class GoldSpec:
    name: str
    driver: str                      # silver entity whose versions drive the table
    # Silver entities read as current snapshots: the driver's column and the entity's it is looked up by.
    lookups: Mapping[str, tuple[str, str]]
    source: Callable[..., DataFrame]
    keys: tuple[str, ...]
    merge: str                       # "history", "first" or "latest"
    sequence: str = "ingest_at"
    stamped: bool = False            # the source stamps rows with the processing time
    # The key is the driver's and every lookup finds one row at most: no key comes twice in a delivery.
    single: bool = False
    comment: str = ""


CUSTOMER_ZIP = {"geolocation": ("customer_zip_code_prefix", "geolocation_zip_code_prefix")}
SELLER_ZIP = {"geolocation": ("seller_zip_code_prefix", "geolocation_zip_code_prefix")}
CATEGORY = {"product_category": ("product_category_name", "product_category_name")}
LINE_LOOKUPS = {"orders": ("order_id", "order_id"), "payments": ("order_id", "order_id"),
                "products": ("product_id", "product_id")}

GOLD: dict[str, GoldSpec] = {g.name: g for g in (
    GoldSpec("dim_customer", "customers", CUSTOMER_ZIP, customer_source,
             ("customer_id",), "first", single=True, comment="Customer dimension"),
    GoldSpec("dim_seller", "sellers", SELLER_ZIP, seller_source,
             ("seller_id",), "first", single=True, comment="Seller dimension"),
    GoldSpec("dim_products", "products", CATEGORY, product_source,
             ("product_id",), "history", comment="Product dimension"),
    GoldSpec("dim_date", "orders", {}, date_source,
             ("date_key",), "first", stamped=True, comment="Date dimension"),
    GoldSpec("dim_orders", "orders", {}, orders_source,
             ("order_id",), "history", single=True, comment="Order dimension"),
    GoldSpec("dim_payments", "payments", {}, payments_source,
             ("order_id",), "history", single=True, comment="Payment dimension"),
    GoldSpec("dim_review", "order_reviews", {}, review_source,
             ("review_id",), "history", single=True, comment="Review dimension"),
    GoldSpec("fact_sales", "order_items", LINE_LOOKUPS, fact_sales_source,
             ("order_id", "order_item_id"), "latest", sequence="fact_ingest_at",
             stamped=True, single=True, comment="Sales fact"),
)}

# Variants of the same tables with other merge choices.
GOLD_VARIANTS: dict[str, GoldSpec] = {
    "dim_customer_tracked": GoldSpec(
        "dim_customer_tracked", "customers", CUSTOMER_ZIP, customer_source,
        ("customer_id",), "history", single=True, comment="Customer dimension with every version"),
    "dim_seller_tracked": GoldSpec(
        "dim_seller_tracked", "sellers", SELLER_ZIP, seller_source,
        ("seller_id",), "history", single=True, comment="Seller dimension with every version"),
    "fact_sales_literal_key": GoldSpec(
        "fact_sales_literal_key", "order_items", LINE_LOOKUPS,
        fact_sales_source, ("order_item_id",), "latest", sequence="fact_ingest_at",
        stamped=True, comment="Sales fact keyed by line number alone"),
}


def spec(name: str) -> GoldSpec:
    return GOLD[name] if name in GOLD else GOLD_VARIANTS[name]


def merge(rows: DataFrame, g: GoldSpec) -> DataFrame:
    """Apply the table's merge to its source rows (all versions known so far)."""
    if g.merge == "history":
        return history(rows, g.keys, g.sequence)
    if g.merge == "first":
        return first_seen_history(rows, g.keys, g.sequence)
    if g.merge == "latest":
        return latest_per_key(rows, g.keys, g.sequence)
    raise ValueError(f"unknown merge {g.merge!r}")


def build(name: str, driver_versions: DataFrame, lookups: Lookups,
          clock: Column | None = None) -> DataFrame:
    """Gold table ``name`` from its driving silver versions and current lookups."""
    g = spec(name)
    return merge(g.source(driver_versions, lookups, clock), g)
