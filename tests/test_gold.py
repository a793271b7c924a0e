"""The star schema's tables against expected rows written out by hand."""

from __future__ import annotations

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from starflow.plans import gold
from starflow.plans.gold import GOLD
from starflow.plans.silver import SILVER
from starflow.plans.warehouse import BatchWarehouse
from starflow.session import require_checkpoint_dir
from starflow.sources.landing import ENTITIES
from starflow.streaming.refresh import Lake, Refresh, landing_glob
from tests.compare import diff_rows, spark_rows

OLD, NEW, NOW = dt(2024, 1, 1), dt(2024, 1, 5), dt(2024, 2, 1)


def _silver(spark, entity, *rows):
    """Silver rows from dictionaries; columns left out are NULL."""
    schema = SILVER[entity].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _rows(name, versions, **lookups):
    built = gold.build(name, versions, lookups, F.lit(NOW))
    return sorted((r.asDict() for r in built.collect()), key=lambda r: [str(x) for x in r.values()])


@pytest.fixture(scope="module")
def places(spark):
    return _silver(
        spark, "geolocation",
        {"geolocation_zip_code_prefix": 10, "geolocation_city": "recife", "geolocation_state": "PE", "ingest_at": OLD},
        {"geolocation_zip_code_prefix": 20, "geolocation_city": "natal", "geolocation_state": "RN", "ingest_at": OLD})


def _customers(spark):
    base = {"customer_id": "c1", "customer_unique_id": "p1", "customer_state": "PE"}
    return _silver(
        spark, "customers",
        base | {"customer_city": "olinda", "customer_zip_code_prefix": 10, "ingest_at": OLD},
        base | {"customer_city": "natal", "customer_zip_code_prefix": 20, "ingest_at": NEW},
        {"customer_id": "c2", "customer_unique_id": "p2", "customer_city": "x", "customer_zip_code_prefix": 99, "ingest_at": NEW})


C1_OLD = {"customer_id": "c1", "customer_unique_id": "p1", "customer_city": "OLINDA", "customer_state": "PE",
          "geo_city": "RECIFE", "geo_state": "PE", "ingest_at": OLD, "valid_from": OLD, "valid_to": None, "is_current": True}
C2 = {"customer_id": "c2", "customer_unique_id": "p2", "customer_city": "X", "customer_state": None, "geo_city": None,
      "geo_state": None, "ingest_at": NEW, "valid_from": NEW, "valid_to": None, "is_current": True}


def test_customers_keep_what_was_first_seen(spark, places):
    assert _rows("dim_customer", _customers(spark), geolocation=places) == [C1_OLD, C2]


def test_tracked_customers_keep_every_version(spark, places):
    moved = C1_OLD | {"customer_city": "NATAL", "geo_city": "NATAL", "geo_state": "RN", "ingest_at": NEW, "valid_from": NEW}
    assert _rows("dim_customer_tracked", _customers(spark), geolocation=places) == [
        moved, C1_OLD | {"valid_to": NEW, "is_current": False}, C2]


def test_sellers_need_a_zip_and_keep_what_was_first_seen(spark, places):
    sellers = _silver(
        spark, "sellers",
        {"seller_id": "s1", "seller_zip_code_prefix": 10, "seller_city": "olinda", "seller_state": "PE", "ingest_at": OLD},
        {"seller_id": "s1", "seller_zip_code_prefix": 20, "seller_city": "natal", "seller_state": "RN", "ingest_at": NEW},
        {"seller_id": "s2", "seller_city": "natal", "seller_state": "RN", "ingest_at": NEW})
    assert _rows("dim_seller", sellers, geolocation=places) == [{
        "seller_id": "s1", "seller_zip_code_prefix": 10, "seller_city": "olinda", "seller_state": "PE",
        "geolocation_city": "RECIFE", "geolocation_state": "PE", "ingest_at": OLD,
        "valid_from": OLD, "valid_to": None, "is_current": True}]


def test_products_take_the_english_name_of_their_category(spark):
    products = _silver(
        spark, "products", {"product_id": "a", "product_category_name": "livros", "ingest_at": OLD},
        {"product_id": "a", "product_category_name": "jogos", "ingest_at": NEW})
    names = _silver(spark, "product_category", {
        "product_category_name": "livros", "product_category_name_english": "books", "ingest_at": OLD})
    assert _rows("dim_products", products, product_category=names) == [
        {"product_id": "a", "product_name": "jogos", "product_name_english": None, "ingest_at": NEW,
         "valid_from": NEW, "valid_to": None, "is_current": True},
        {"product_id": "a", "product_name": "livros", "product_name_english": "books", "ingest_at": OLD,
         "valid_from": OLD, "valid_to": NEW, "is_current": False}]


def test_dates_have_one_row_a_day_with_iso_weeks(spark):
    orders = _silver(spark, "orders", *[
        {"order_id": str(i), "order_purchase_timestamp": t, "ingest_at": OLD}
        for i, t in enumerate([dt(2023, 1, 1, 9), dt(2023, 1, 1, 7), dt(2024, 12, 30), None])])
    rows = _rows("dim_date", orders)
    assert [tuple(r[c] for c in ("full_date", "date_key", "year", "month", "day", "quarter", "week_of_year", "day_of_week"))
            for r in rows] == [(dt(2023, 1, 1, 7), 20230101, 2023, 1, 1, 1, 52, "Sun"),
                               (dt(2024, 12, 30), 20241230, 2024, 12, 30, 4, 1, "Mon")]


@pytest.mark.parametrize("name, entity, key, value", [
    ("dim_orders", "orders", "order_id", "order_status"),
    ("dim_payments", "payments", "order_id", "payment_type"),
    ("dim_review", "order_reviews", "review_id", "review_comment_message")])
def test_histories_close_a_version_when_the_next_begins(spark, name, entity, key, value):
    versions = _silver(spark, entity, {key: "k", value: "late", "ingest_at": NEW}, {key: "k", value: "early", "ingest_at": OLD})
    assert [(r[key], r[value], r["valid_from"], r["valid_to"], r["is_current"]) for r in _rows(name, versions)] == [
        ("k", "early", OLD, NEW, False), ("k", "late", NEW, None, True)]


def test_sales_lines_carry_customer_payment_and_product(spark):
    items = _silver(
        spark, "order_items",
        {"order_id": "o", "order_item_id": 1, "product_id": "a", "seller_id": "s", "price": 10.0, "freight_value": 2.5, "ingest_at": OLD},
        {"order_id": "gone", "order_item_id": 1, "product_id": "?", "seller_id": "s", "price": 1.0, "freight_value": 0.0, "ingest_at": OLD})
    lookups = {
        "orders": _silver(spark, "orders", {"order_id": "o", "customer_id": "c", "ingest_at": OLD}),
        "payments": _silver(spark, "payments", {"order_id": "o", "payment_sequential": 1, "payment_value": 12.5, "ingest_at": OLD}),
        "products": _silver(spark, "products", {"product_id": "a", "product_weight_g": 500, "ingest_at": OLD})}
    lost, sold = _rows("fact_sales", items, **lookups)
    assert (sold["customer_id"], sold["total_price"], sold["payment_sequential"], sold["payment_value"],
            sold["product_weight_g"], sold["fact_ingest_at"]) == ("c", 12.5, 1, 12.5, 500, NOW)
    assert (lost["order_id"], lost["total_price"], lost["customer_id"], lost["payment_value"], lost["product_weight_g"]) == (
        "gone", 1.0, None, None, None)


def test_refreshed_tables_hold_the_batch_values(spark, sf0001):
    """All columns but those that carry processing times."""
    times = {"ingest_at", "fact_ingest_at", "valid_from", "valid_to"}
    refresh = Refresh(spark, {e: landing_glob(sf0001, e) for e in ENTITIES},
                      Lake(f"{require_checkpoint_dir(spark)}/tests/values"), buckets=4, quality=False)
    refresh.run()
    batch = BatchWarehouse(spark, sf0001)
    pairs = [(refresh.silver_table(e), batch.silver(e)) for e in ENTITIES]
    pairs += [(refresh.gold_table(g), batch.gold(g)) for g in GOLD]
    for table, want in pairs:
        columns = [c for c in want.columns if c not in times]
        assert diff_rows(spark_rows(table.read().select(columns)), spark_rows(want.select(columns))) == [], table.path
