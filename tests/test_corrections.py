"""Withdrawn deliveries, repaired lookups and erased buyers, on small lakes of made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starflow.plans.privacy import inactive_customers
from starflow.plans.rules import BRONZE_RULES
from starflow.session import require_checkpoint_dir
from starflow.sources.landing import landing_schema
from starflow.streaming.audit import delivery_changes, load_audit
from starflow.streaming.corrections import erase_buyers, readmit, repair_lookups, withdraw
from starflow.streaming.refresh import Lake, Refresh, landing_glob
from starflow.streaming.tables import BATCH, BUCKET, KeyedTable

DAY = dt.datetime(2023, 5, 1)


def order(order_id, customer="c1", day=DAY, approved=DAY):
    return (order_id, customer, "delivered", day, approved, day, day, day)


def line(order_id, price, product="p1", freight=1.0):
    return (order_id, 1, product, "s1", DAY, price, freight)


def product(product_id, grams, category="toys"):
    return (product_id, category, 1, 1, 1, grams, 1, 1, 1)


class SmallLake(Refresh):
    def deliver(self, **tables):
        for e in self.entities:
            rows = self.spark.createDataFrame(tables.get(e, []), landing_schema(e)).coalesce(1)
            rows.write.mode("append").parquet(f"{self.lake.root}/landing/landing_{e}.parquet")
        self.run()
        return self

    def gold(self, name, *columns):
        return sorted(self.gold_table(name).read().select(*columns).collect(), key=str)


@pytest.fixture
def small_lake(spark):
    def make(entities, gold_tables):
        lake = Lake(f"{require_checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
        return SmallLake(spark, {e: landing_glob(f"{lake.root}/landing", e) for e in entities}, lake,
                         buckets=2, entities=entities, gold_tables=gold_tables)
    return make


def contents(lake):
    """Every stored row of every layer, without processing times."""
    out = {}
    for _, name, path in lake.table_paths():
        rows = lake._read(path)
        out[name] = sorted(map(str, rows.drop("ingest_at", "fact_ingest_at", "valid_from", "valid_to", BATCH, BUCKET).collect()))
    return out


def test_a_withdrawn_delivery_leaves_no_trace(small_lake, monkeypatch):
    tables = (("order_items", "orders", "payments", "products"), ("fact_sales", "dim_orders"))
    first = dict(order_items=[line("a", 10.0), line("b", 20.0)], orders=[order("a"), order("b")], products=[product("p1", 500)])
    faulty = dict(order_items=[line("a", 999.0), line("x", 5.0), line(None, 1.0)], orders=[order("a", "wrong"), order("b", "wrong")])
    later = dict(order_items=[line("b", 21.0)], orders=[order("c", "c3")])
    lake = small_lake(*tables).deliver(**first).deliver(**faulty).deliver(**later)
    assert lake.gold("fact_sales", "order_id", "customer_id", "price") == [("a", "wrong", 999.0), ("b", "wrong", 21.0), ("x", None, 5.0)]

    # The withdrawal stops after bronze; a refresh runs in between, then it is repeated.
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "withdraw", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw(lake, "order_items", 1)
    lake.run()
    withdraw(lake, "order_items", 1)
    withdraw(lake, "orders", 1)
    assert lake.gold("fact_sales", "order_id", "customer_id", "price") == [("a", "c1", 10.0), ("b", "c1", 21.0)]
    versions = lake.gold("dim_orders", "order_id", "is_current", F.col("valid_to").isNull().alias("open"))
    assert versions == [("a", True, True), ("b", True, True), ("c", True, True)]
    expected = small_lake(*tables).deliver(**first).deliver(**later)
    assert contents(lake) == contents(expected)
    assert lake.rejected_rows().count() == 0

    before = contents(lake)
    withdraw(lake, "order_items", 1)
    lake.run()
    assert contents(lake) == before


def test_late_lookups_are_repaired_without_new_versions(small_lake):
    entities = ("order_items", "orders", "payments", "products", "customers", "geolocation", "product_category")
    gold = ("fact_sales", "dim_customer", "dim_customer_tracked", "dim_products")
    lake = small_lake(entities, gold)
    lake.deliver(order_items=[line("a", 10.0), line("b", 20.0, "p2")], products=[product("p2", 700)],
                 customers=[("c1", "u1", 10, "Rio", "RJ", None), ("c2", "u2", 20, "Ita", "SP", None)],
                 geolocation=[(20, 1.0, 2.0, "ita", "SP")])
    lake.deliver(orders=[order("a")], payments=[("a", 1, "voucher", 1, 11.0)], products=[product("p1", 500)],
                 geolocation=[(10, 1.0, 2.0, "rio", "RJ")], product_category=[("toys", "toys_en")])
    assert {r.customer_id for r in lake.gold("fact_sales", "customer_id")} == {None}
    stamps = lake.gold("fact_sales", "order_id", "fact_ingest_at")
    repair_lookups(lake)
    assert lake.gold("fact_sales", "order_id", "customer_id", "payment_value", "product_weight_g") == [
        ("a", "c1", 11.0, 500), ("b", None, None, 700)]
    assert lake.gold("fact_sales", "order_id", "fact_ingest_at") == stamps
    for name in gold[1:3]:
        assert lake.gold(name, "customer_id", "geo_city", "is_current") == [("c1", "RIO", True), ("c2", "ITA", True)]
    assert lake.gold("dim_products", "product_id", "product_name_english") == [("p1", "TOYS_EN"), ("p2", "TOYS_EN")]

    files = sorted(glob.glob(f"{lake.lake.root.replace('file:', '')}/gold/**/*.parquet", recursive=True))
    repair_lookups(lake)
    assert sorted(glob.glob(f"{lake.lake.root.replace('file:', '')}/gold/**/*.parquet", recursive=True)) == files


def test_an_interrupted_amendment_is_finished_by_the_next_refresh(small_lake, monkeypatch):
    lake = small_lake(("order_items", "orders", "payments", "products"), ("fact_sales",))
    lake.deliver(order_items=[line("a", 10.0)])
    lake.deliver(orders=[order("a")])
    with monkeypatch.context() as stopped:
        # The rows are stored beside the log, but don't reach it.
        stopped.setattr("starflow.sources.tables.finish_replacement", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair_lookups(lake)
    assert lake.gold("fact_sales", "customer_id") == [(None,)]
    lake.run()
    assert lake.gold("fact_sales", "customer_id") == [("c1",)]


def test_erased_buyers_stay_erased(small_lake):
    old, recent = dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 1)
    lake = small_lake(("customers", "orders", "geolocation"), ("dim_customer", "dim_customer_tracked"))
    gone, kept = ("c1", "olduser", 10, "Oldtown", "RJ", "old@example.com"), ("c2", "newuser", 10, "Newtown", "SP", "new@example.com")
    # The old buyer's order was never approved, so it is in quarantine, as is a row without customer_id.
    lake.deliver(customers=[gone, kept, gone, (None, *gone[1:])], orders=[order("a", "c1", old, None), order("b", "c2", recent)],
                 geolocation=[(10, 1.0, 2.0, "oldplace", "RJ")])
    lake.deliver(customers=[("c1", "olduser", 11, "Oldertown", "RJ", None)])
    erase_buyers(lake)
    rows = lake.bronze_rows("customers").select(*landing_schema("customers").names, "_erased")
    assert sorted(map(tuple, rows.collect()), key=str) == [("c1", None, None, None, "RJ", None, True)] * 3 + [(*kept, False)]

    def stored_text():
        paths = [p for kind in ("bronze", "silver", "gold", "quality", "corrections")
                 for p in glob.glob(f"{lake.lake.root.replace('file:', '')}/{kind}/**/*.parquet", recursive=True)]
        return " ".join(str(pq.ParquetFile(p).read().to_pylist()) for p in paths)

    assert "Newtown" in stored_text()
    for value in ("olduser", "Oldtown", "OLDTOWN", "Oldertown", "old@example.com"):
        assert value not in stored_text(), value
    assert lake.gold("dim_customer", "customer_id", "customer_city", "geo_city") == [("c1", None, None), ("c2", "NEWTOWN", "OLDPLACE")]

    before = contents(lake)
    erase_buyers(lake)
    assert contents(lake) == before
    lake.deliver(customers=[gone, (None, *gone[1:])])
    assert "olduser" not in stored_text() and "Oldtown" not in stored_text()


def test_inactive_buyers_are_judged_by_all_their_orders(spark):
    def days(n):
        return dt.datetime(2023, 1, 1) - dt.timedelta(days=n)

    customers = spark.createDataFrame([("a", "u"), ("b", "u"), ("c", "v"), ("d", None), ("e", "w"), ("f", "x"), ("f", "x")],
                                      "customer_id string, customer_unique_id string")
    orders = spark.createDataFrame([("a", days(900)), ("b", days(10)), ("c", days(730)), ("d", days(731)), ("e", None),
                                    ("f", days(731)), ("zz", days(0)), (None, days(2000))],
                                   "customer_id string, order_purchase_timestamp timestamp")
    got = inactive_customers(customers, orders).collect()
    assert sorted(map(tuple, got)) == [("d", None), ("f", "x")]
    undated = orders.withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp"))
    assert inactive_customers(customers, undated).count() == 0


def test_merges_read_only_the_new_delivery_of_the_log(spark, monkeypatch):
    table = KeyedTable(spark, f"{require_checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}", ["k"], "ts", "history", buckets=1)
    read = []
    monkeypatch.setattr(KeyedTable, "_store", lambda self, log, store=KeyedTable._store: (
        read.append({r[0] for r in log.select(BATCH).distinct().collect()}), store(self, log)))
    for i in range(4):
        table.apply(spark.createDataFrame([(k, i, f"{k}{i}") for k in range(3)], "k int, ts int, v string"), i)
    table.apply(spark.createDataFrame([(k, 2, f"{k}-again") for k in range(3)], "k int, ts int, v string"), 2)
    assert read == [{0}, {-1, 1}, {-1, 2}, {-1, 3}, {0, 1, 2, 3}]
    rows = table.read().where("k = 1").orderBy("ts").select("v", "valid_to", "is_current").collect()
    assert rows == [("10", 1, False), ("11", 2, False), ("1-again", 3, False), ("13", None, True)]



def test_deliveries_are_accounted_for_and_their_changes_known(small_lake):
    lake = small_lake(("order_items", "orders", "payments", "products"), ("fact_sales",))
    lake.deliver(order_items=[line("a", 10.0), line("b", 20.0), line("b", 20.0), line("c", -1.0)], orders=[order("a")])
    lake.deliver(order_items=[line("a", 10.0), line("b", 25.0), line("d", 5.0)])
    lake.run()
    counts = {(r.table_name, r.delivery): tuple(r)[2:] for r in load_audit(lake).collect()}
    assert len(counts) == 8
    assert counts["landing_order_items", 1] == (4, 3, 1, 2, 0) and counts["landing_order_items", 2] == (3, 3, 0, 1, 2)
    assert counts["landing_orders", 1] == (1, 1, 0, 1, 0) and counts["landing_orders", 2] == (0, 0, 0, 0, 0)

    table = lake.gold_table("fact_sales")
    changes = {r.order_id: r for r in delivery_changes(table, 1).collect()}
    assert {k: (r.change, r.old and r.old.price, r.new.price) for k, r in changes.items()} == {
        "b": ("changed", 20.0, 25.0), "d": ("added", None, 5.0)}
    now = {r.order_id: r.asDict() for r in table.read().collect()}
    assert all(now[k] == r.new.asDict() for k, r in changes.items())
    assert delivery_changes(table, 2).count() == 0


def test_readmitted_rows_keep_their_place_in_time(small_lake, monkeypatch):
    tables = (("order_items", "orders", "payments", "products"), ("fact_sales", "dim_orders"))
    relaxed = {**BRONZE_RULES, "orders": {n: r for n, r in BRONZE_RULES["orders"].items() if n != "order_approved_at_not_null"}}
    first = dict(order_items=[line("a", 10.0), line("b", 20.0), line("d", 5.0)], orders=[
        order("a", "c1", approved=None), order("b", "old", approved=None), order("b", "old", approved=None), order("d"), order(None, approved=None)])
    later = dict(orders=[order("b", "new")])
    waiting = dict(orders=[order("e", approved=None)])  # a delivery without any valid row
    lake = small_lake(*tables).deliver(**first).deliver(**later).deliver(**waiting)
    assert lake.gold("fact_sales", "order_id", "customer_id") == [("a", None), ("b", None), ("d", "c1")]
    lake.rules = relaxed
    with monkeypatch.context() as stopped:
        # Bronze has the rows already, but they are still in quarantine.
        stopped.setattr("starflow.streaming.corrections.failed_rule_names", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            readmit(lake, "orders")
    readmit(lake, "orders")
    assert lake.gold("fact_sales", "order_id", "customer_id") == [("a", "c1"), ("b", "new"), ("d", "c1")]
    assert [(r.row_key, r.failed_rules) for r in lake.rejected_rows().collect()] == [(None, ["order_id_not_null"])]
    assert lake.bronze_rows("orders").groupBy(BATCH).agg(F.count_distinct("ingest_at"), F.count("*")).orderBy(BATCH).collect() == [
        (0, 1, 4), (1, 1, 1), (2, 1, 1)]
    expected = small_lake(*tables)
    expected.rules = relaxed
    expected.deliver(**first).deliver(**later).deliver(**waiting)
    repair_lookups(expected)
    assert contents(lake) == contents(expected)
    before = contents(lake)
    readmit(lake, "orders")
    assert contents(lake) == before


def test_changed_columns_are_matched_by_name_and_reported(spark, small_lake):
    lake = small_lake(("products",), ())
    lake.changing = ("products",)
    lake.deliver(products=[product("p1", 500)])
    folder = f"{lake.lake.root}/landing/landing_products.parquet"
    odd = spark.createDataFrame([("import", "700", 1.0, "toys", "p2"), ("import", "7 kg", 2.5, "toys", "p3"), ("import", None, None, None, "p4")],
                                "source string, product_weight_g string, product_width_cm double, product_category_name string, Product_ID string")
    odd.write.mode("append").parquet(folder)
    lake.run()
    odd.withColumn("product_id", F.concat("product_id", F.lit("x"))).write.mode("append").parquet(folder)
    lake.run()
    rows = lake.bronze_rows("products").select("product_id", "product_weight_g", "product_width_cm", "product_photos_qty", "source", "_unreadable")
    fresh = [(None, "import", None), (None, "import", {"product_weight_g": "7 kg", "product_width_cm": "2.5"})]
    assert sorted(map(tuple, rows.collect())) == [
        ("p1", 500, 1, 1, None, None), ("p2", 700, 1, *fresh[0]), ("p2x", 700, 1, *fresh[0]),
        ("p3", None, None, *fresh[1]), ("p3x", None, None, *fresh[1])]
    changes = {(r[BATCH], r.column_name, r.change, r.landed_type, r.known_type) for r in lake.column_changes("products").collect()}
    missing = {c for c in landing_schema("products").names if c not in {x.lower() for x in odd.columns}}
    retyped = {("product_weight_g", "retyped", "string", "bigint"), ("product_width_cm", "retyped", "double", "bigint")}
    assert changes == ({(1, "source", "new", "string", None)} | {(d, *x) for d in (1, 2) for x in retyped}
                       | {(d, c, "missing", None, "bigint") for d in (1, 2) for c in missing})
    silver = lake.silver_table("products").read()
    assert "source" not in silver.columns and silver.count() == 5
    assert [r.row_key for r in lake.rejected_rows().orderBy("row_key").collect()] == ["p4", "p4x"]
