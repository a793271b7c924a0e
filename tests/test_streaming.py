"""Incremental tables: replays, out-of-order deliveries, refreshes and live totals."""

from __future__ import annotations

import os
import random
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starflow.operators.keyed import first_per_key, fold_repeated, history, latest_per_key, repeated_keys
from starflow.plans.bronze import TABLE_NAMES
from starflow.plans.rules import BRONZE_RULES
from starflow.plans.gold import GOLD, GOLD_VARIANTS
from starflow.plans.silver import SILVER
from starflow.plans.warehouse import BatchWarehouse
from starflow.session import require_checkpoint_dir
from starflow.sources.landing import ENTITIES, read_landing
from starflow.streaming.live import RetractingTotals
from starflow.streaming.refresh import Lake, Refresh, full_refresh, landing_glob
from starflow.streaming.tables import KeyedTable
from tests.compare import diff_rows, spark_rows


def _scratch(spark, name):
    return f"{require_checkpoint_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _events(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 50), rng.choice("abcdefg"), rng.choice(["x", "y", None]))
            for i in range(n)]
    return spark.createDataFrame(rows, "event_id long, ts long, user string, v string")


def _apply_in_parts(table, df, parts, order, replay):
    for batch_id, part in enumerate(order):
        table.apply(df.where(F.col("event_id") % parts == part), batch_id)
        if batch_id == replay:
            table.apply(df.where(F.col("event_id") % parts == part), batch_id)


def test_keyed_table_latest_is_independent_of_split_order_and_replay(spark):
    df = _events(spark)
    table = KeyedTable(spark, _scratch(spark, "latest"), ["user"], "ts", "latest", buckets=4)
    _apply_in_parts(table, df, 3, [2, 0, 1], replay=1)
    expected = latest_per_key(df, ["user"], "ts")
    assert diff_rows(spark_rows(table.read().select(*expected.columns)), spark_rows(expected)) == []


def test_keyed_table_history_recomputes_timelines(spark):
    df = _events(spark)
    table = KeyedTable(spark, _scratch(spark, "history"), ["user"], "ts", "history", buckets=4)
    _apply_in_parts(table, df, 4, [3, 1, 0, 2], replay=2)
    expected = history(df, ["user"], "ts")
    got = table.read().select(*expected.columns)
    assert diff_rows(spark_rows(got), spark_rows(expected)) == []
    assert got.where("is_current").count() == df.select("user").distinct().count()


def test_keyed_table_first_seen_keeps_earliest_delivery(spark):
    df = _events(spark)
    table = KeyedTable(spark, _scratch(spark, "first"), ["user"], "ts", "first_plain", buckets=4)
    first_part = df.where(F.col("event_id") % 2 == 1)
    table.apply(first_part, 0)
    table.apply(df.where(F.col("event_id") % 2 == 0), 1)
    expected = first_per_key(first_part, ["user"], "ts")
    assert diff_rows(spark_rows(table.read().select(*expected.columns)), spark_rows(expected)) == []


def test_a_large_bucket_is_written_by_several_tasks(spark):
    df = spark.range(400_000, numPartitions=8).select(
        "id", F.lit(1).alias("ts"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    for kind in ("latest", "history"):
        table = KeyedTable(spark, _scratch(spark, "large"), ["id"], "ts", kind, buckets=1)
        before = spark.conf.get(size)
        spark.conf.set(size, "2m")
        try:
            table.apply(df, 0)
        finally:
            spark.conf.set(size, before)
        for path in (table.log_path, table.data_path):
            assert len(spark.read.parquet(path).inputFiles()) > 2
        assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (400_000, 400_000)


def test_a_first_delivery_is_not_folded_again(spark, monkeypatch):
    """The log has one row per key by then, so the table is written from it without a shuffle."""
    monkeypatch.setattr(KeyedTable, "_store", lambda self, log: pytest.fail("folded the log"))
    df = _events(spark)
    once = df.dropDuplicates(["user"]).persist()
    for kind, rows, single, expected in (
            ("latest", df, False, latest_per_key(df, ["user"], "ts")),
            ("first_plain", df, False, first_per_key(df, ["user"], "ts")),
            ("history", once, True, history(once, ["user"], "ts"))):
        table = KeyedTable(spark, _scratch(spark, "once"), ["user"], "ts", kind, buckets=4)
        table.apply(rows, 0, single)
        assert diff_rows(spark_rows(table.read().select(*expected.columns)), spark_rows(expected)) == []


def test_only_rows_of_repeated_keys_are_folded(spark):
    """All others are stored as they are, without a shuffle."""
    def rows(*parts):
        return spark.createDataFrame([(i, ts, f"{i}-{ts}") for ids, ts in parts for i in ids], "id long, ts long, v string")

    deliveries, folded = [rows((range(100), 1), ([0], 2)), rows((range(100, 200), 3), ([1], 4))], []

    def counted(fold):
        return lambda df, keys, sequence: (folded.append(df.count()), fold(df, keys, sequence))[1]

    table = KeyedTable(spark, _scratch(spark, "apart"), ["id"], "ts", "history", buckets=4, on_demand=True, apart=True)
    table.kind = replace(table.kind, reduce_batch=counted(table.kind.reduce_batch), fold_log=counted(table.kind.fold_log))
    for i, delivery in enumerate(deliveries):
        table.apply(delivery, i)
    table.publish()
    assert folded == [2, 4]
    expected = history(deliveries[0].unionByName(deliveries[1]), ["id"], "ts")
    assert diff_rows(spark_rows(table.read().select(*expected.columns)), spark_rows(expected)) == []
    with repeated_keys(deliveries[0], ["id"], most=0) as too_many:
        assert too_many is None
        assert fold_repeated(deliveries[0], ["id"], too_many, pytest.fail, lambda df: df).count() == 101


def test_deliveries_write_only_their_own_rows_until_the_table_is_published(spark):
    df = _events(spark)
    parts = [df.where(F.col("event_id") % 3 == p).withColumn("ts", F.col("ts") + 100 * p) for p in range(3)]
    for kind, fold in (("latest", latest_per_key), ("history", history)):
        table = KeyedTable(spark, _scratch(spark, "demand"), ["user"], "ts", kind, buckets=4, on_demand=True)

        def check(*deliveries):
            rows = spark.createDataFrame([r for d in deliveries for r in parts[d].collect()], df.schema)
            expected = fold(rows, ["user"], "ts")
            assert diff_rows(spark_rows(table.read().select(*expected.columns)), spark_rows(expected)) == []

        assert not table.exists()
        table.apply(parts[0], 0)
        table.apply(parts[1], 1)
        assert table.exists() and not os.path.exists(table.data_path.replace("file:", ""))
        check(0, 1)
        table.withdraw(0)
        check(1)
        table.publish()
        check(1)
        table.apply(parts[2], 2)
        check(1, 2)
        assert spark.read.parquet(table.data_path).count() == table.read().count()
    alone = KeyedTable(spark, _scratch(spark, "alone"), ["user"], "ts", "latest", buckets=4, on_demand=True)
    alone.apply(parts[0], 0)
    alone.withdraw(0)
    assert alone.read().count() == 0


def test_gold_tables_said_to_have_no_key_twice_share_their_drivers_key():
    for g in (*GOLD.values(), *GOLD_VARIANTS.values()):
        assert not g.single or g.keys == SILVER[g.driver].keys
        assert not g.single or "product_category" not in g.lookups


def test_retracting_totals_follow_changes(spark):
    totals = RetractingTotals(spark, _scratch(spark, "board"), ["order_id"], "seq", ["status"],
                              {"orders": F.lit(1).cast("bigint")}, buckets=2)
    b0 = spark.createDataFrame([("o1", 1, "A"), ("o2", 1, "A"), ("o3", 1, "B")],
                               "order_id string, seq int, status string")
    b1 = spark.createDataFrame([("o1", 2, "B"), ("o3", 2, "C")], "order_id string, seq int, status string")
    totals.apply(b0, 0)
    totals.apply(b1, 1)
    totals.apply(b1, 1)
    got = {r.status: r.orders for r in totals.read().collect()}
    assert got == {"A": 1, "B": 1, "C": 1}


def _split(df, first: bool):
    key = F.col(df.columns[0]).cast("string")
    low = key.isNull() | (F.substring(key, 1, 1) < "8")
    return df.where(low if first else ~low)


def test_incremental_refresh_equals_full_refresh(spark, sf0001):
    lake = Lake(_scratch(spark, "lake"))
    landing = f"{lake.root}/landing"
    for first in (True, False):
        for e in ENTITIES:
            (_split(read_landing(spark, sf0001, e), first).coalesce(1).write.mode("append")
             .parquet(f"{landing}/landing_{e}.parquet"))
        Refresh(spark, {e: landing_glob(landing, e) for e in ENTITIES}, lake, buckets=4).run()
    refresh = Refresh(spark, {e: landing_glob(landing, e) for e in ENTITIES}, lake, buckets=4)
    incremental = {r.table_name: r.row_count for r in refresh.row_counts().collect()}
    full = {r.table_name: r.row_count for r in full_refresh(spark, sf0001, buckets=4).collect()}
    assert incremental == full
    # The streaming tables hold what the batch jobs compute over one delivery.
    w = BatchWarehouse(spark, sf0001)
    batch = {f"bronze.{TABLE_NAMES[e]}": w.bronze(e).count() for e in ENTITIES}
    batch.update({f"silver.{TABLE_NAMES[e]}": w.silver(e).count() for e in ENTITIES})
    batch.update({f"gold.{g}": w.gold(g).count() for g in GOLD})
    assert full == batch
    # Per-rule counts and the quarantine, kept per micro-batch, cover each landing row once.
    from starflow import jobs
    assert diff_rows(spark_rows(refresh.quality_metrics()),
                     spark_rows(jobs.quality_metrics(spark, sf0001))) == []
    assert refresh.rejected_rows().count() == jobs.rejected_rows(spark, sf0001).count()
    refresh.register()
    assert spark.table("quality.metrics_orders").count() == 2 * len(BRONZE_RULES["orders"])
    # Nothing new: another run starts no batch and leaves every count unchanged.
    before = os.listdir(lake.root.replace("file:", "") + "/silver/orders/log")
    refresh.run()
    assert {r.table_name: r.row_count for r in refresh.row_counts().collect()} == incremental
    assert os.listdir(lake.root.replace("file:", "") + "/silver/orders/log") == before


def test_keyed_table_recovers_from_a_failure_between_its_two_writes(spark, monkeypatch):
    df = _events(spark)
    parts = [df.where(F.col("event_id") % 3 == p) for p in range(3)]
    clean = KeyedTable(spark, _scratch(spark, "clean"), ["user"], "ts", "history", buckets=4)
    for i, part in enumerate(parts):
        clean.apply(part, i)

    crashed = KeyedTable(spark, _scratch(spark, "crashed"), ["user"], "ts", "history", buckets=4)
    crashed.apply(parts[0], 0)
    real_rebuild = KeyedTable._rebuild

    def fail(self, *args):
        raise RuntimeError("stopped between the log write and the table write")

    monkeypatch.setattr(KeyedTable, "_rebuild", fail)
    try:
        crashed.apply(parts[1], 1)
    except RuntimeError:
        pass
    monkeypatch.setattr(KeyedTable, "_rebuild", real_rebuild)
    crashed.apply(parts[1], 1)          # the retried batch
    crashed.apply(parts[2], 2)
    cols = clean.read().columns
    assert diff_rows(spark_rows(crashed.read().select(*cols)), spark_rows(clean.read())) == []


def test_event_operators_over_out_of_order_deliveries(spark, sf001):
    """The events table delivered in two interleaved parts, the later part first."""
    from starflow import jobs
    events = spark.read.parquet(f"{sf001}/events.parquet")
    later, earlier = (events.where(F.col("event_id") % 2 == p) for p in (1, 0))
    for kind, job in (("latest", jobs.events_latest_per_user),
                      ("history", jobs.events_history_per_user)):
        table = KeyedTable(spark, _scratch(spark, f"events-{kind}"), ["user_id"], "ts", kind, 8)
        table.apply(later, 0)
        table.apply(earlier, 1)
        table.apply(earlier, 1)
        expected = job(spark, sf001)
        got = table.read().select(*expected.columns)
        assert diff_rows(spark_rows(got), spark_rows(expected)) == []


def test_first_seen_events_keep_the_earliest_delivery(spark, sf001):
    events = spark.read.parquet(f"{sf001}/events.parquet")
    part0 = events.where(F.col("event_id") % 2 == 1)
    part1 = events.where(F.col("event_id") % 2 == 0)
    table = KeyedTable(spark, _scratch(spark, "events-first"), ["user_id"], "ts", "first_plain", 8)
    table.apply(part0, 0)
    table.apply(part1, 1)
    table.apply(part0, 0)
    seen = first_per_key(part0, ["user_id"], "ts")
    rest = first_per_key(part1.join(seen.select("user_id"), "user_id", "left_anti"), ["user_id"], "ts")
    expected = seen.unionByName(rest)
    got = table.read().select(*expected.columns)
    assert diff_rows(spark_rows(got), spark_rows(expected)) == []


def test_hourly_orders_resume_from_state_after_a_restart(spark, sf0001):
    from starflow import jobs
    from starflow.streaming.live import hourly_orders, hourly_orders_result
    from starflow.sources.landing import landing_schema
    from pyspark.sql.types import StructType

    bronze = jobs.bronze_orders(spark, sf0001)
    root = _scratch(spark, "hourly")
    schema = StructType(landing_schema("orders").fields).add("ingest_at", "timestamp")
    for part in (0, 1):
        # Each run is a new query on the same checkpoint, as after a restart.
        bronze.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == part).write.mode("append") \
            .parquet(f"{root}/bronze")
        src = spark.readStream.schema(schema).parquet(f"{root}/bronze")
        hourly_orders(spark, src, f"{root}/table", f"{root}/checkpoint", buckets=4).awaitTermination()
    got = hourly_orders_result(spark, f"{root}/table")
    ts = F.col("order_purchase_timestamp")
    expected = (bronze.where(ts.isNotNull())
                .groupBy(F.date_trunc("hour", ts).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")))
    assert diff_rows(spark_rows(got.select("window_start", "rows", "orders")),
                     spark_rows(expected)) == []


def test_daily_revenue_retracts_corrected_lines(spark):
    import datetime as dt

    from starflow.streaming.live import daily_revenue_totals
    totals = daily_revenue_totals(spark, _scratch(spark, "daily"), buckets=2)
    schema = "order_id string, order_item_id long, ingest_at timestamp, day date, total_price double"
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    totals.apply(spark.createDataFrame([("o1", 1, t0, d1, 10.0), ("o1", 2, t0, d1, 5.0)], schema), 0)
    totals.apply(spark.createDataFrame([("o1", 1, t1, d2, 20.0)], schema), 1)
    totals.apply(spark.createDataFrame([("o1", 1, t1, d2, 20.0)], schema), 1)
    got = {r.day: (r.item_count, r.revenue) for r in totals.read().collect()}
    assert got == {d1: (1, 5.0), d2: (1, 20.0)}


@pytest.mark.parametrize("max_files", [None, 1])
def test_corrections_that_arrive_before_the_next_layer_runs_win(spark, sf0001, max_files):
    """A corrected price and zip point with smaller values, delivered before silver or gold ran."""
    lake = Lake(_scratch(spark, "lake"))
    landing = f"{lake.root}/landing"
    entities = ("order_items", "orders", "payments", "products", "geolocation")
    items = read_landing(spark, sf0001, "order_items").where("price > 20 and order_id is not null").limit(1)
    point = read_landing(spark, sf0001, "geolocation").where(
        "geolocation_zip_code_prefix is not null and geolocation_lat < 0").limit(1)
    line, place = items.first(), point.first()

    def deliver(price, lat):
        for e in entities:
            rows = {"order_items": lambda: spark.createDataFrame([{**line.asDict(), "price": price}], items.schema),
                    "geolocation": lambda: spark.createDataFrame([{**place.asDict(), "geolocation_lat": lat}], point.schema),
                    }.get(e, lambda e=e: read_landing(spark, sf0001, e).limit(0))()
            rows.coalesce(1).write.mode("append").parquet(f"{landing}/landing_{e}.parquet")

    refresh = Refresh(spark, {e: landing_glob(landing, e) for e in entities}, lake, buckets=2, quality=False,
                      gold_tables=("fact_sales",), entities=entities, max_files_per_trigger=max_files)
    deliver(90.0, -1.0)
    refresh.run(("bronze", "silver"))
    deliver(10.0, -2.0)
    refresh.run(("bronze",))
    deliver(5.0, -3.0)
    refresh.run()
    assert [r.price for r in refresh.gold_table("fact_sales").read().collect()] == [5.0]
    assert [r.geolocation_lat for r in refresh.silver_table("geolocation").read().collect()] == [-3.0]


def test_payment_feed_is_appended_once_across_a_restart(spark, sf0001):
    from starflow import jobs
    from starflow.streaming.feed import append_payments

    root, feed = _scratch(spark, "feed"), read_landing(spark, sf0001, "payment_feed")
    for first in (True, False):
        _split(feed, first).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        for _ in range(2):
            table = append_payments(spark, f"{root}/feed", f"{root}/payments", f"{root}/checkpoint")
    expected = jobs.payments_contract(spark, sf0001).drop("ingest_at")
    assert table.select(F.count_distinct("ingest_at")).first()[0] == 2
    assert diff_rows(spark_rows(table.drop("ingest_at")), spark_rows(expected)) == []


def test_gold_variants_stream_and_carry_their_tags(spark, sf0001):
    entities, names = ("customers", "sellers", "geolocation"), ("dim_customer_tracked", "dim_seller_tracked")
    lake = Lake(_scratch(spark, "variants"))
    refresh = Refresh(spark, {e: landing_glob(sf0001, e) for e in entities}, lake, buckets=2, entities=entities, gold_tables=names)
    refresh.run()
    batch = BatchWarehouse(spark, sf0001)
    times = ("ingest_at", "valid_from", "valid_to")
    for name in names:
        expected = batch.gold(name).drop(*times)
        assert diff_rows(spark_rows(refresh.gold_table(name).read().select(expected.columns)), spark_rows(expected)) == []
    refresh.register()
    for table, layer in (("bronze.sellers", "bronze"), ("silver.sellers", "silver"), ("gold.dim_seller_tracked", "gold")):
        tags = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        assert tags["quality"] == layer
    assert spark.catalog.getTable("gold.dim_seller_tracked").description == "Seller dimension with every version"
