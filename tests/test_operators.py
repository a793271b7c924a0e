"""Hand-written cases for rules, scalar functions, keyed merges and the feed parser."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starflow.functions.columns import date_key, email_valid, iso_week, score_band, weekday_name
from starflow.operators.keyed import first_per_key, history, latest_per_key
from starflow.operators.quality import expect_all_or_drop, rejected_rows, rule_metrics
from starflow.plans.bronze import bronze
from starflow.plans.rules import BRONZE_RULES
from starflow.plans.silver import clean, silver
from starflow.sources.landing import landing_schema


def _valid_row(entity):
    """A landing row of ``entity`` that passes every bronze rule."""
    values = []
    for field in landing_schema(entity).fields:
        t = field.dataType.typeName()
        values.append({"string": "x1", "long": 5, "double": 2.5,
                       "timestamp": dt.datetime(2022, 3, 4, 5, 6, 7)}[t])
    return tuple(values)


@pytest.mark.parametrize("entity", sorted(BRONZE_RULES))
def test_each_rule_drops_its_failing_row(spark, entity):
    schema = landing_schema(entity)
    names = schema.fieldNames()
    rows = [_valid_row(entity)]
    for rule_sql in BRONZE_RULES[entity].values():
        column = next(c for c in names if rule_sql.startswith(c + " "))
        broken = list(_valid_row(entity))
        broken[names.index(column)] = None
        rows.append(tuple(broken))
    df = spark.createDataFrame(rows, schema)
    kept = bronze(df, entity).collect()
    assert len(kept) == 1
    metrics = {r.rule_name: (r.passed_rows, r.failed_rows)
               for r in rule_metrics(df, BRONZE_RULES[entity], entity).collect()}
    assert metrics == {name: (len(rows) - 1, 1) for name in BRONZE_RULES[entity]}
    rejects = rejected_rows(df, BRONZE_RULES[entity], entity).collect()
    assert sorted(r.failed_rules[0] for r in rejects) == sorted(BRONZE_RULES[entity])
    assert len(kept) + len(rejects) == len(rows)


def test_item_price_and_freight_bounds(spark):
    base = _valid_row("order_items")
    names = landing_schema("order_items").fieldNames()
    rows = []
    for price, freight in [(0.0, 1.0), (1.0, -0.01), (0.01, 0.0)]:
        r = list(base)
        r[names.index("price")] = price
        r[names.index("freight_value")] = freight
        rows.append(tuple(r))
    df = spark.createDataFrame(rows, landing_schema("order_items"))
    kept = bronze(df, "order_items").select("price", "freight_value").collect()
    assert [(r.price, r.freight_value) for r in kept] == [(0.01, 0.0)]


def test_rejected_row_names_all_broken_rules_and_keeps_nulls_in_record(spark):
    rules = {"a_not_null": "a IS NOT NULL", "b_positive": "b > 0"}
    df = spark.createDataFrame([(None, -1), ("k", 1)], "a string, b int")
    out = rejected_rows(df, rules, "t").collect()
    assert len(out) == 1
    assert out[0].failed_rules == ["a_not_null", "b_positive"]
    assert out[0].row_key is None
    assert '"a":null' in out[0].record


def test_score_bands(spark):
    df = spark.createDataFrame([(s,) for s in [6, 5, 4, 3, 2, 1, None]], "s bigint")
    got = [r[0] for r in df.select(score_band("s")).collect()]
    assert got == ["Excellent", "Excellent", "Good", "Average", "Poor", "Very Poor", "Very Poor"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1, 8, 0),)], "ts timestamp")
    r = df.select(date_key("ts"), iso_week("ts"), weekday_name("ts")).first()
    assert tuple(r) == (20170101, 52, "Sun")


def test_email_forms(spark):
    # Addresses made up for the test.
    valid = ["a@b.co", "a..b@-.co", "a@b.co\n", "A.B+c@Host.ORG"]
    invalid = [None, "", "a@b.c", "é@b.co", "a@b.co\r", "a@@b.co", " a@b.co", "a@b.co "]
    df = spark.createDataFrame([(e,) for e in valid + invalid], "e string")
    got = [r[0] for r in df.select(email_valid("e")).collect()]
    assert got == [True] * len(valid) + [False] * len(invalid)


def test_latest_per_key_cases(spark):
    df = spark.createDataFrame([("k", "A", 1), ("k", "C", 3), ("k", "B", 2),
                                ("j", "A", 1), ("j", None, 2)], "key string, v string, seq int")
    got = {r.key: r.v for r in latest_per_key(df, ["key"], "seq").collect()}
    assert got == {"k": "C", "j": None}


def test_history_splits_intervals_and_ignores_replays(spark):
    rows = [("k", "A", 1), ("k", "A", 3), ("k", "B", 2), ("k", "B", 2)]
    df = spark.createDataFrame(rows, "key string, v string, seq int")
    got = sorted((r.v, r.valid_from, r.valid_to, r.is_current)
                 for r in history(df, ["key"], "seq", bucket_seconds=2).collect())
    assert got == [("A", 1, 2, False), ("A", 3, None, True), ("B", 2, 3, False)]


def _brute_history(rows):
    by_key = {}
    for k, v, s in rows:
        by_key.setdefault(k, {})
        cur = by_key[k].get(s)
        by_key[k][s] = v if cur is None or v > cur else cur
    out = []
    for k, versions in by_key.items():
        seqs = sorted(versions)
        for i, s in enumerate(seqs):
            nxt = seqs[i + 1] if i + 1 < len(seqs) else None
            out.append((k, versions[s], s, nxt, nxt is None))
    return sorted(out, key=repr)


def test_history_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.choice(["x", "y", "z"]), rng.randint(0, 40)) for _ in range(300)]
    df = spark.createDataFrame(rows, "key string, v string, seq int")
    got = sorted(((r.key, r.v, r.valid_from, r.valid_to, r.is_current)
                  for r in history(df, ["key"], "seq", bucket_seconds=7).collect()), key=repr)
    assert got == _brute_history(rows)


def test_first_per_key_takes_least_sequence(spark):
    df = spark.createDataFrame([("k", "late", 5), ("k", "early", 1), (None, "x", 0)],
                               "key string, v string, seq int")
    assert [(r.key, r.v) for r in first_per_key(df, ["key"], "seq").collect()] == [("k", "early")]


def test_silver_products_units_and_volume(spark):
    names = landing_schema("products").fieldNames()
    row = dict(zip(names, _valid_row("products")))
    row.update(product_weight_g=1500, product_length_cm=2, product_height_cm=3, product_width_cm=4)
    null_side = dict(row, product_id="x2", product_height_cm=None)
    df = spark.createDataFrame([tuple(row[n] for n in names), tuple(null_side[n] for n in names)],
                               landing_schema("products"))
    out = {r.product_id: r for r in silver(bronze(df, "products"), "products").collect()}
    assert out["x1"].product_weight_kg == 1.5 and out["x1"].product_volume_cm3 == 24
    assert out["x2"].product_volume_cm3 is None
    assert "product_name_length" in out["x1"].asDict()


def test_silver_payments_amount_and_sellers_zip(spark):
    pay = spark.createDataFrame(
        [("o1", 1, "card", 3, 10.0), ("o2", 1, "card", 0, 10.0)], landing_schema("payments"))
    got = {r.order_id: r.total_amount for r in silver(bronze(pay, "payments"), "payments").collect()}
    assert got == {"o1": 30.0, "o2": 0.0}
    sellers = spark.createDataFrame([("s1", -1, "c", "SP"), ("s2", 0, "c", "SP"), ("s3", 1, "c", "SP")],
                                    landing_schema("sellers"))
    assert bronze(sellers, "sellers").count() == 3
    assert [r.seller_id for r in silver(bronze(sellers, "sellers"), "sellers").collect()] == ["s3"]


def test_required_column_raises(spark):
    geo = spark.createDataFrame([(1, 1.0, 1.0, "c", "s")], landing_schema("geolocation"))
    with pytest.raises(Exception):
        clean(bronze(geo, "geolocation"), "geolocation", F.lit(None).cast("timestamp")).collect()


def test_keyed_operators_with_a_hot_key(spark):
    """One key holds a third of the rows: results stay exact and whole."""
    rng = random.Random(11)
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", rng.choice("xyz"), rng.randint(0, 500))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, v string, seq int").repartition(8)
    got = sorted(((r.key, r.v, r.valid_from, r.valid_to, r.is_current)
                  for r in history(df, ["key"], "seq", bucket_seconds=25).collect()), key=repr)
    assert got == _brute_history(rows)
    latest = {r.key: (r.seq, r.v) for r in latest_per_key(df, ["key"], "seq").collect()}
    expected = {}
    for k, v, s in rows:
        if k not in expected or (s, v) > expected[k]:
            expected[k] = (s, v)
    assert latest == expected


def _brute_pairs(lines, min_orders):
    from collections import defaultdict
    from itertools import combinations
    baskets = defaultdict(set)
    for o, p in lines:
        if p is not None:
            baskets[o].add(p)
    per_product = defaultdict(int)
    together = defaultdict(int)
    for prods in baskets.values():
        for p in prods:
            per_product[p] += 1
        for a, b in combinations(sorted(prods), 2):
            together[(a, b)] += 1
    return sorted((a, b, n, per_product[a], per_product[b])
                  for (a, b), n in together.items() if n >= min_orders)


def test_product_pairs_with_large_baskets(spark):
    from starflow.plans.sales import product_pairs
    rng = random.Random(5)
    lines = []
    for o in range(300):                       # ordinary baskets
        for _ in range(rng.randint(1, 4)):
            lines.append((f"o{o}", f"p{rng.randint(0, 40):02d}"))
    for g, span in (("big1", range(0, 30)), ("big2", range(10, 45)), ("big3", range(50, 80))):
        lines += [(g, f"p{i:02d}") for i in span]          # large baskets
    lines += [("o1", None), ("o2", "p01"), ("o2", "p01")]
    df = spark.createDataFrame(lines, "order_id string, product_id string")
    got = sorted((r.product_a, r.product_b, r.orders_together, r.orders_a, r.orders_b)
                 for r in product_pairs(df, min_orders=2).collect())
    assert got == _brute_pairs(lines, 2)


def test_history_intervals_are_contiguous_and_current_rows_equal_latest(spark):
    rng = random.Random(13)
    rows = [(rng.choice("abcd"), rng.choice(["x", "y", None]), rng.randint(0, 30)) for _ in range(200)]
    df = spark.createDataFrame(rows, "key string, v string, seq int")
    hist = history(df, ["key"], "seq", bucket_seconds=4).collect()
    by_key = {}
    for r in hist:
        by_key.setdefault(r.key, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.valid_from)
        for earlier, later in zip(versions, versions[1:]):
            assert earlier.valid_to == later.valid_from and not earlier.is_current
        assert versions[-1].valid_to is None and versions[-1].is_current
    current = {r.key: (r.v, r.seq) for r in hist if r.is_current}
    latest = {r.key: (r.v, r.seq) for r in latest_per_key(df, ["key"], "seq").collect()}
    assert current == latest


def test_batch_model_as_sql_views(spark, sf0001):
    from starflow.plans.warehouse import BatchWarehouse
    w = BatchWarehouse(spark, sf0001)
    names = w.register_views()
    assert len(names) == 29
    n = spark.sql("SELECT count(*) FROM gold_fact_sales f JOIN silver_orders o USING (order_id)").first()[0]
    assert n == w.gold("fact_sales").join(w.silver("orders"), "order_id").count()


def test_payment_feed_matches_a_plain_python_parser(spark, sf001):
    import os
    import re

    import pyarrow.parquet as pq

    from starflow import jobs
    whole = re.compile(r"[+-]?[0-9]+")
    decimal = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def as_int(t):
        if t is None or not whole.fullmatch(t.strip()):
            return None
        v = int(t.strip())
        return v if -2**31 <= v < 2**31 else None

    def as_float(t):
        return float(t.strip()) if t is not None and decimal.fullmatch(t.strip()) else None

    feed = pq.read_table(os.path.join(sf001, "landing_payment_feed.parquet")).to_pylist()
    expected = []
    for r in feed:
        seq, inst = as_int(r["payment_sequential"]), as_int(r["payment_installments"])
        value = as_float(r["payment_value"])
        if None not in (r["order_id"], seq, r["payment_type"], inst, value) and value > 0:
            expected.append((r["order_id"], seq, r["payment_type"], inst, value))
    got = [tuple(r)[:5] for r in jobs.payments_contract(spark, sf001).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_pairs_of_many_large_baskets_are_counted_once_each(spark):
    from starflow.plans.sales import product_pairs

    lines = [(f"o{o}", f"p{p:02d}") for o in range(120) for p in range(80)]
    got = product_pairs(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    assert len(got) == 80 * 79 // 2 and {r.orders_together for r in got} == {120}


def test_reports_cover_undeclared_columns_and_empty_tables(spark, sf0001, tmp_path):
    from starflow import jobs
    from starflow.plans.integrity import duplicate_profile
    from starflow.sources.landing import ENTITIES, landing_path

    for e in [*ENTITIES, "payment_feed"]:
        rows = spark.read.parquet(landing_path(sf0001, e)).limit(2)
        (rows.withColumn("added", F.lit(1)) if e == "sellers" else rows).write.parquet(landing_path(str(tmp_path), e))
    added = jobs.table_profile(spark, str(tmp_path)).where("column_name = 'added'").collect()
    assert [(r.table_name, r.data_type) for r in added] == [("landing_sellers", "int")]
    none = spark.createDataFrame([], "k string, v int")
    assert tuple(duplicate_profile(none, ["k"], "t").first()) == ("t", 0, 0, 0, 0, 0)
