"""Running totals, the order backlog and the demand forecast against plain versions, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starflow import jobs
from starflow.operators.keyed import totals_before
from starflow.plans.delivery import open_orders_by_day
from starflow.plans.forecast import demand_forecast, weekly_demand

START = dt.datetime(2023, 1, 1)


def test_totals_before_count_no_equal_moment(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "cold"]), START + dt.timedelta(hours=rng.randrange(400)), rng.randrange(3)) for _ in range(500)]
    got = totals_before(spark.createDataFrame(rows, "k string, at timestamp, n long"), ["k"], "at", ["n"]).collect()
    assert {(r.k, r["at"]): r.n for r in got} == {
        (k, at): sum(n for other, when, n in rows if other == k and when < at) for k, at, _ in rows}


def test_backlog_balances_every_day(spark):
    def day(n):
        return None if n is None else START + dt.timedelta(days=n)

    rows = [("a", "delivered", 0, 3, 2), ("b", "shipped", 0, None, 1), ("c", "created", 5, None, None), ("c", " Canceled", 5, None, None),
            ("d", "delivered", 6, 4, 1), (None, "delivered", 0, 1, 1), ("e", "delivered", None, 1, 1), ("f", None, 1, 3, 3)]
    orders = spark.createDataFrame([(i, s, day(p), day(d), day(e)) for i, s, p, d, e in rows],
                                   "order_id string, order_status string, order_purchase_timestamp timestamp, "
                                   "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    got = [tuple(r)[1:] for r in open_orders_by_day(orders).orderBy("day").collect()]
    assert got == [(2, 0, 2, 0), (1, 0, 3, 1), (0, 0, 3, 2), (0, 2, 1, 1), (0, 0, 1, 1), (0, 0, 1, 1), (1, 1, 1, 1)]
    assert open_orders_by_day(orders.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_week_without_seeing_the_test_weeks(spark, sf001):
    w = jobs._w(spark, sf001)
    demand = weekly_demand(w.bronze("order_items"), w.landing["orders"], w.landing["products"]).cache()
    rows = demand_forecast(demand).collect()
    before = {r.category: r.lines for r in demand.where("age = 8").collect()}
    past = [r for r in rows if r.actual_lines is not None]
    assert len(rows) == 2 * len(past) == 16 * len({r.category for r in rows})
    assert sum(r.actual_lines for r in past) == demand.where("age < 8").agg(F.sum("lines")).first()[0]
    assert sum((r.actual_lines - r.forecast_lines) ** 2 for r in past) <= sum(
        (r.actual_lines - before.get(r.category, 0)) ** 2 for r in past)
    # Ten times the demand in the last eight weeks changes no forecast for them.
    changed = demand_forecast(demand.withColumn("lines", F.when(F.col("age") < 8, F.col("lines") * 10).otherwise(F.col("lines"))))
    assert {(r.category, r.week_start): r.forecast_lines for r in changed.where("actual_lines IS NOT NULL").collect()} == {
        (r.category, r.week_start): r.forecast_lines for r in past}


def test_forecast_of_a_young_shop(spark):
    demand = spark.createDataFrame([("a", dt.date(2023, 1, 8), 0, 7), (None, dt.date(2023, 1, 8), 1, 2)],
                                   "category string, last_day date, age int, lines long")
    rows = demand_forecast(demand).collect()
    assert len(rows) == 32 and all(r.forecast_lines >= 0 for r in rows)
    assert sum(r.actual_lines or 0 for r in rows) == 9 and demand_forecast(demand.limit(0)).count() == 0
