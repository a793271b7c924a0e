"""Buyer reports: returning customers, RFM values and monthly cohorts.

A *person* is ``customer_unique_id``; marketplace customer ids are per order.
Orders are first reduced to one row per order with its person, and order
revenue is summed per order before it meets the person, so every join sees one
row per order on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.columns import days_between, month_start
from starflow.plans.silver import with_silver


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_unique_id, order_id, order_purchase_timestamp) for orders with a person."""
    people = customers.select("customer_id", "customer_unique_id")
    return (orders.select("order_id", "customer_id", "order_purchase_timestamp")
            .join(people, "customer_id")
            .where(F.col("customer_unique_id").isNotNull())
            .select("customer_unique_id", "order_id", "order_purchase_timestamp"))


def order_revenue(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum("total_price").alias("order_revenue"))


def _per_person(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    po = person_orders(orders, customers).join(order_revenue(items), "order_id", "left")
    return po.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("spend"),
    )


def repeat_customers(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """People with two or more orders: count, first and last purchase, spend."""
    return _per_person(orders, customers, items).where(F.col("orders") >= 2)


def customer_rfm(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Recency (days before the latest purchase overall), frequency and monetary value."""
    reference = orders.agg(F.max("order_purchase_timestamp")).scalar()
    return _per_person(orders, customers, items).select(
        "customer_unique_id",
        days_between(reference, F.col("last_purchase")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("spend").alias("monetary"),
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase month's buyers ordering again in each later month."""
    active = (person_orders(orders, customers)
              .where(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(cohorts, "customer_unique_id")
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


# -- Reference SQL (DuckDB, over the landing views) ---------------------------

_PERSON_ORDERS = """,
po AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
       FROM silver_orders o JOIN silver_customers c USING (customer_id)
       WHERE c.customer_unique_id IS NOT NULL),
rev AS (SELECT order_id, sum(total_price) AS r FROM silver_order_items GROUP BY order_id),
person AS (SELECT customer_unique_id, count(DISTINCT po.order_id) AS orders,
                  min(order_purchase_timestamp) AS first_purchase,
                  max(order_purchase_timestamp) AS last_purchase,
                  coalesce(sum(rev.r), 0.0) AS spend
           FROM po LEFT JOIN rev USING (order_id) GROUP BY customer_unique_id)
"""

REPEAT_CUSTOMERS_SQL = with_silver("orders", "customers", "order_items") + _PERSON_ORDERS + """
SELECT customer_unique_id, orders, first_purchase, last_purchase, spend FROM person WHERE orders >= 2
"""

CUSTOMER_RFM_SQL = with_silver("orders", "customers", "order_items") + _PERSON_ORDERS + """
SELECT customer_unique_id,
       (epoch_us((SELECT max(order_purchase_timestamp) FROM silver_orders))
        - epoch_us(last_purchase)) / 86400000000.0 AS recency_days,
       orders AS frequency, spend AS monetary
FROM person
"""

COHORT_RETENTION_SQL = with_silver("orders", "customers") + """,
act AS (SELECT DISTINCT c.customer_unique_id,
               CAST(date_trunc('month', timezone('UTC', o.order_purchase_timestamp)) AS DATE) AS month
        FROM silver_orders o JOIN silver_customers c USING (customer_id)
        WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
coh AS (SELECT customer_unique_id, min(month) AS cohort_month FROM act GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.month) AS INTEGER) AS months_since,
       size.cohort_size, count(*) AS active, count(*) / size.cohort_size AS retention
FROM act JOIN coh USING (customer_unique_id) JOIN size USING (cohort_month)
GROUP BY 1, 2, 3
"""
