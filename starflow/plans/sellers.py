"""What was known of a seller when an order was placed, and how many buyers return to a seller.

Orders enter as delivered, undelivered ones included.  A marketplace has few sellers with very many
orders, so everything is first reduced to one row per order and seller, and histories are summed in
time buckets rather than in one window per seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.keyed import totals_before
from starflow.plans.rules import BRONZE_RULES


def order_dates(orders: DataFrame) -> DataFrame:
    """One row per order: earliest purchase, latest delivery and latest estimate among its rows."""
    return orders.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at"),
        F.max("order_delivered_customer_date").alias("delivered_at"),
        F.max("order_estimated_delivery_date").alias("estimated_at"))


def seller_record_at_purchase(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Earlier orders, deliveries and late deliveries of each order's sellers, as known at its purchase.

    Only what happened strictly before the purchase counts, so no row changes when later orders
    arrive: the columns can feed a model that scores orders as they come in.
    """
    dates = order_dates(orders).where("purchased_at IS NOT NULL")
    sales = lines.select("order_id", "seller_id").distinct().join(dates, "order_id")
    late = F.coalesce(F.col("delivered_at") > F.col("estimated_at"), F.lit(False)).cast("long")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    purchases = sales.select("seller_id", F.col("purchased_at").alias("at"), one.alias("earlier_orders"),
                             zero.alias("delivered_before"), zero.alias("late_before"))
    # An order counts as delivered once it is both placed and delivered.
    deliveries = sales.where("delivered_at IS NOT NULL").select(
        "seller_id", F.greatest("purchased_at", "delivered_at").alias("at"), zero.alias("earlier_orders"),
        one.alias("delivered_before"), late.alias("late_before"))
    known = totals_before(purchases.unionByName(deliveries), ["seller_id"], "at",
                          ["earlier_orders", "delivered_before", "late_before"])
    return sales.join(known.withColumnRenamed("at", "purchased_at"), ["seller_id", "purchased_at"]).select(
        "order_id", "seller_id", "purchased_at", "earlier_orders", "delivered_before", "late_before",
        F.try_divide("late_before", "delivered_before").alias("late_share"))


def seller_repeat_buyers(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers per seller and the share that came back with an order placed at another time.

    Rows of one order, customer or line that were delivered more than once count once.
    """
    people = customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id").distinct()
    placed = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"), F.collect_set("customer_id").alias("ids"))
    persons = placed.select("order_id", "at", F.explode("ids").alias("customer_id")).join(people, "customer_id")
    pairs = (lines.select("seller_id", "order_id").distinct().join(persons, "order_id", "left")
             .groupBy("seller_id", "customer_unique_id").agg((F.min("at") < F.max("at")).alias("again")))
    counts = pairs.groupBy("seller_id").agg(
        F.count("customer_unique_id").alias("buyers"),
        F.count_if(F.col("again") & F.col("customer_unique_id").isNotNull()).alias("repeat_buyers"))
    return counts.withColumn("repeat_share", F.try_divide("repeat_buyers", "buyers"))


# -- Reference SQL (DuckDB, over the landing views) ---------------------------

def _valid(entity: str) -> str:
    return " AND ".join(f"coalesce({sql}, false)" for sql in BRONZE_RULES[entity].values())


SELLER_RECORD_AT_PURCHASE_SQL = f"""
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS p, max(order_delivered_customer_date) AS d,
                  max(order_estimated_delivery_date) AS e FROM landing_orders WHERE order_id IS NOT NULL GROUP BY 1),
     s AS (SELECT DISTINCT order_id, seller_id, p, d, e FROM landing_order_items JOIN o USING (order_id)
           WHERE {_valid("order_items")} AND p IS NOT NULL)
SELECT a.order_id, a.seller_id, a.p AS purchased_at, count(b.order_id) AS earlier_orders,
       count(b.order_id) FILTER (WHERE b.d < a.p) AS delivered_before,
       count(b.order_id) FILTER (WHERE b.d < a.p AND b.d > b.e) AS late_before,
       count(b.order_id) FILTER (WHERE b.d < a.p AND b.d > b.e)
           / nullif(count(b.order_id) FILTER (WHERE b.d < a.p), 0) AS late_share
FROM s a LEFT JOIN s b ON a.seller_id = b.seller_id AND b.p < a.p GROUP BY 1, 2, 3
"""

SELLER_REPEAT_BUYERS_SQL = f"""
WITH l AS (SELECT DISTINCT seller_id, order_id FROM landing_order_items WHERE {_valid("order_items")}),
     o AS (SELECT DISTINCT order_id, customer_id, min(order_purchase_timestamp) OVER (PARTITION BY order_id) AS placed
           FROM landing_orders WHERE {_valid("orders")}),
     b AS (SELECT seller_id, customer_unique_id AS person, count(DISTINCT placed) AS times
           FROM l JOIN o USING (order_id) JOIN landing_customers USING (customer_id)
           WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, count(person) AS buyers, count(person) FILTER (WHERE times > 1) AS repeat_buyers,
       count(person) FILTER (WHERE times > 1) / nullif(count(person), 0) AS repeat_share
FROM (SELECT DISTINCT seller_id FROM l) LEFT JOIN b USING (seller_id) GROUP BY 1
"""
