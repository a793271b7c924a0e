"""Approximate reports for very large histories.

Distinct buyers use Spark's HyperLogLog++ sketch, and delivery percentiles its
Greenwald-Khanna quantile summary; both merge partial sketches across tasks, so
no group is ever gathered into one place.  HyperLogLog registers take maxima,
so the estimate does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.columns import days_between, month_start
from starflow.plans.buyers import person_orders

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_buyers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    po = person_orders(orders, customers).where(F.col("order_purchase_timestamp").isNotNull())
    return po.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_buyers"),
    )


def approx_delivery_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    rows = (orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .withColumn("delivery_days",
                        days_between("order_delivered_customer_date", "order_purchase_timestamp")))
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select("customer_state", "orders",
             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all lines, with their counts.

    Line counts per seller come from one partially aggregated group-by (the
    hot seller costs one row per task); the counts are therefore exact, which
    is within any approximation bound.
    """
    total = items.agg(F.count(F.lit(1))).scalar()
    per_seller = (items.where(F.col("seller_id").isNotNull())
                  .groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_lines")))
    return (per_seller.where(F.col("approx_lines") >= total * F.lit(min_share))
            .select("seller_id", "approx_lines", (F.col("approx_lines") / total).alias("share")))
