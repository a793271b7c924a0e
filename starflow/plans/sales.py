"""Sales reports over the silver item lines and the gold star.

All reports are grouped aggregations: Spark aggregates partially in every map
task before the shuffle, so a hot seller, product or category costs one row
per task, not one task for the whole group.  Shares use a scalar subquery for
the grand total, which Spark computes once and inlines as a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.columns import month_start
from starflow.plans.silver import with_silver


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, price, freight and revenue per product category (missing product: NULL)."""
    cats = products.select("product_id", "product_category_name")
    lines = items.join(cats, "product_id", "left")
    return lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.sum("total_price").alias("revenue"),
    )


def _lines_with_month(items: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    months = orders.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    return items.join(months, "order_id", how)


def monthly_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, lines, revenue and average order value per purchase month."""
    lines = _lines_with_month(items, orders, "left")
    agg = lines.groupBy("month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("total_price").alias("revenue"),
    )
    return agg.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))


def monthly_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Month-over-month revenue growth and the running total.

    The previous month is found by an equi-join on ``month - 1``; only the
    running total needs an ordered window, and it runs over the monthly
    aggregate, whose size is bounded by the calendar span, not by the data.
    """
    monthly = (_lines_with_month(items, orders, "inner")
               .groupBy("month").agg(F.sum("total_price").alias("revenue")))
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          F.col("revenue").alias("prev_revenue"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.join(prev, "month", "left")
            .select(
                "month", "revenue", "prev_revenue",
                ((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).alias("growth"),
                F.sum("revenue").over(running).alias("cumulative_revenue")))


def sales_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, distinct buyers, lines and revenue per customer state as stored."""
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    lines = (items.join(orders.select("order_id", "customer_id"), "order_id", "left")
             .join(people, "customer_id", "left"))
    return lines.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("total_price").alias("revenue"),
    )


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Volume, revenue, mean review score and late share for every seller with lines."""
    volume = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight_sum"),
    )
    seller_orders = items.select("seller_id", "order_id").distinct()
    scores = (seller_orders
              .join(reviews.select("order_id", "review_id", "review_score"), "order_id")
              .groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score")))
    late = (seller_orders
            .join(orders.select(
                "order_id",
                (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                .alias("late")), "order_id")
            .groupBy("seller_id").agg(F.avg(F.col("late").cast("double")).alias("late_share")))
    return (volume.join(scores, "seller_id", "left").join(late, "seller_id", "left")
            .select("seller_id", "item_count", "orders", "revenue", "freight_sum",
                    "avg_review_score", "late_share"))


def top_products_per_category(items: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue (sum of price) in each category.

    Spark applies the rank limit partially before the shuffle, so a category
    with many products forwards at most ``top`` rows per task.
    """
    per_product = (items.join(products.select("product_id", "product_category_name"), "product_id")
                   .groupBy("product_category_name", "product_id")
                   .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_count")))
    w = Window.partitionBy("product_category_name").orderBy(
        F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "product_category_name", "rank", "product_id", "revenue", "item_count")


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders by number of item lines, their share and mean order revenue."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines_per_order"),
        F.sum("total_price").alias("order_revenue"))
    total_orders = per_order.agg(F.count(F.lit(1))).scalar()
    return per_order.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("order_revenue").alias("avg_order_revenue"),
    ).select("lines_per_order", "orders",
             (F.col("orders") / total_orders).alias("share"), "avg_order_revenue")


def freight_share_by_route(items: DataFrame, orders: DataFrame, customers: DataFrame,
                           sellers: DataFrame) -> DataFrame:
    """Mean freight and freight's share of line totals per (seller, customer) state pair."""
    lines = (items
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .join(orders.select("order_id", "customer_id"), "order_id", "left")
             .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("freight_value").alias("avg_freight"),
        (F.sum("freight_value") / F.sum("total_price")).alias("freight_share"),
    )


def star_sales(fact: DataFrame, dim_orders: DataFrame, dim_customer: DataFrame,
               dim_products: DataFrame) -> DataFrame:
    """Lines and revenue by purchase year, customer state and English category.

    The fact joins the current version of each dimension by business key;
    left joins keep every line, so group totals equal the fact's totals.
    """
    orders = dim_orders.where("is_current").select(
        "order_id", F.year("order_purchase_timestamp").alias("purchase_year"))
    customers = dim_customer.where("is_current").select("customer_id", "customer_state")
    products = dim_products.where("is_current").select(
        "product_id", F.col("product_name_english").alias("category_english"))
    lines = (fact.select("order_id", "customer_id", "product_id", "total_price")
             .join(orders, "order_id", "left")
             .join(customers, "customer_id", "left")
             .join(products, "product_id", "left"))
    return lines.groupBy("purchase_year", "customer_state", "category_english").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("total_price").alias("revenue"))


def sales_by_customer_version(fact: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Sales by the customer's city and state as they were when each line was recorded.

    An equi-join on the customer with the validity interval as a join
    condition: each line meets only its own customer's few versions.
    """
    hist = customer_history.select(
        F.col("customer_id").alias("_cid"), "customer_state", "customer_city",
        "valid_from", "valid_to")
    f = fact.select("customer_id", "fact_ingest_at", "total_price")
    cond = ((f["customer_id"] == hist["_cid"])
            & (hist["valid_from"] <= f["fact_ingest_at"])
            & (hist["valid_to"].isNull() | (f["fact_ingest_at"] < hist["valid_to"])))
    lines = f.join(hist, cond, "left")
    return lines.groupBy("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("total_price").alias("revenue"))


def category_revenue_by_version(fact: DataFrame, product_history: DataFrame) -> DataFrame:
    """Lines and revenue by product category as it was when each line was recorded.

    Each fact line meets the version of its product whose ``[valid_from,
    valid_to)`` contains the line's ``fact_ingest_at`` (an equi-join on the
    product with the interval as join condition); a line with no such version
    keeps NULL names, so totals equal the fact's.
    """
    hist = product_history.select(
        F.col("product_id").alias("_pid"), "product_name", "product_name_english",
        "valid_from", "valid_to")
    f = fact.select("product_id", "fact_ingest_at", "total_price")
    cond = ((f["product_id"] == hist["_pid"])
            & (hist["valid_from"] <= f["fact_ingest_at"])
            & (hist["valid_to"].isNull() | (f["fact_ingest_at"] < hist["valid_to"])))
    return (f.join(hist, cond, "left")
            .groupBy("product_name", "product_name_english")
            .agg(F.count(F.lit(1)).alias("item_count"), F.sum("total_price").alias("revenue")))


def seller_shipping_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines whose order reached the carrier after the
    line's shipping limit, and their share.

    Lines whose order is missing, or lacks a carrier date, count as lines but
    not as late hand-overs.
    """
    o = orders.select("order_id", month_start("order_purchase_timestamp").alias("month"),
                      "order_delivered_carrier_date")
    late = F.coalesce(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"),
                      F.lit(False))
    return (items.join(o, "order_id", "left")
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_handovers"))
            .withColumn("late_share", F.col("late_handovers") / F.col("lines")))


def product_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders.

    A product in fewer orders than that can't be in such a pair, so baskets keep
    only the other products.  One self-join on the order gives every basket's
    pairs, which are counted with partial aggregation before the shuffle.
    """
    baskets = (items.where(F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct())
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = product_orders.where(F.col("n") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    together = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
                .where(F.col("orders_together") >= min_orders))
    na = product_orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    nb = product_orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    return (together.join(na, "product_a").join(nb, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_b"),
                    (F.col("orders_together") / F.col("orders_b")).alias("confidence_b_a")))


# -- Reference SQL (DuckDB, over the landing views) ---------------------------

REVENUE_BY_CATEGORY_SQL = with_silver("order_items", "products") + """
SELECT p.product_category_name, count(*) AS item_count, sum(i.price) AS price_sum,
       sum(i.freight_value) AS freight_sum, sum(i.total_price) AS revenue
FROM silver_order_items i LEFT JOIN silver_products p USING (product_id)
GROUP BY p.product_category_name
"""

MONTHLY_SALES_SQL = with_silver("order_items", "orders") + """
SELECT CAST(date_trunc('month', timezone('UTC', o.order_purchase_timestamp)) AS DATE) AS month,
       count(DISTINCT i.order_id) AS orders, count(*) AS item_count, sum(i.total_price) AS revenue,
       sum(i.total_price) / count(DISTINCT i.order_id) AS avg_order_value
FROM silver_order_items i LEFT JOIN silver_orders o USING (order_id)
GROUP BY 1
"""

MONTHLY_GROWTH_SQL = with_silver("order_items", "orders") + """,
m AS (
  SELECT CAST(date_trunc('month', timezone('UTC', o.order_purchase_timestamp)) AS DATE) AS month,
         sum(i.total_price) AS revenue
  FROM silver_order_items i JOIN silver_orders o USING (order_id) GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_revenue,
       (a.revenue - b.revenue) / b.revenue AS growth,
       sum(a.revenue) OVER (ORDER BY a.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

SALES_BY_STATE_SQL = with_silver("order_items", "orders", "customers") + """
SELECT c.customer_state, count(DISTINCT i.order_id) AS orders,
       count(DISTINCT c.customer_unique_id) AS buyers, count(*) AS item_count,
       sum(i.total_price) AS revenue
FROM silver_order_items i LEFT JOIN silver_orders o USING (order_id)
LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_state
"""

SELLER_SCORECARD_SQL = with_silver("order_items", "orders", "order_reviews") + """,
so AS (SELECT DISTINCT seller_id, order_id FROM silver_order_items)
SELECT v.seller_id, v.item_count, v.orders, v.revenue, v.freight_sum,
       s.avg_review_score, l.late_share
FROM (SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS orders,
             sum(price) AS revenue, sum(freight_value) AS freight_sum
      FROM silver_order_items GROUP BY seller_id) v
LEFT JOIN (SELECT so.seller_id, avg(r.review_score) AS avg_review_score
           FROM so JOIN silver_order_reviews r USING (order_id) GROUP BY so.seller_id) s
  USING (seller_id)
LEFT JOIN (SELECT so.seller_id,
                  avg(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date
                           THEN 1.0 ELSE 0.0 END) AS late_share
           FROM so JOIN silver_orders o USING (order_id) GROUP BY so.seller_id) l
  USING (seller_id)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = with_silver("order_items", "products") + """
SELECT product_category_name, rank, product_id, revenue, item_count FROM (
  SELECT p.product_category_name, i.product_id, sum(i.price) AS revenue, count(*) AS item_count,
         CAST(row_number() OVER (PARTITION BY p.product_category_name
                                 ORDER BY sum(i.price) DESC, i.product_id) AS INTEGER) AS rank
  FROM silver_order_items i JOIN silver_products p USING (product_id)
  GROUP BY p.product_category_name, i.product_id)
WHERE rank <= 10
"""

BASKET_SIZE_DISTRIBUTION_SQL = with_silver("order_items") + """,
per_order AS (SELECT order_id, count(*) AS lines_per_order, sum(total_price) AS r
              FROM silver_order_items GROUP BY order_id)
SELECT lines_per_order, count(*) AS orders,
       count(*) / (SELECT count(*) FROM per_order) AS share, avg(r) AS avg_order_revenue
FROM per_order GROUP BY lines_per_order
"""

FREIGHT_SHARE_BY_ROUTE_SQL = with_silver("order_items", "orders", "customers", "sellers") + """
SELECT s.seller_state, c.customer_state, count(*) AS lines, avg(i.freight_value) AS avg_freight,
       sum(i.freight_value) / sum(i.total_price) AS freight_share
FROM silver_order_items i
LEFT JOIN silver_sellers s USING (seller_id)
LEFT JOIN silver_orders o USING (order_id)
LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
GROUP BY s.seller_state, c.customer_state
"""

PRODUCT_PAIRS_SQL = with_silver("order_items") + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM silver_order_items
            WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       na.n AS orders_a, nb.n AS orders_b, count(*) / na.n AS confidence_a_b,
       count(*) / nb.n AS confidence_b_a
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, na.n, nb.n
HAVING count(*) >= 2
"""

STAR_SALES_SQL = with_silver("order_items", "orders", "customers", "products",
                             "product_category") + """,
pc AS (SELECT p.product_id, max(c.product_category_name_english) AS category_english
       FROM silver_products p LEFT JOIN silver_product_category c USING (product_category_name)
       GROUP BY p.product_id)
SELECT CAST(year(timezone('UTC', o.order_purchase_timestamp)) AS INTEGER) AS purchase_year,
       c.customer_state, pc.category_english, count(*) AS item_count,
       sum(i.price + i.freight_value) AS revenue
FROM silver_order_items i
LEFT JOIN silver_orders o USING (order_id)
LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
LEFT JOIN pc ON pc.product_id = i.product_id
GROUP BY 1, 2, 3
"""

CATEGORY_REVENUE_BY_VERSION_SQL = with_silver("order_items", "products", "product_category") + """,
pv AS (SELECT p.product_id, p.product_category_name AS product_name,
              max(c.product_category_name_english) AS product_name_english
       FROM silver_products p LEFT JOIN silver_product_category c USING (product_category_name)
       GROUP BY p.product_id, p.product_category_name)
SELECT pv.product_name, pv.product_name_english, count(*) AS item_count,
       sum(i.price + i.freight_value) AS revenue
FROM silver_order_items i LEFT JOIN pv USING (product_id)
GROUP BY 1, 2
"""

SELLER_SHIPPING_SLA_SQL = with_silver("order_items", "orders") + """
SELECT i.seller_id, CAST(date_trunc('month', timezone('UTC', o.order_purchase_timestamp)) AS DATE) AS month,
       count(*) AS lines,
       count(*) FILTER (WHERE coalesce(o.order_delivered_carrier_date > i.shipping_limit_date, false))
         AS late_handovers,
       count(*) FILTER (WHERE coalesce(o.order_delivered_carrier_date > i.shipping_limit_date, false))
         / count(*) AS late_share
FROM silver_order_items i LEFT JOIN silver_orders o USING (order_id)
GROUP BY 1, 2
"""
