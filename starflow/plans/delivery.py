"""Order lifecycle, delivery performance and review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.columns import days_between, hours_between, weekday_name
from starflow.functions.text import has_visible_text, letter_terms
from starflow.plans.silver import with_silver

DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
PURCHASED = "order_purchase_timestamp"


def order_lifecycle(orders: DataFrame) -> DataFrame:
    """Approval, carrier hand-over, delivery and slack against the estimate per order."""
    return orders.select(
        "order_id",
        hours_between("order_approved_at", PURCHASED).alias("approval_hours"),
        days_between("order_delivered_carrier_date", "order_approved_at").alias("carrier_days"),
        days_between(DELIVERED, PURCHASED).alias("delivery_days"),
        days_between(ESTIMATED, DELIVERED).alias("estimate_slack_days"),
    )


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Orders delivered strictly after their estimate, with days late."""
    return orders.where(F.col(DELIVERED) > F.col(ESTIMATED)).select(
        "order_id", "customer_id", PURCHASED, ESTIMATED, DELIVERED,
        days_between(DELIVERED, ESTIMATED).alias("days_late"))


def delivery_times_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean delivery days, lateness against the estimate and late share per state."""
    rows = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_between(DELIVERED, PURCHASED)).alias("avg_delivery_days"),
        F.avg(days_between(DELIVERED, ESTIMATED)).alias("avg_days_vs_estimate"),
        F.avg((F.col(DELIVERED) > F.col(ESTIMATED)).cast("double")).alias("late_share"),
    )


def purchase_heatmap(orders: DataFrame) -> DataFrame:
    """Orders by weekday and hour of purchase (UTC)."""
    ts = F.col(PURCHASED)
    return (orders.where(ts.isNotNull())
            .groupBy(weekday_name(ts).alias("day_of_week"), F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


# Delivery delay bands in whole days late (floor of delivered minus estimate).
DELAY_BANDS = ((0, "on_time"), (3, "1_3"), (7, "4_7"), (14, "8_14"))
LAST_BAND = "15_plus"


def delay_band(delay_days):
    expr = None
    for upper, label in DELAY_BANDS:
        cond = delay_days <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(delay_days.isNotNull(), LAST_BAND)


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count, mean score and low-score share per delivery delay band."""
    delays = orders.select(
        "order_id", F.floor(days_between(DELIVERED, ESTIMATED)).alias("delay_days"))
    rows = (reviews.where(F.col("review_score").isNotNull())
            .select("order_id", "review_score").join(delays, "order_id"))
    return (rows.withColumn("delay_band", delay_band(F.col("delay_days")))
            .where(F.col("delay_band").isNotNull())
            .groupBy("delay_band").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.avg("review_score").alias("avg_score"),
                F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share")))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Reviews, share with a written comment and mean hours to answer, per score."""
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(has_visible_text(F.col("review_comment_message")).cast("double")).alias("comment_share"),
        F.avg(hours_between("review_answer_timestamp", "review_creation_date"))
        .alias("avg_answer_hours"),
    )


# Lifecycle checks, each failing only when both times are present.
TIMELINE_CHECKS = (
    ("approved_before_purchase", "order_approved_at", PURCHASED),
    ("carrier_before_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_carrier", DELIVERED, "order_delivered_carrier_date"),
    ("estimate_before_purchase", ESTIMATED, PURCHASED),
)


def timeline_violations(landing_orders: DataFrame) -> DataFrame:
    """Distinct order rows whose lifecycle times are out of order, with failed checks."""
    flags = [F.when(F.col(a) < F.col(b), F.lit(name)) for name, a, b in TIMELINE_CHECKS]
    failed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    any_failed = F.lit(False)
    for _, a, b in TIMELINE_CHECKS:
        any_failed = any_failed | F.coalesce(F.col(a) < F.col(b), F.lit(False))
    return (landing_orders.distinct().where(any_failed)
            .select("order_id", "order_status", failed.alias("failed_checks")))


def review_comment_terms(reviews: DataFrame) -> DataFrame:
    """Occurrences of each comment term and the number of reviews using it.

    Terms are counted per review first (one row per review and term), so the
    shuffle carries at most one row per term per review, partially summed.
    """
    terms = (reviews.where(F.col("review_comment_message").isNotNull())
             .select("review_id", F.explode(letter_terms(F.col("review_comment_message"))).alias("term")))
    per_review = terms.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("n"))
    return per_review.groupBy("term").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders open, and open beyond their estimate, at the end of every calendar day (UTC).

    Takes all rows that arrived for orders, undelivered ones included; an order that was ever canceled
    or unavailable is left out.  Each order becomes at most four changes of a day's counts, so what is
    summed over the calendar has one row per day.
    """
    dropped = F.max(F.lower(F.trim("order_status")).isin("canceled", "unavailable"))
    dates = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min(PURCHASED).alias("bought"), F.max(DELIVERED).alias("arrived"), F.max(ESTIMATED).alias("due"),
        F.coalesce(dropped, F.lit(False)).alias("dropped"))
    days = dates.where("bought IS NOT NULL AND NOT dropped").select(
        F.to_date("bought").alias("opened"), F.to_date(F.when(F.col("arrived").isNotNull(), F.greatest("arrived", "bought"))).alias("closed"),
        F.when(F.col("due").isNotNull(), F.to_date(F.greatest("due", "bought"))).alias("overdue"))
    was_overdue = F.coalesce(F.col("overdue") < F.col("closed"), F.col("closed").isNull() & F.col("overdue").isNotNull())

    def change(day, purchased, delivered, overdue):
        return F.struct(day.alias("day"), F.lit(purchased).alias("purchased"), F.lit(delivered).alias("delivered"), overdue.alias("overdue"))

    changes = days.select(F.inline(F.array(
        change(F.col("opened"), 1, 0, F.lit(0)), change(F.col("closed"), 0, 1, -was_overdue.cast("int")),
        change(F.when(was_overdue, F.col("overdue")), 0, 0, F.lit(1))))).where("day IS NOT NULL")
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("purchased", "delivered", "overdue")])
    moved = F.when((F.col("purchased") > 0) | (F.col("delivered") > 0), F.col("day"))
    span = per_day.agg(F.min(moved).alias("first"), F.max(moved).alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = calendar.join(per_day, "day", "left").fillna(0)
    return counts.select(
        "day", "purchased", "delivered", F.sum(F.col("purchased") - F.col("delivered")).over(so_far).alias("open_orders"),
        F.sum("overdue").over(so_far).alias("overdue_orders"))


# -- Reference SQL (DuckDB, over the landing views) ---------------------------

_DAYS = "(epoch_us({a}) - epoch_us({b})) / 86400000000.0"

ORDER_LIFECYCLE_SQL = with_silver("orders") + f"""
SELECT order_id,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0
         AS approval_hours,
       {_DAYS.format(a="order_delivered_carrier_date", b="order_approved_at")} AS carrier_days,
       {_DAYS.format(a="order_delivered_customer_date", b="order_purchase_timestamp")} AS delivery_days,
       {_DAYS.format(a="order_estimated_delivery_date", b="order_delivered_customer_date")}
         AS estimate_slack_days
FROM silver_orders
"""

LATE_DELIVERIES_SQL = with_silver("orders") + f"""
SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date,
       {_DAYS.format(a="order_delivered_customer_date", b="order_estimated_delivery_date")} AS days_late
FROM silver_orders WHERE order_delivered_customer_date > order_estimated_delivery_date
"""

DELIVERY_TIMES_BY_STATE_SQL = with_silver("orders", "customers") + f"""
SELECT c.customer_state, count(*) AS orders,
       avg({_DAYS.format(a="o.order_delivered_customer_date", b="o.order_purchase_timestamp")})
         AS avg_delivery_days,
       avg({_DAYS.format(a="o.order_delivered_customer_date", b="o.order_estimated_delivery_date")})
         AS avg_days_vs_estimate,
       avg(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1.0
                WHEN o.order_delivered_customer_date IS NOT NULL
                 AND o.order_estimated_delivery_date IS NOT NULL THEN 0.0 END) AS late_share
FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
GROUP BY c.customer_state
"""

PURCHASE_HEATMAP_SQL = with_silver("orders") + """
SELECT strftime(timezone('UTC', order_purchase_timestamp), '%a') AS day_of_week,
       CAST(hour(timezone('UTC', order_purchase_timestamp)) AS INTEGER) AS hour, count(*) AS orders
FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""

REVIEW_SCORE_BY_DELAY_SQL = with_silver("orders", "order_reviews") + f""",
d AS (SELECT r.review_score,
             floor({_DAYS.format(a="o.order_delivered_customer_date",
                                 b="o.order_estimated_delivery_date")}) AS delay_days
      FROM silver_order_reviews r JOIN silver_orders o USING (order_id)
      WHERE r.review_score IS NOT NULL)
SELECT CASE WHEN delay_days <= 0 THEN 'on_time' WHEN delay_days <= 3 THEN '1_3'
            WHEN delay_days <= 7 THEN '4_7' WHEN delay_days <= 14 THEN '8_14'
            ELSE '15_plus' END AS delay_band,
       count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM d WHERE delay_days IS NOT NULL GROUP BY 1
"""

REVIEW_RESPONSE_TIMES_SQL = with_silver("order_reviews") + """
SELECT review_score, count(*) AS reviews,
       avg(CASE WHEN regexp_matches(coalesce(review_comment_message, ''), '\\S') THEN 1.0 ELSE 0.0 END)
         AS comment_share,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
         AS avg_answer_hours
FROM silver_order_reviews GROUP BY review_score
"""

TIMELINE_VIOLATIONS_SQL = """
SELECT order_id, order_status, list_filter([
         CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
         CASE WHEN order_delivered_carrier_date < order_approved_at THEN 'carrier_before_approval' END,
         CASE WHEN order_delivered_customer_date < order_delivered_carrier_date
              THEN 'delivered_before_carrier' END,
         CASE WHEN order_estimated_delivery_date < order_purchase_timestamp
              THEN 'estimate_before_purchase' END], lambda x: x IS NOT NULL) AS failed_checks
FROM (SELECT DISTINCT * FROM landing_orders)
WHERE coalesce(order_approved_at < order_purchase_timestamp, false)
   OR coalesce(order_delivered_carrier_date < order_approved_at, false)
   OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
   OR coalesce(order_estimated_delivery_date < order_purchase_timestamp, false)
"""

REVIEW_COMMENT_TERMS_SQL = with_silver("order_reviews") + """,
t AS (SELECT review_id, unnest(regexp_extract_all(lower(nfc_normalize(review_comment_message)),
                                                  '\\p{L}+')) AS term
      FROM silver_order_reviews WHERE review_comment_message IS NOT NULL)
SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS reviews FROM t GROUP BY term
"""

OPEN_ORDERS_BY_DAY_SQL = """
WITH o AS (SELECT min(order_purchase_timestamp) AS p, max(order_delivered_customer_date) AS d,
                  max(order_estimated_delivery_date) AS e FROM landing_orders WHERE order_id IS NOT NULL GROUP BY order_id
           HAVING p IS NOT NULL AND NOT coalesce(bool_or(lower(trim(order_status)) IN ('canceled', 'unavailable')), false)),
     t AS (SELECT timezone('UTC', p) AS p, timezone('UTC', CASE WHEN d IS NOT NULL THEN greatest(p, d) END) AS c,
                  timezone('UTC', e) AS e FROM o),
     days AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(p)), greatest(max(p), max(c)), INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT day, count(*) FILTER (WHERE CAST(p AS DATE) = day) AS purchased, count(*) FILTER (WHERE CAST(c AS DATE) = day) AS delivered,
       count(*) FILTER (WHERE p < day + 1 AND coalesce(c >= day + 1, true)) AS open_orders,
       count(*) FILTER (WHERE p < day + 1 AND coalesce(c >= day + 1, true) AND e < day + 1) AS overdue_orders
FROM days, t GROUP BY day
"""
