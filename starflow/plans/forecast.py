"""Weekly demand per product category, forecast and tested on the weeks just past.

Weeks end on the day of the latest sale.  A forecast repeats each category's mean demand over its
last weeks; how many weeks to average is chosen by replaying earlier eight-week spans, never by the
weeks that the forecast is tested on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 8
AVERAGED_WEEKS = (1, 2, 3, 4, 6, 8, 13, 26, 52)
REPLAYED_SPANS = 6


def weekly_demand(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines per category and week; ``age`` 0 is the week of the latest sale.

    A line counts once in every category that its product is listed under, trimmed and upper-cased,
    and in category NULL if there is none.
    """
    days = orders.groupBy("order_id").agg(F.to_date(F.min("order_purchase_timestamp")).alias("day")).where("day IS NOT NULL")
    listed = products.select("product_id", F.upper(F.trim("product_category_name")).alias("category")).dropna().distinct()
    sold = (lines.select("order_id", "order_item_id", "product_id").distinct().join(days, "order_id")
            .join(listed, "product_id", "left").select("category", "day", "order_id", "order_item_id").distinct())
    per_day = sold.groupBy("category", "day").agg(F.count(F.lit(1)).alias("lines"))
    last = per_day.agg(F.max("day").alias("last_day"))
    return (per_day.crossJoin(F.broadcast(last))
            .groupBy("category", "last_day", F.expr("datediff(last_day, day) div 7").cast("int").alias("age"))
            .agg(F.sum("lines").alias("lines")))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _mean(since: Column, weeks: Column) -> Column:
    """Mean demand of ``weeks`` weeks up to the one of age ``since``."""
    span = F.slice("history", since + 1, weeks)
    return _sum(span) / F.greatest(F.size(span), F.lit(1))


def demand_forecast(demand: DataFrame) -> DataFrame:
    """Actual and forecast lines of each category for the last eight weeks and the eight to come.

    ``demand`` is :func:`weekly_demand`.  Forecasts for past weeks use only the weeks before all of them.
    """
    oldest = demand.agg(F.greatest(F.max("age"), F.lit(HORIZON - 1)).alias("oldest"))
    weekly = F.transform(F.sequence(F.lit(0), "oldest"), lambda age: F.coalesce(F.try_element_at("known", age), F.lit(0)).cast("double"))
    series = (demand.groupBy("category", "last_day").agg(F.map_from_entries(F.collect_list(F.struct("age", "lines"))).alias("known"))
              .crossJoin(F.broadcast(oldest)).select("category", "last_day", weekly.alias("history")))

    # Replay: from each earlier week, how far is each mean off over the eight weeks that followed?
    trials = F.explode(F.array(*[
        F.struct(F.lit(cutoff).alias("cutoff"), F.lit(cutoff + HORIZON * span).alias("since"), F.lit(weeks).alias("weeks"))
        for cutoff in (0, HORIZON) for span in range(1, REPLAYED_SPANS + 1) for weeks in AVERAGED_WEEKS]))
    replay = (series.select("history", trials.alias("t")).select("history", "t.*")
              .withColumn("guess", _mean(F.col("since"), F.col("weeks")))
              .withColumn("after", F.slice("history", F.col("since") - HORIZON + 1, HORIZON))
              .withColumn("error", _sum(F.transform("after", lambda x: (x - F.col("guess")) * (x - F.col("guess"))))))
    # Equal errors, as without enough history: the longer mean.
    chosen = (replay.groupBy("cutoff", "weeks").agg(F.struct(F.sum("error"), -F.col("weeks")).alias("rank"))
              .groupBy("cutoff").agg(F.min_by("weeks", "rank").alias("weeks")))

    ages = F.explode(F.sequence(F.col("cutoff") - HORIZON, F.col("cutoff") - 1)).alias("age")
    return (series.crossJoin(F.broadcast(chosen))
            .select("category", "last_day", "history", _mean(F.col("cutoff"), F.col("weeks")).alias("forecast_lines"), ages)
            .select("category", F.date_sub("last_day", F.col("age") * 7 + 6).alias("week_start"),
                    F.when(F.col("age") >= 0, F.get("history", F.greatest("age", F.lit(0)))).cast("long").alias("actual_lines"),
                    "forecast_lines"))
