"""Learning jobs: every row scored, held-out quality better than chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starflow import jobs
from starflow.plans.warehouse import BatchWarehouse


def _auc(df, prob, label):
    held = df.where(F.col("held_out") & F.col(label).isNotNull()).withColumn(
        "label", F.col(label).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol="label").evaluate(held)


def test_review_score_model_beats_chance(spark, sf001):
    scored = jobs.review_score_model(spark, sf001)
    orders = BatchWarehouse(spark, sf001).silver("orders")
    assert scored.count() == orders.count()
    assert _auc(scored, "probability_low", "actual_low") > 0.6


def test_late_delivery_model_beats_chance(spark, sf001):
    scored = jobs.late_delivery_model(spark, sf001)
    assert _auc(scored, "probability_late", "actual_late") > 0.6
    orders = BatchWarehouse(spark, sf001).silver("orders").where(
        "order_estimated_delivery_date is not null and order_purchase_timestamp is not null")
    assert scored.count() == orders.count()
    assert scored.where("actual_late is null").count() == orders.where(
        "order_delivered_customer_date is null").count()
    times = scored.join(orders, "order_id").groupBy("held_out").agg(
        F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("last"))
    split = {r.held_out: r for r in times.collect()}
    assert split[False].last < split[True].first


def test_customer_segments_cover_every_buyer(spark, sf0001):
    seg = jobs.customer_segments(spark, sf0001)
    rfm = jobs.customer_rfm(spark, sf0001)
    assert seg.count() == rfm.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
