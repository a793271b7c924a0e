"""The typed payments table, appended from the all-text payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.plans.payments import typed_payments
from starflow.sources.landing import stream_landing
from starflow.streaming.refresh import landing_glob, new_lake

PAYMENTS_DDL = ("order_id STRING, payment_sequential INT, payment_type STRING, payment_installments INT, "
                "payment_value DOUBLE, ingest_at TIMESTAMP")


def append_payments(spark: SparkSession, feed: str, table: str, checkpoint: str) -> DataFrame:
    """Append all feed files not read before, parsed and judged, and return the table.

    ``feed`` is the stream path of the landing feed.  Progress is kept under
    ``checkpoint``: each valid row arrives exactly once, also after a restart.
    """
    (typed_payments(stream_landing(spark, feed, "payment_feed")).writeStream.format("parquet")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table).awaitTermination())
    return spark.read.schema(PAYMENTS_DDL).parquet(table)


def payments_contract(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A fresh typed payments table over the feed in ``landing_dir``."""
    lake = new_lake(spark, "payments")
    return append_payments(spark, landing_glob(landing_dir, "payment_feed"), f"{lake.root}/payments",
                           lake.checkpoint("bronze", "typed_payments"))
