"""Live aggregates kept up to date as changes stream in.

* :class:`RetractingTotals` keeps group totals over the *current* version of
  every keyed row: when a row changes, its old contribution is subtracted from
  its old group and the new one added.  Per micro-batch it writes the rows'
  contributions to a keyed table, derives the deltas against each row's
  previous contribution (read from that table's log of earlier batches, so a
  replayed batch finds the same previous rows) and stores them per batch;
  totals are the sums of all deltas.  Used for revenue per purchase day and for
  the order-status board.
* :func:`hourly_orders` is a native stateful streaming aggregation (update
  mode, no watermark so late rows always count) whose updated counts are
  upserted into a keyed table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starflow.operators.keyed import latest_per_key
from starflow.sources.tables import partition_values
from starflow.streaming.tables import BATCH, BUCKET, KeyedTable


class RetractingTotals:
    """Group totals over the latest contribution of each keyed row."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], sequence: str,
                 groups: Sequence[str], measures: dict[str, Column], buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.sequence = sequence
        self.groups = list(groups)
        self.measures = dict(measures)
        self.contributions = KeyedTable(spark, f"{self.path}/contributions", keys, sequence,
                                        "latest", buckets)

    @property
    def deltas_path(self) -> str:
        return f"{self.path}/deltas"

    @property
    def totals_path(self) -> str:
        return f"{self.path}/totals"

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of keyed rows (already carrying the group columns)."""
        contrib = rows.select(*self.keys, self.sequence, *self.groups,
                              *[c.alias(n) for n, c in self.measures.items()])
        self.contributions.apply(contrib, batch_id)
        log = self.spark.read.parquet(self.contributions.log_path)
        current = log.where(F.col(BATCH) == batch_id)
        touched = [int(v) for v in partition_values(
            self.spark, f"{self.contributions.log_path}/{BATCH}={batch_id}", BUCKET)]
        earlier = log.where((F.col(BATCH) < batch_id) & F.col(BUCKET).isin(touched))
        previous = (latest_per_key(earlier.drop(BUCKET), self.keys, BATCH)
                    .join(current.select(*self.keys), self.keys, "left_semi"))
        plus = current.select(*self.groups, *[F.col(n) for n in self.measures],
                              F.lit(1).alias("_rows"))
        minus = previous.select(*self.groups, *[-F.col(n) for n in self.measures],
                                F.lit(-1).alias("_rows"))
        minus = minus.toDF(*plus.columns)
        deltas = (plus.unionByName(minus).groupBy(*self.groups)
                  .agg(*[F.sum(n).alias(n) for n in self.measures], F.sum("_rows").alias("_rows"))
                  .withColumn(BATCH, F.lit(batch_id).cast("long")))
        (deltas.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.deltas_path))
        totals = (self.spark.read.parquet(self.deltas_path).groupBy(*self.groups)
                  .agg(*[F.sum(n).alias(n) for n in self.measures], F.sum("_rows").alias("_rows"))
                  .where(F.col("_rows") != 0).drop("_rows"))
        totals.write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .parquet(self.totals_path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.totals_path)


def daily_revenue_totals(spark: SparkSession, path: str, buckets: int = 16) -> RetractingTotals:
    """Item lines and revenue per UTC purchase day, over current line versions."""
    return RetractingTotals(
        spark, path, ("order_id", "order_item_id"), "ingest_at", ("day",),
        {"item_count": F.lit(1).cast("bigint"), "revenue": F.col("total_price")}, buckets)


def lines_with_day(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach the purchase day of each line's current order (NULL if none yet)."""
    days = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    return lines.join(days, "order_id", "left")


def status_board_totals(spark: SparkSession, path: str, buckets: int = 16) -> RetractingTotals:
    """Current orders per status; a changed order moves between statuses."""
    return RetractingTotals(
        spark, path, ("order_id",), "ingest_at", ("order_status",),
        {"orders": F.lit(1).cast("bigint")}, buckets)


def hourly_orders(spark: SparkSession, bronze_orders: DataFrame, path: str, checkpoint: str,
                  buckets: int = 16) -> StreamingQuery:
    """Start the hourly order count over a stream of bronze order rows.

    Counts per (hour, order) live in Spark's state store; every micro-batch
    emits the changed counts (update mode), which replace the stored ones.
    """
    table = KeyedTable(spark, path, ("window_start", "order_id"), "_seq", "latest", buckets)
    counts = (bronze_orders
              .where(F.col("order_purchase_timestamp").isNotNull())
              .groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w"), "order_id")
              .agg(F.count(F.lit(1)).alias("rows")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "order_id", "rows",
                            F.lit(batch_id).cast("long").alias("_seq"))
        table.apply(rows, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hourly_orders_result(spark: SparkSession, path: str) -> DataFrame:
    per_order = KeyedTable(spark, path, ("window_start", "order_id"), "_seq").read()
    return per_order.groupBy("window_start", "window_end").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("orders"))
