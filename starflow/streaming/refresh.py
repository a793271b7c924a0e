"""Incremental refresh of all 26 tables with Structured Streaming.

Layout under a lake root (a folder on shared storage):

* ``bronze/<table>``, ``quality/rejected/<table>``, ``quality/metrics/<table>``
  -- kept rows, quarantine and per-rule counts, each with a partition per
  delivery (``_batch``: the number of the micro-batch that read it);
* ``silver/<table>``, ``gold/<table>`` -- keyed tables
  (:class:`starflow.streaming.tables.KeyedTable`);
* ``_checkpoints/<layer>/<table>`` -- stream progress.

A refresh runs bronze, then silver, then gold; within a layer all streams run
concurrently, each with ``trigger(availableNow=True)``, so it processes exactly
the input that is new since its checkpoint and stops.  Bronze reads each
delivery once for its three outputs.  Silver streams bronze; gold streams
silver's change log (one row per key and delivery) and reads current silver
tables as lookups, re-read in every micro-batch.

A refresh with no new input starts no micro-batch and changes no table.  A
refresh stopped part-way resumes from its checkpoints: every write replaces its
own earlier attempt, so each delivery counts exactly once.

Rows keep the number of their delivery in every layer's log.  A delivery whose
bronze partition is written again therefore flows through silver and gold and
replaces itself there; :mod:`starflow.streaming.corrections` builds on that.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starflow.plans import bronze as bronze_layer
from starflow.plans import gold as gold_layer
from starflow.plans import silver as silver_layer
from starflow.plans.rules import BRONZE_RULES
from starflow.session import require_checkpoint_dir
from starflow.sources.landing import ENTITIES, LANDING_DDL, landing_schema, stream_landing
from starflow.sources.layouts import CHANGES_DDL, UNREADABLE, column_changes, layouts, read_as, stream_files
from starflow.sources.tables import (
    finish_replacement, make_folder, overwrite_partitions, partition_values, path_exists, register_table)
from starflow.operators.keyed import latest_per_key
from starflow.operators.quality import RECORD_FORMAT, Rules
from starflow.plans.privacy import ERASED, ERASED_CUSTOMERS_DDL, erase_customers, erase_records
from starflow.streaming import live
from starflow.streaming.tables import BATCH, BUCKET, KeyedTable

LAYERS = ("bronze", "silver", "gold")

# Columns of the per-batch quality outputs of bronze.
QUALITY_DDL = {
    "rejected": "table_name STRING, row_key STRING, failed_rules ARRAY<STRING>, record STRING",
    "metrics": "table_name STRING, rule_name STRING, passed_rows BIGINT, failed_rows BIGINT",
}


def bronze_schema(entity: str) -> StructType:
    """Columns of a stored bronze table, the delivery number included."""
    return StructType(landing_schema(entity).fields).add("ingest_at", "timestamp").add(BATCH, "long")


def landing_glob(base_dir: str, entity: str) -> str:
    """Stream path of a landing table stored as ``landing_<entity>.parquet``.

    A glob lets the same path name either a single file or a folder that new
    delivery files are added to.
    """
    return f"{base_dir.rstrip('/')}/landing_{entity}.parquet*"


def _few_tasks(session: SparkSession) -> SparkSession:
    """A stream's own session, told to use no more tasks than its data needs.

    Each task of a merge writes a file per bucket, and the streams of a layer run side by side.
    """
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


@dataclass
class Lake:
    """Paths of every table and checkpoint under one root."""
    root: str

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{bronze_layer.TABLE_NAMES[entity]}"

    def rejected(self, entity: str) -> str:
        return f"{self.root}/quality/rejected/{bronze_layer.TABLE_NAMES[entity]}"

    def metrics(self, entity: str) -> str:
        return f"{self.root}/quality/metrics/{bronze_layer.TABLE_NAMES[entity]}"

    def columns(self, entity: str) -> str:
        """New, missing and retyped columns of each delivery."""
        return f"{self.root}/quality/columns/{bronze_layer.TABLE_NAMES[entity]}"

    def withdrawn(self, entity: str) -> str:
        """Keys of withdrawn deliveries."""
        return f"{self.root}/corrections/withdrawn/{bronze_layer.TABLE_NAMES[entity]}"

    @property
    def erased_customers(self) -> str:
        """List of customers whose personal data must not be stored again."""
        return f"{self.root}/corrections/erased_customers"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{bronze_layer.TABLE_NAMES[entity]}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root}/_checkpoints/{layer}/{name}"


@dataclass
class Refresh:
    """One refresh over a lake; ``run`` may be repeated to pick up new input."""
    spark: SparkSession
    landing: Mapping[str, str]          # entity -> stream path of its landing data
    lake: Lake
    buckets: int = 16
    quality: bool = True
    gold_tables: tuple[str, ...] = tuple(gold_layer.GOLD)
    entities: tuple[str, ...] = ENTITIES
    # Bound on landing files per micro-batch (None: all new files in one batch,
    # so one delivery shares one ingest_at).  Set it for large backfills.
    max_files_per_trigger: int | None = None
    # Quality rules of each bronze table; after relaxing one, see ``readmit``.
    rules: Mapping[str, Rules] = field(default_factory=lambda: BRONZE_RULES)
    # Tables whose deliveries may bring other columns than declared.
    changing: tuple[str, ...] = ()
    _active: list[StreamingQuery] = field(default_factory=list)
    _stopped: threading.Event = field(default_factory=threading.Event)

    # -- keyed tables -----------------------------------------------------
    def silver_table(self, entity: str, session: SparkSession | None = None) -> KeyedTable:
        spec = silver_layer.SILVER[entity]
        return KeyedTable(session or self.spark, self.lake.silver(entity), spec.keys,
                          silver_layer.SEQUENCE, "latest", self.buckets, spec.schema, on_demand=True, apart=True)

    def gold_table(self, name: str, session: SparkSession | None = None) -> KeyedTable:
        g = gold_layer.spec(name)
        return KeyedTable(session or self.spark, self.lake.gold(name), g.keys, g.sequence, g.merge,
                          self.buckets, on_demand=True, single=g.single)

    # -- stream starters ----------------------------------------------------
    def _query_name(self, layer: str, table: str) -> str:
        """Stream name, unique per lake so refreshes of two lakes can run side by side."""
        return f"{layer}_{table}@{self.lake.root.rstrip('/').rsplit('/', 1)[-1]}"

    def _start_bronze(self, entity: str) -> StreamingQuery:
        stream = stream_files if entity in self.changing else stream_landing
        src = stream(self.spark, self.landing[entity], entity, self.max_files_per_trigger)
        for path in self.landed_paths(entity):
            make_folder(self.spark, path)
        rules = self.rules[entity]

        def land(batch: DataFrame, batch_id: int) -> None:
            if entity in self.changing:
                batch = self._adapted(entity, batch, batch_id)
            # Kept and rejected rows of a delivery share its arrival time.
            clock = F.timestamp_micros(F.lit(time.time_ns() // 1000))
            # Several outputs from one read of the delivery's files.
            batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                outputs = [bronze_layer.bronze(batch, entity, clock, rules)]
                if self.quality:
                    outputs += [bronze_layer.stamp(bronze_layer.bronze_rejects(batch, entity, rules), clock),
                                bronze_layer.bronze_metrics(batch, entity, rules)]
                if entity == "customers" and path_exists(self.spark, self.lake.erased_customers):
                    for i, erase in enumerate((erase_customers, erase_records)[:len(outputs)]):
                        outputs[i] = erase(outputs[i], self.erased_customers())
                for path, rows in zip(self.landed_paths(entity), outputs):
                    overwrite_partitions(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), path, (BATCH,))
            finally:
                batch.unpersist()

        return (src.writeStream.queryName(self._query_name("bronze", entity)).foreachBatch(land)
                .option("checkpointLocation", self.lake.checkpoint("bronze", entity))
                .trigger(availableNow=True).start())

    def _adapted(self, entity: str, files: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a delivery's files in the table's columns; how its own differ is reported first."""
        known = self.landed_schema(entity, before=batch_id)
        landed = layouts(self.spark, [r.path for r in files.collect()])
        changes = column_changes(self.spark, landed, known)
        (changes.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.lake.columns(entity)))
        return read_as(self.spark, landed, self.landed_schema(entity, before=batch_id + 1))

    def column_changes(self, entity: str) -> DataFrame:
        """New, missing and retyped columns of every delivery of a table in :attr:`changing`."""
        if path_exists(self.spark, self.lake.columns(entity)):
            return self.spark.read.schema(f"{CHANGES_DDL}, {BATCH} BIGINT").parquet(self.lake.columns(entity))
        return self.spark.createDataFrame([], f"{CHANGES_DDL}, {BATCH} BIGINT")

    def landed_schema(self, entity: str, before: int | None = None) -> StructType:
        """Declared columns of a landing table and those that deliveries (``before`` one) added."""
        schema = StructType(landing_schema(entity).fields)
        if entity in self.changing:
            added = self.column_changes(entity).where("change = 'new'")
            if before is not None:
                added = added.where(F.col(BATCH) < before)
            columns = [f"`{r.column_name}` {r.landed_type}" for r in added.orderBy(BATCH, "column_name").collect()]
            extra = StructType.fromDDL(", ".join([*columns, f"{UNREADABLE} MAP<STRING, STRING>"]))
            schema = StructType(schema.fields + extra.fields)
        return schema

    def landed_paths(self, entity: str) -> list[str]:
        """Folders with a partition per delivery: kept rows, quarantine and per-rule counts."""
        return [self.lake.bronze(entity), self.lake.rejected(entity), self.lake.metrics(entity)]

    def bronze_rows(self, entity: str) -> DataFrame:
        """A bronze table with each row's delivery and whether its personal data was erased."""
        schema = self.landed_schema(entity).add("ingest_at", "timestamp").add(BATCH, "long").add(ERASED, "boolean")
        return self.spark.read.schema(schema).parquet(self.lake.bronze(entity))

    def quarantine(self, entity: str) -> DataFrame:
        """Rejected rows of one table with their delivery and its arrival time."""
        schema = f"{QUALITY_DDL['rejected']}, ingest_at TIMESTAMP, {ERASED} BOOLEAN, {BATCH} BIGINT"
        return self.spark.read.schema(schema).parquet(self.lake.rejected(entity))

    def landed_rows(self, entity: str) -> DataFrame:
        """All rows that ever arrived for a table, kept or rejected."""
        schema = landing_schema(entity)
        rejected = self.quarantine(entity).select(F.from_json("record", schema, RECORD_FORMAT).alias("r")).select("r.*")
        return self.bronze_rows(entity).select(*schema.names).unionByName(rejected)

    def erased_customers(self) -> DataFrame:
        if path_exists(self.spark, self.lake.erased_customers):
            return self.spark.read.schema(ERASED_CUSTOMERS_DDL).parquet(self.lake.erased_customers)
        return self.spark.createDataFrame([], ERASED_CUSTOMERS_DDL)

    def _stamp(self, table: KeyedTable, batch: DataFrame) -> Column:
        """Processing time, later for later deliveries; one that comes again keeps its first."""
        stamp = F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.col(BATCH))
        known = partition_values(self.spark, table.log_path, BATCH)
        again = [r[0] for r in batch.select(BATCH).distinct().collect() if str(r[0]) in known]
        if again:
            first = (table.read_log().where(F.col(BATCH).isin(*again)).groupBy(BATCH)
                     .agg(F.max(F.unix_micros(table.sequence))).collect())
            for delivery, micros in first:
                stamp = F.when(F.col(BATCH) == delivery, F.timestamp_micros(F.lit(micros))).otherwise(stamp)
        return stamp

    def _stream(self, schema: StructType, path: str) -> DataFrame:
        """New files of a stored table; files replaced before they are read count as gone."""
        return self.spark.readStream.schema(schema).option("ignoreMissingFiles", "true").parquet(path)

    def bronze_stream(self, entity: str) -> DataFrame:
        return self._stream(bronze_schema(entity), self.lake.bronze(entity))

    def _start_silver(self, entity: str) -> StreamingQuery:

        def merge(batch: DataFrame, batch_id: int) -> None:
            table = self.silver_table(entity, _few_tasks(batch.sparkSession))
            clock = self._stamp(table, batch) if entity == "geolocation" else None
            table.apply(silver_layer.clean(batch, entity, clock), batch_id)

        return (self.bronze_stream(entity).writeStream
                .queryName(self._query_name("silver", entity)).foreachBatch(merge)
                .option("checkpointLocation", self.lake.checkpoint("silver", entity))
                .trigger(availableNow=True).start())

    def _start_gold(self, name: str) -> StreamingQuery:
        g = gold_layer.spec(name)
        driver = self.silver_table(g.driver)
        log_schema = (silver_layer.SILVER[g.driver].schema
                      .add(BATCH, "long").add(BUCKET, "integer"))
        make_folder(self.spark, driver.log_path)

        def merge(batch: DataFrame, batch_id: int) -> None:
            table = self.gold_table(name, _few_tasks(batch.sparkSession))
            clock = self._stamp(table, batch) if g.stamped else None
            table.apply(g.source(batch.drop(BUCKET), self.lookups(name), clock), batch_id, g.single)

        return (self._stream(log_schema, driver.log_path).writeStream
                .queryName(self._query_name("gold", name)).foreachBatch(merge)
                .option("checkpointLocation", self.lake.checkpoint("gold", name))
                .trigger(availableNow=True).start())

    def lookups(self, name: str) -> dict[str, DataFrame]:
        """Current silver tables that a gold table looks rows up in."""
        return {e: self.silver_table(e).read() for e in gold_layer.spec(name).lookups}

    # -- orchestration -------------------------------------------------------
    def _run_layer(self, starters) -> None:
        if self._stopped.is_set():
            return
        queries = [start() for start in starters]
        self._active = queries
        for q in queries:
            q.awaitTermination()
        self._active = []
        for q in queries:
            if q.exception() is not None:
                raise RuntimeError(f"stream {q.name} failed: {q.exception()}")

    def run(self, layers: tuple[str, ...] = LAYERS) -> bool:
        """Run the layers in order; False if :meth:`stop` interrupted the run."""
        self._stopped.clear()
        self.recover()
        if "bronze" in layers:
            self._run_layer([lambda e=e: self._start_bronze(e) for e in self.entities])
        if "silver" in layers:
            self._run_layer([lambda e=e: self._start_silver(e) for e in self.entities])
        if "gold" in layers:
            self._run_layer([lambda n=n: self._start_gold(n) for n in self.gold_tables])
        return not self._stopped.is_set()

    def recover(self) -> None:
        """Finish corrections of stored tables that were interrupted."""
        for e in self.entities:
            for path in self.landed_paths(e):
                finish_replacement(self.spark, path, (BATCH,))
        for name in self.gold_tables:
            self.gold_table(name).recover()

    def stop(self) -> None:
        """Stop the running streams at once; a later ``run`` resumes from checkpoints."""
        self._stopped.set()
        for q in list(self._active):
            try:
                q.stop()
            except Exception:
                pass

    # -- results -------------------------------------------------------------
    def table_paths(self) -> list[tuple[str, str, str]]:
        """Layer, name and folder of every table; silver and gold tables are published first."""
        keyed = [self.silver_table(e) for e in self.entities] + [self.gold_table(n) for n in self.gold_tables]
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(KeyedTable.publish, keyed))
        out = [("bronze", f"bronze.{bronze_layer.TABLE_NAMES[e]}", self.lake.bronze(e))
               for e in self.entities]
        out += [("silver", f"silver.{bronze_layer.TABLE_NAMES[e]}", self.silver_table(e).data_path)
                for e in self.entities]
        out += [("gold", f"gold.{n}", self.gold_table(n).data_path) for n in self.gold_tables]
        return out

    def row_counts(self) -> DataFrame:
        """(layer, table_name, row_count) for every table written."""
        frames = [
            self._read(path).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
            for layer, name, path in self.table_paths()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _read(self, path: str) -> DataFrame:
        """A stored table, or an empty frame if nothing has been written yet."""
        if any(partition_values(self.spark, path, c) for c in (BATCH, BUCKET)):
            return self.spark.read.parquet(path)
        return self.spark.createDataFrame([], "_empty int")

    def register(self) -> None:
        """Register every table in the session catalog with its layer tag and comment.

        The quarantine and per-rule counts of each bronze table are registered as
        ``quality.rejected_<table>`` and ``quality.metrics_<table>``.
        """
        # Bronze and silver tables carry their declared schema in the catalog.
        declared = {f"bronze.{bronze_layer.TABLE_NAMES[e]}": (f"{LANDING_DDL[e]}, ingest_at TIMESTAMP, {BATCH} BIGINT", BATCH)
                    for e in self.entities}
        declared |= {f"silver.{bronze_layer.TABLE_NAMES[e]}": (f"{silver_layer.SILVER[e].ddl}, {BUCKET} INT", BUCKET)
                     for e in self.entities}
        tables = []
        for layer, name, path in self.table_paths():
            comment = gold_layer.spec(name.split(".", 1)[1]).comment if layer == "gold" else ""
            columns, partition = declared.get(name, (None, None))
            tables.append((name, path, {"quality": layer}, comment, columns, (partition,) if partition else ()))
        for e in self.entities:
            table = bronze_layer.TABLE_NAMES[e]
            for kind, path in (("rejected", self.lake.rejected(e)), ("metrics", self.lake.metrics(e))):
                tables.append((f"quality.{kind}_{table}", path, {"quality": "bronze"}, f"Bronze {kind} rows of {table}",
                               QUALITY_DDL[kind] + f", {BATCH} BIGINT", (BATCH,)))
        # Each registration waits for the catalog and a folder listing, so several run at a time.
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda t: path_exists(self.spark, t[1]) and register_table(self.spark, *t), tables))

    def _quality_frames(self, kind: str) -> list[DataFrame]:
        paths = [self.lake.rejected(e) if kind == "rejected" else self.lake.metrics(e)
                 for e in self.entities]
        schema = QUALITY_DDL[kind] + f", {BATCH} BIGINT"
        frames = [self.spark.read.schema(schema).parquet(p).drop(BATCH) for p in paths
                  if path_exists(self.spark, p)]
        return frames or [self.spark.createDataFrame([], QUALITY_DDL[kind])]

    def quality_metrics(self) -> DataFrame:
        """Passed and failed rows per bronze rule over every delivery processed so far."""
        frames = self._quality_frames("metrics")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.groupBy("table_name", "rule_name").agg(
            F.sum("passed_rows").alias("passed_rows"), F.sum("failed_rows").alias("failed_rows"))

    def rejected_rows(self) -> DataFrame:
        """Every landing row bronze dropped so far, with the rules it broke."""
        frames = self._quality_frames("rejected")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def new_lake(spark: SparkSession, prefix: str = "lake") -> Lake:
    """A fresh lake root under the session's shared checkpoint folder."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return Lake(f"{base}/starflow/{prefix}-{uuid.uuid4().hex[:12]}")


def full_refresh(spark: SparkSession, landing_dir: str, buckets: int = 16) -> DataFrame:
    """Rebuild all 26 tables from the landing tables into a fresh lake.

    Earlier outputs and stream progress are not reused: the refresh writes to a
    new root, so its result does not depend on any previous run.  Returns the
    per-table row counts.
    """
    lake = new_lake(spark, "full")
    refresh = Refresh(spark, {e: landing_glob(landing_dir, e) for e in ENTITIES}, lake, buckets)
    refresh.run()
    refresh.register()
    return refresh.row_counts()


def _silver_lake(spark: SparkSession, landing_dir: str, entities: tuple[str, ...],
                 layers: tuple[str, ...] = ("bronze", "silver"), buckets: int = 16) -> Refresh:
    lake = new_lake(spark, "live")
    refresh = Refresh(spark, {e: landing_glob(landing_dir, e) for e in entities}, lake, buckets,
                      quality=False, gold_tables=(), entities=entities)
    refresh.run(layers)
    return refresh


def streaming_daily_revenue(spark: SparkSession, landing_dir: str, buckets: int = 16) -> DataFrame:
    """Revenue per purchase day, updated per micro-batch of silver item lines.

    Orders are refreshed first, so each line meets its order when processed.
    """
    refresh = _silver_lake(spark, landing_dir, ("orders", "order_items"), buckets=buckets)
    lines = refresh.silver_table("order_items")
    orders = refresh.silver_table("orders")
    totals = live.daily_revenue_totals(spark, f"{refresh.lake.root}/live/daily_revenue", buckets)
    log_schema = silver_layer.SILVER["order_items"].schema.add(BATCH, "long").add(BUCKET, "integer")

    def fold(batch: DataFrame, batch_id: int) -> None:
        totals.apply(live.lines_with_day(batch.drop(BATCH, BUCKET), orders.read()), batch_id)

    (spark.readStream.schema(log_schema).parquet(lines.log_path)
     .writeStream.foreachBatch(fold)
     .option("checkpointLocation", refresh.lake.checkpoint("live", "daily_revenue"))
     .trigger(availableNow=True).start().awaitTermination())
    return totals.read().select("day", "item_count", "revenue")


def order_status_board(spark: SparkSession, landing_dir: str, buckets: int = 16) -> DataFrame:
    """Current orders per status, fed by the stream of silver order changes."""
    refresh = _silver_lake(spark, landing_dir, ("orders",), buckets=buckets)
    orders = refresh.silver_table("orders")
    board = live.status_board_totals(spark, f"{refresh.lake.root}/live/status_board", buckets)
    log_schema = silver_layer.SILVER["orders"].schema.add(BATCH, "long").add(BUCKET, "integer")

    def fold(batch: DataFrame, batch_id: int) -> None:
        board.apply(latest_per_key(batch.drop(BUCKET), ["order_id"], "ingest_at").drop(BATCH),
                    batch_id)

    (spark.readStream.schema(log_schema).parquet(orders.log_path)
     .writeStream.foreachBatch(fold)
     .option("checkpointLocation", refresh.lake.checkpoint("live", "status_board"))
     .trigger(availableNow=True).start().awaitTermination())
    return board.read().select("order_status", "orders")


def hourly_orders_stream(spark: SparkSession, landing_dir: str, buckets: int = 16) -> DataFrame:
    """Orders per purchase hour in tumbling windows over the bronze order stream."""
    refresh = _silver_lake(spark, landing_dir, ("orders",), layers=("bronze",), buckets=buckets)
    src = refresh.bronze_stream("orders")
    path = f"{refresh.lake.root}/live/hourly_orders"
    live.hourly_orders(spark, src, path, refresh.lake.checkpoint("live", "hourly_orders"),
                       buckets).awaitTermination()
    return live.hourly_orders_result(spark, path).select("window_start", "window_end", "rows", "orders")


# -- Reference SQL (DuckDB, over the landing views) ---------------------------

def _bronze_count_sql(entity: str) -> str:
    from starflow.plans.rules import BRONZE_RULES
    rules = " AND ".join(f"coalesce({sql}, false)" for sql in BRONZE_RULES[entity].values())
    return f"SELECT count(*) FROM landing_{entity} WHERE {rules}"


def _silver_count_sql(entity: str) -> str:
    return f"SELECT count(*) FROM ({silver_layer.SILVER_REFERENCE_SQL[entity]})"


# Rows of every table after one refresh over the landing tables: silver keeps
# one row per key, every dimension one version per key (one delivery) and the
# date dimension one row per purchase day.
_GOLD_COUNT_SQL = {
    "dim_customer": _silver_count_sql("customers"),
    "dim_seller": _silver_count_sql("sellers"),
    "dim_products": _silver_count_sql("products"),
    "dim_date": "SELECT count(DISTINCT CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) "
                f"FROM ({silver_layer.SILVER_REFERENCE_SQL['orders']}) "
                "WHERE order_purchase_timestamp IS NOT NULL",
    "dim_orders": _silver_count_sql("orders"),
    "dim_payments": _silver_count_sql("payments"),
    "dim_review": _silver_count_sql("order_reviews"),
    "fact_sales": _silver_count_sql("order_items"),
}

REFRESH_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, 'bronze.{bronze_layer.TABLE_NAMES[e]}' AS table_name, "
     f"({_bronze_count_sql(e)}) AS row_count" for e in ENTITIES]
    + [f"SELECT 'silver', 'silver.{bronze_layer.TABLE_NAMES[e]}', ({_silver_count_sql(e)})"
       for e in ENTITIES]
    + [f"SELECT 'gold', 'gold.{name}', ({sql})" for name, sql in _GOLD_COUNT_SQL.items()])

STREAMING_DAILY_REVENUE_SQL = silver_layer.with_silver("order_items", "orders") + """
SELECT CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE) AS day, count(*) AS item_count,
       sum(i.total_price) AS revenue
FROM silver_order_items i LEFT JOIN silver_orders o USING (order_id)
GROUP BY 1
"""

ORDER_STATUS_BOARD_SQL = silver_layer.with_silver("orders") + """
SELECT order_status, count(*) AS orders FROM silver_orders GROUP BY order_status
"""

HOURLY_ORDERS_STREAM_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', order_purchase_timestamp))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', order_purchase_timestamp))
                       + INTERVAL 1 HOUR) AS window_end,
       count(*) AS rows, count(DISTINCT order_id) AS orders
FROM ({_bronze_count_sql("orders").replace("SELECT count(*)", "SELECT *")})
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""
