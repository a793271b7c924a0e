"""What each delivery brought, and what it changed in a gold table, read from the per-delivery logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.keyed import latest_per_key
from starflow.sources.landing import landing_table_name
from starflow.streaming.refresh import QUALITY_DDL, Refresh
from starflow.streaming.tables import BATCH, BUCKET, KeyedTable


def load_audit(refresh: Refresh) -> DataFrame:
    """Rows that arrived, were kept and were rejected, and silver keys, per delivery and table.

    ``new_keys`` had never come before, ``repeated_keys`` had.  Counts come from what bronze, quarantine
    and silver store for the delivery, so they agree with them, also after a restart or a withdrawal.
    Deliveries count from 1.
    """
    return reduce(DataFrame.unionByName, [_table_audit(refresh, e) for e in refresh.entities])


def _table_audit(refresh: Refresh, entity: str) -> DataFrame:
    def counted(rows: DataFrame, by: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(by).alias("delivery")).agg(F.count(F.lit(1)).alias(name))

    metrics = refresh.spark.read.schema(f"{QUALITY_DDL['metrics']}, {BATCH} BIGINT").parquet(refresh.lake.metrics(entity))
    out = metrics.groupBy(F.col(BATCH).alias("delivery")).agg(F.max(F.col("passed_rows") + F.col("failed_rows")).alias("arrived_rows"))
    parts = [counted(refresh.bronze_rows(entity), BATCH, "kept_rows"), counted(refresh.quarantine(entity), BATCH, "rejected_rows")]
    silver = refresh.silver_table(entity)
    if silver.exists():
        # The log has one row per key and delivery.
        log = silver.read_log()
        parts += [counted(log, BATCH, "keys"), counted(log.groupBy(*silver.keys).agg(F.min(BATCH).alias("first")), "first", "new_keys")]
    for part in parts:
        out = out.join(part, "delivery", "left")
    count = {c: F.coalesce(c, F.lit(0)) if c in out.columns else F.lit(0).cast("long")
             for c in ("arrived_rows", "kept_rows", "rejected_rows", "keys", "new_keys")}
    return out.select((F.col("delivery") + 1).cast("int").alias("delivery"), F.lit(landing_table_name(entity)).alias("table_name"),
                      *[count[c].alias(c) for c in ("arrived_rows", "kept_rows", "rejected_rows", "new_keys")],
                      (count["keys"] - count["new_keys"]).alias("repeated_keys"))


def delivery_changes(table: KeyedTable, delivery: int) -> DataFrame:
    """Rows of a type 1 table that a delivery added or changed: ``change``, the whole row ``new`` and ``old``.

    ``old`` is null for an added row.  A row that came again with equal values, the processing time
    aside, is no change.  Applying the changes to the table before the delivery gives the one after it.
    """
    log = table.read_log().drop(BUCKET)
    values = [c for c in log.columns if c not in (table.sequence, BATCH)]

    def rows(part: DataFrame, name: str) -> DataFrame:
        return part.select(*table.keys, F.struct(*[c for c in log.columns if c != BATCH]).alias(name))

    new = rows(log.where(F.col(BATCH) == delivery), "new")
    old = latest_per_key(log.where(F.col(BATCH) < delivery), table.keys, table.sequence)
    same = reduce(lambda a, z: a & z, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in values])
    return (new.join(rows(old, "old"), table.keys, "left").where(F.col("old").isNull() | ~same)
            .select(*table.keys, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"), "new", "old"))

