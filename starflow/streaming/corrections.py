"""Correct what a lake has already taken in, without a full refresh.

* :func:`withdraw` takes back one delivery of a table;
* :func:`repair_lookups` completes gold rows whose lookup rows came late or changed;
* :func:`readmit` takes rows out of quarantine that pass relaxed rules;
* :func:`erase_buyers` removes the personal data of inactive buyers for good.

All of them may be repeated, also after they were stopped half-way.  Run them
while no refresh is running.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.quality import RECORD_FORMAT, all_rules_pass, failed_rule_names
from starflow.plans import gold as gold_layer
from starflow.plans.privacy import (
    ERASED, erase_customers, erase_records, inactive_customers, person_hash)
from starflow.sources.tables import clear_partition, partition_values, path_exists, replace_partitions
from starflow.streaming.refresh import Refresh
from starflow.streaming.tables import BATCH, BUCKET, KeyedTable

WRITTEN = "_written"


def withdraw(refresh: Refresh, entity: str, delivery: int) -> None:
    """Leave every table as if a delivery of ``entity`` had never come.

    Keys that it changed return to their version before it, its versions leave the
    history tables, and later deliveries stay.  Its landing files count as read, so
    later refreshes don't bring it back.  :meth:`Refresh.deliveries` lists the numbers.
    """
    silver = refresh.silver_table(entity)
    _remember_keys(refresh, silver, entity, delivery)
    for path in refresh.landed_paths(entity):
        if str(delivery) in partition_values(refresh.spark, path, BATCH):
            clear_partition(refresh.spark, f"{path}/{BATCH}={delivery}")
    silver.withdraw(delivery)
    for name in refresh.gold_tables:
        if gold_layer.spec(name).driver == entity:
            refresh.gold_table(name).withdraw(delivery)
    repair_lookups(refresh)


def _remember_keys(refresh: Refresh, silver: KeyedTable, entity: str, delivery: int) -> None:
    """Store the keys of a delivery that is about to go, for the rows that looked them up."""
    if not any(entity in g.lookups for g in (*gold_layer.GOLD.values(), *gold_layer.GOLD_VARIANTS.values())):
        return
    path = f"{refresh.lake.withdrawn(entity)}/{BATCH}={delivery}"
    if not path_exists(refresh.spark, f"{path}/_SUCCESS") and silver.exists():
        (silver.read_log().where(F.col(BATCH) == delivery).select(*silver.keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path))


def repair_lookups(refresh: Refresh) -> None:
    """Look up anew all gold rows whose lookup rows were written after them.

    Afterwards gold equals a full refresh, processing times aside.  Rows keep their
    delivery and processing time, so history tables gain no version.
    """
    for name in refresh.gold_tables:
        if gold_layer.spec(name).lookups and refresh.gold_table(name).exists():
            _repair(refresh, name)


def _repair(refresh: Refresh, name: str) -> None:
    g, table = gold_layer.spec(name), refresh.gold_table(name)
    log = table.read_log()
    # When each part of the table was written: a row per delivery and bucket.
    parts = log.groupBy(BATCH, BUCKET).agg(F.min("_metadata.file_modification_time").alias(WRITTEN))
    oldest = parts.agg(F.min(WRITTEN)).first()[0]
    rows = (refresh.silver_table(g.driver).read_log().withColumn(BUCKET, table.bucket())
            .join(parts, [BATCH, BUCKET]))
    keys, stale = [*g.keys, BATCH], []
    for column in {column for column, _ in g.lookups.values()}:
        found = reduce(DataFrame.unionByName, [
            _changes(refresh, entity, key, oldest) for entity, (by, key) in g.lookups.items() if by == column])
        if not found.isEmpty():
            newer = found.groupBy("_key").agg(F.max("_changed").alias("_changed"))
            narrow = rows.select(*keys, WRITTEN, F.col(column).alias("_column"))
            late = (narrow["_column"] == newer["_key"]) & (newer["_changed"] >= narrow[WRITTEN])
            stale.append(narrow.join(newer, late, "left_semi").select(keys))
    if not stale:
        return
    stamps = log.select(*keys, F.col(g.sequence).alias("_stamp"))
    again = (rows.drop(BUCKET, WRITTEN).join(reduce(DataFrame.unionByName, stale), keys, "left_semi")
             .join(stamps, keys))
    table.amend(g.source(again, refresh.lookups(name), F.col("_stamp")).drop("_stamp"))


def _changes(refresh: Refresh, entity: str, key: str, since) -> DataFrame:
    """Lookup keys that were written or withdrawn since a time, and when."""
    changed = F.col("_metadata.file_modification_time")
    silver = refresh.silver_table(entity)
    sources = [silver.read_log()] if silver.exists() else []
    if path_exists(refresh.spark, refresh.lake.withdrawn(entity)):
        sources.append(refresh.spark.read.parquet(refresh.lake.withdrawn(entity)))
    if not sources:
        return refresh.spark.createDataFrame([], silver.schema).select(
            F.col(key).alias("_key"), F.current_timestamp().alias("_changed"))
    return reduce(DataFrame.unionByName, [
        s.where(changed >= F.lit(since)).select(F.col(key).alias("_key"), changed.alias("_changed")) for s in sources])


def readmit(refresh: Refresh, entity: str) -> None:
    """Judge the quarantine of ``entity`` by the rules that ``refresh`` has now, and admit what passes.

    Admitted rows join the delivery that brought them, with its arrival time, so they never replace
    rows of later deliveries.  They flow through silver and gold, and rows that looked for them there
    are completed.  Per-rule counts stay as they were on arrival.
    """
    schema, rules = refresh.landed_schema(entity), refresh.rules[entity]
    held = refresh.quarantine(entity)
    judged = held.withColumn("_row", F.from_json("record", schema, RECORD_FORMAT)).select(*held.columns, "_row.*")
    admitted = judged.where(all_rules_pass(rules))
    deliveries = [r[0] for r in admitted.select(BATCH).distinct().collect()]
    if deliveries:
        here = F.col(BATCH).isin(*deliveries)
        stored = refresh.bronze_rows(entity)
        # Equal rows of a delivery are judged alike, so bronze has an admitted row already only if an
        # earlier run stopped before it left the quarantine.
        record = F.to_json(F.struct(*schema.names), RECORD_FORMAT)
        others, mark = stored.where(here), F.xxhash64(BATCH, record).alias("_mark")
        if not others.select(mark).join(admitted.select(mark).distinct(), "_mark", "left_semi").isEmpty():
            again = admitted.select(BATCH, record.alias("_record")).distinct()
            others = others.withColumn("_record", record).join(again, [BATCH, "_record"], "left_anti")
        columns = [c for c in stored.columns if c != ERASED or entity == "customers"]
        replace_partitions(refresh.spark, refresh.lake.bronze(entity),
                           others.select(columns).unionByName(admitted.select(columns)), (BATCH,))
        left = judged.where(here & ~all_rules_pass(rules)).withColumn("failed_rules", failed_rule_names(rules))
        path = refresh.lake.rejected(entity)
        emptied = set(deliveries) - {r[0] for r in left.select(BATCH).distinct().collect()}
        replace_partitions(refresh.spark, path, left.select(held.columns), (BATCH,))
        for delivery in emptied:
            clear_partition(refresh.spark, f"{path}/{BATCH}={delivery}")
    refresh.run(("silver", "gold"))
    repair_lookups(refresh)


def erase_buyers(refresh: Refresh, days: int = 730) -> None:
    """Erase the personal data of all buyers whose latest purchase is over ``days`` older than the lake's.

    Bronze and quarantined rows are rewritten and flow through silver and gold again, where they
    replace themselves in tables, history and change logs.  Erased customers stay on a list: if one
    is delivered again, a refresh erases the row before storing it.
    """
    customers = refresh.bronze_rows("customers")
    due = inactive_customers(customers, refresh.landed_rows("orders"), days).select(
        "customer_id", person_hash(F.col("customer_unique_id")).alias("person"))
    known = refresh.erased_customers()
    due.join(known, known.columns, "left_anti").write.mode("append").parquet(refresh.lake.erased_customers)
    for path, rows, erase in ((refresh.lake.bronze("customers"), customers, erase_customers),
                              (refresh.lake.rejected("customers"), refresh.quarantine("customers"), erase_records)):
        kept = ~F.coalesce(F.col(ERASED), F.lit(False))
        changed = erase(rows.where(kept), refresh.erased_customers())
        deliveries = [r[0] for r in changed.where(ERASED).select(BATCH).distinct().collect()]
        if deliveries:
            anew = changed.unionByName(rows.where(~kept)).where(F.col(BATCH).isin(*deliveries))
            replace_partitions(refresh.spark, path, anew, (BATCH,))
    refresh.run(("silver", "gold"))
