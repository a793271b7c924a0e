"""Retention of personal data: who is inactive, and rows without what identifies a buyer.

A buyer is a ``customer_unique_id``; the ``customer_id`` of a single order and the state
are kept, so sales still add up after an erasure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.operators.quality import RECORD_FORMAT
from starflow.sources.landing import landing_schema
from starflow.sources.layouts import UNREADABLE

PERSONAL = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_email", UNREADABLE)

# Marks stored rows whose personal data was erased.
ERASED = "_erased"

ERASED_CUSTOMERS_DDL = "customer_id STRING, person STRING"


def person_hash(unique_id: Column) -> Column:
    """A buyer's mark in the list of erased ones, which must not name them."""
    return F.coalesce(F.sha2(unique_id, 256), F.lit(""))


def inactive_customers(customers: DataFrame, orders: DataFrame, days: int = 730) -> DataFrame:
    """``customer_id`` and ``customer_unique_id`` of buyers without a recent purchase.

    A buyer is inactive whose latest purchase is more than ``days`` before the latest of all.  A
    customer row without ``customer_unique_id`` is judged by its own purchases; without a dated
    purchase nobody is inactive.  A buyer's orders are reduced to one date per customer first, so one
    with very many costs no more than others.
    """
    bought = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("last"))
    rows = customers.select("customer_id", "customer_unique_id").distinct().join(bought, "customer_id", "left")
    persons = (rows.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id")
               .agg(F.max("last").alias("person_last")))
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    last = F.when(F.col("customer_unique_id").isNull(), F.col("last")).otherwise(F.col("person_last"))
    old = F.unix_micros("latest") - F.unix_micros(last) > days * 86_400 * 1_000_000
    return (rows.join(persons, "customer_unique_id", "left").crossJoin(F.broadcast(latest)).where(old)
            .select("customer_id", "customer_unique_id"))


def erase_customers(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Customer rows; those on the list ``erased`` lose their personal data and are marked."""
    listed = erased.select(F.col("customer_id").alias("_id"), F.col("person").alias("_person"),
                           F.lit(True).alias("_listed")).distinct()
    on = (F.col("customer_id") == F.col("_id")) & (person_hash(F.col("customer_unique_id")) == F.col("_person"))
    gone = F.coalesce("_listed", F.lit(False))
    columns = [c for c in customers.columns if c != ERASED]
    return customers.drop(ERASED).join(listed, on, "left").select(
        *[F.when(~gone, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in columns], gone.alias(ERASED))


def erase_records(rejected: DataFrame, erased: DataFrame) -> DataFrame:
    """Quarantined customer rows; those of buyers on the list lose the personal data in their ``record``."""
    persons = erased.where("person <> ''").select(F.col("person").alias("_person"), F.lit(True).alias("_listed")).distinct()
    schema = landing_schema("customers")
    row = F.from_json("record", schema, RECORD_FORMAT)
    columns = [c for c in rejected.columns if c != ERASED]
    joined = (rejected.drop(ERASED).withColumn("_row", row)
              .join(persons, person_hash(F.col("_row.customer_unique_id")) == F.col("_person"), "left"))
    clean = F.struct(*[(F.lit(None).cast(f.dataType) if f.name in PERSONAL else F.col(f"_row.{f.name}")).alias(f.name)
                       for f in schema.fields])
    gone = F.coalesce("_listed", F.lit(False))
    return joined.withColumn("record", F.when(gone, F.to_json(clean, RECORD_FORMAT)).otherwise(F.col("record"))
                             ).select(*columns, gone.alias(ERASED))
