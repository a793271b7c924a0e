"""Bronze layer: validated raw ingestion.

A bronze table is its landing table with every column unchanged, plus
``ingest_at`` -- one processing-time stamp per delivery -- keeping only rows
that pass every named rule of :mod:`starflow.plans.rules`.  Repeated rows stay
repeated.  The transformation is narrow (no shuffle); in a stream Spark
evaluates ``current_timestamp()`` once per micro-batch, which gives exactly one
stamp per delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.operators.quality import Rules, expect_all_or_drop, rejected_rows, rule_metrics
from starflow.plans.rules import BRONZE_RULES
from starflow.sources.landing import ENTITIES, landing_table_name

# Stored table name of each entity in bronze, silver (and the quarantine).
TABLE_NAMES = {
    "customers": "customers",
    "geolocation": "geolocation",
    "orders": "orders",
    "order_items": "order_items",
    "order_reviews": "order_review",
    "payments": "payments",
    "products": "products",
    "product_category": "product_category",
    "sellers": "sellers",
}


def stamp(df: DataFrame, clock: Column | None = None, name: str = "ingest_at") -> DataFrame:
    """Append the processing time as ``name`` (one value per query or micro-batch)."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def bronze(df: DataFrame, entity: str, clock: Column | None = None, rules: Rules | None = None) -> DataFrame:
    """Landing rows of ``entity`` that pass every rule, stamped with ``ingest_at``."""
    return stamp(expect_all_or_drop(df, BRONZE_RULES[entity] if rules is None else rules), clock)


def bronze_metrics(df: DataFrame, entity: str, rules: Rules | None = None) -> DataFrame:
    """Per-rule passed and failed counts of one landing table (or delivery)."""
    return rule_metrics(df, BRONZE_RULES[entity] if rules is None else rules, landing_table_name(entity))


def bronze_rejects(df: DataFrame, entity: str, rules: Rules | None = None) -> DataFrame:
    """Landing rows that bronze drops, with the names of all the rules they broke."""
    return rejected_rows(df, BRONZE_RULES[entity] if rules is None else rules, landing_table_name(entity))


def all_metrics(landing) -> DataFrame:
    """Per-rule counts over all nine landing tables (one scan of each)."""
    frames = [bronze_metrics(landing[e], e) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_rejects(landing) -> DataFrame:
    frames = [bronze_rejects(landing[e], e) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- Reference SQL (DuckDB, over the landing views) ---------------------------

QUALITY_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{landing_table_name(e)}' AS table_name, '{name}' AS rule_name, "
    f"count(*) FILTER (WHERE coalesce({sql}, false)) AS passed_rows, "
    f"count(*) FILTER (WHERE NOT coalesce({sql}, false)) AS failed_rows FROM landing_{e}"
    for e in ENTITIES for name, sql in BRONZE_RULES[e].items())


def _rejected_rule_sql(entity: str) -> str:
    from starflow.sources.landing import LANDING_DDL
    rules = BRONZE_RULES[entity]
    first = LANDING_DDL[entity].split()[0]
    flags = ", ".join(f"CASE WHEN NOT coalesce({sql}, false) THEN '{name}' END"
                      for name, sql in rules.items())
    passes = " AND ".join(f"coalesce({sql}, false)" for sql in rules.values())
    return (f"SELECT '{landing_table_name(entity)}' AS table_name, CAST({first} AS VARCHAR) AS row_key, "
            f"list_filter([{flags}], lambda x: x IS NOT NULL) AS failed_rules "
            f"FROM landing_{entity} WHERE NOT ({passes})")


# The quarantine without its ``record`` column (whose JSON formatting is free).
REJECTED_ROW_RULES_SQL = "\nUNION ALL\n".join(_rejected_rule_sql(e) for e in ENTITIES)
