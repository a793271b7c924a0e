"""Named data-quality rules: enforcement, per-rule counts and quarantine.

A rule set is an ordered ``{name: sql_predicate}`` mapping.  A row passes a
rule only when the predicate is TRUE; FALSE and NULL both fail, as in a SQL
``WHERE``.  All three operators are single narrow passes (a filter, or one
aggregate with partial aggregation), so they scale with the input and never
shuffle more than one row per task for the counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]

# How a rejected row is kept as JSON: every column, timestamps to the microsecond.
RECORD_FORMAT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def rule_passes(sql: str) -> Column:
    """TRUE when the predicate holds; a NULL result counts as failed."""
    return F.coalesce(F.expr(sql), F.lit(False))


def all_rules_pass(rules: Rules) -> Column:
    cond = F.lit(True)
    for sql in rules.values():
        cond = cond & rule_passes(sql)
    return cond


def expect_all_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that satisfy every rule; drop the rest unchanged."""
    if not rules:
        return df
    return df.where(all_rules_pass(rules))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows missing any of ``columns`` (NaN is a value and is kept)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def failed_rule_names(rules: Rules) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.filter(
        F.array(*[F.when(~rule_passes(sql), F.lit(name)) for name, sql in rules.items()]),
        lambda x: x.isNotNull())


def rule_metrics(df: DataFrame, rules: Rules, table_name: str) -> DataFrame:
    """Passed and failed row counts per rule, each rule judged on every row.

    One aggregate computes all counts in a single scan; the wide result is
    turned into one row per rule with ``stack``.
    """
    total = F.count(F.lit(1)).alias("_rows")
    passed = [F.count_if(rule_passes(sql)).alias(f"_p{i}") for i, sql in enumerate(rules.values())]
    wide = df.agg(total, *passed)
    pairs = ", ".join(f"'{name}', _p{i}" for i, name in enumerate(rules))
    long = wide.selectExpr("_rows", f"stack({len(rules)}, {pairs}) AS (rule_name, passed_rows)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("rule_name"),
        F.col("passed_rows").cast("bigint").alias("passed_rows"),
        (F.col("_rows") - F.col("passed_rows")).cast("bigint").alias("failed_rows"),
    )


def rejected_rows(df: DataFrame, rules: Rules, table_name: str) -> DataFrame:
    """Every row that breaks at least one rule, with the names of all it broke.

    ``row_key`` is the row's first column as text; ``record`` is the whole row
    as a JSON object in which NULL values are written as ``null``.
    """
    first = df.columns[0]
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), RECORD_FORMAT)
    return df.where(~all_rules_pass(rules)).select(
        F.lit(table_name).alias("table_name"),
        F.col(first).cast("string").alias("row_key"),
        failed_rule_names(rules).alias("failed_rules"),
        record.alias("record"),
    )
