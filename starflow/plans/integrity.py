"""Data-integrity reports over the landing tables.

Each report is one or two aggregations per table; per-table results are tiny
(one row per table or relation) and are unioned, never collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.columns import email_valid
from starflow.plans.silver import with_silver
from starflow.sources.landing import landing_table_name

# References between landing tables: (child, column, parent, column).
RELATIONS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "product_category", "product_category_name"),
)

# Key of each landing table: the key its silver table is merged on.
TABLE_KEYS = {
    "customers": ("customer_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_reviews": ("review_id",),
    "payments": ("order_id",),
    "products": ("product_id",),
    "product_category": ("product_category_name", "product_category_name_english"),
    "sellers": ("seller_id",),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reference_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                    relation: str) -> DataFrame:
    """Child rows, NULL references and dangling references of one relation.

    The parent side is reduced to its distinct values before the join, so the
    join never multiplies child rows.
    """
    values = parent.select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull()) \
        .distinct().withColumn("_found", F.lit(True))
    refs = child.select(F.col(child_col).alias("_ref"))
    joined = refs.join(values, "_ref", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col("_ref").isNull()).alias("null_refs"),
        F.count_if(F.col("_ref").isNotNull() & F.col("_found").isNull()).alias("missing_refs"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "null_refs", "missing_refs")


def orphan_references(landing: Mapping[str, DataFrame]) -> DataFrame:
    return _union([
        reference_check(landing[child], ccol, landing[parent], pcol,
                        f"{child}.{ccol}->{parent}.{pcol}")
        for child, ccol, parent, pcol in RELATIONS])


def duplicate_profile(df: DataFrame, keys: tuple[str, ...], table_name: str) -> DataFrame:
    """Rows, exact repeats, keyed rows, distinct and conflicting keys of one table.

    Two partial aggregations: distinct rows with their multiplicity, then per
    key the number of distinct rows; a final global sum gives one row.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"),
        F.max(keyed.cast("int")).alias("_keyed"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_rows") - F.sum("_variants"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.sum(F.when(F.col("_keyed") == 1, F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("keyed_rows"),
        F.count_if(F.col("_keyed") == 1).alias("distinct_keys"),
        F.count_if((F.col("_keyed") == 1) & (F.col("_variants") >= 2)).alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "exact_repeats", "keyed_rows",
             "distinct_keys", "conflicting_keys")


def repeated_key_report(landing: Mapping[str, DataFrame]) -> DataFrame:
    return _union([duplicate_profile(landing[e], keys, landing_table_name(e))
                   for e, keys in TABLE_KEYS.items()])


def untranslated_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product categories with no translation, and how many products use them."""
    names = categories.select("product_category_name")
    return (products.where(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
            .join(names, "product_category_name", "left_anti"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, SQL type and the table's row count.

    The column list comes from the schema; the count is one aggregate, so
    the table is scanned once without reading any column values.
    """
    cols = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("column_position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields, start=1)])
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.inline(cols), "row_count"
    ).select("table_name", "column_name", "column_position", "data_type", "row_count")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([table_profile(df, name) for name, df in tables.items()])


def validate_emails(customers: DataFrame) -> DataFrame:
    """Each customer's e-mail address with a well-formed flag."""
    return customers.select("customer_id", "customer_email",
                            email_valid("customer_email").alias("email_valid"))


# -- Reference SQL (DuckDB, over the landing views) ---------------------------

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE x.{cc} IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.{cc} IS NOT NULL AND v.ref IS NULL) AS missing_refs
FROM landing_{c} x LEFT JOIN (SELECT DISTINCT {pc} AS ref FROM landing_{p}) v ON v.ref = x.{cc}"""
    for c, cc, p, pc in RELATIONS)

REPEATED_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'landing_{e}' AS table_name, sum(n) AS rows, sum(n) - sum(variants) AS exact_repeats,
       coalesce(sum(n) FILTER (WHERE keyed), 0) AS keyed_rows,
       count(*) FILTER (WHERE keyed) AS distinct_keys,
       count(*) FILTER (WHERE keyed AND variants >= 2) AS conflicting_keys
FROM (SELECT {', '.join(keys)}, sum(n) AS n, count(*) AS variants,
             bool_and({' AND '.join(f'{k} IS NOT NULL' for k in keys)}) AS keyed
      FROM (SELECT *, count(*) AS n FROM landing_{e} GROUP BY ALL)
      GROUP BY {', '.join(keys)})"""
    for e, keys in TABLE_KEYS.items())

UNTRANSLATED_CATEGORIES_SQL = with_silver("products", "product_category") + """
SELECT product_category_name, count(*) AS products FROM silver_products
WHERE product_category_name NOT IN (SELECT product_category_name FROM silver_product_category)
GROUP BY product_category_name
"""

VALIDATE_EMAILS_SQL = """
SELECT customer_id, customer_email,
       coalesce(regexp_full_match(customer_email,
                '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\n?'), false) AS email_valid
FROM landing_customers
"""

_PROFILED = ("customers", "geolocation", "orders", "order_items", "order_reviews", "payments",
             "products", "product_category", "sellers", "payment_feed")

TABLE_PROFILE_SQL = """
WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_position,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN (""" + ", ".join(f"'landing_{t}'" for t in _PROFILED) + """)),
counts AS (""" + "\nUNION ALL ".join(
    f"SELECT 'landing_{t}' AS table_name, count(*) AS row_count FROM landing_{t}" for t in _PROFILED) + """)
SELECT cols.table_name, column_name, column_position, data_type, row_count
FROM cols JOIN counts USING (table_name)
"""
