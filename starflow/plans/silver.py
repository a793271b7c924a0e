"""Silver layer: cleaned current tables, one row per business key.

Each entity has a cleaning step (filters, case normalisation, derived columns,
projection to a declared schema) and a type 1 merge by ``ingest_at``: the row
of the latest delivery replaces the whole row of its key.  The cleaning step
is narrow; the merge is one keyed reduction (see
:func:`starflow.operators.keyed.latest_per_key`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.functions.columns import grams_to_kg, line_total, score_band, upper_case, volume_cm3
from starflow.operators.keyed import bookkeeping, latest_per_key
from starflow.operators.quality import filter_not_null

SEQUENCE = "ingest_at"


@dataclass(frozen=True)
class SilverSpec:
    entity: str
    table: str
    keys: tuple[str, ...]
    ddl: str
    clean: Callable[[DataFrame, Column | None], DataFrame]
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """Column names in declared order (the DDL is a flat ``name TYPE`` list)."""
        return [part.split()[0] for part in self.ddl.split(",")]


def enforce_schema(df: DataFrame, ddl: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Project to a declared schema: columns in order, cast to their types.

    A NULL in a required column raises an error instead of being stored.
    Bookkeeping columns stay.
    """
    cols = []
    for field in StructType.fromDDL(ddl).fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {field.name}"))
                       ).otherwise(c).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols, *bookkeeping(df))


def _customers(df: DataFrame, clock=None) -> DataFrame:
    return filter_not_null(df, "customer_id")


def _geolocation(df: DataFrame, clock=None) -> DataFrame:
    # The zip map is restamped with the silver run's own processing time, so a later
    # row of one delivery must win before all get the same stamp.
    return (latest_per_key(df, ["geolocation_zip_code_prefix", *bookkeeping(df)], SEQUENCE)
            .withColumn("ingest_at", clock if clock is not None else F.current_timestamp()))


def _orders(df: DataFrame, clock=None) -> DataFrame:
    return filter_not_null(df, "order_id").withColumn("order_status", upper_case("order_status"))


def _order_items(df: DataFrame, clock=None) -> DataFrame:
    return df.withColumn("total_price", line_total("price", "freight_value"))


def _order_reviews(df: DataFrame, clock=None) -> DataFrame:
    return filter_not_null(df, "review_id").withColumn("rating", score_band("review_score"))


def _payments(df: DataFrame, clock=None) -> DataFrame:
    return (filter_not_null(df, "order_id")
            .withColumn("payment_type", upper_case("payment_type"))
            .withColumn("total_amount",
                        F.col("payment_installments") * F.col("payment_value")))


def _products(df: DataFrame, clock=None) -> DataFrame:
    return (filter_not_null(df, "product_id", "product_category_name")
            .withColumn("product_category_name", upper_case("product_category_name"))
            .withColumn("product_volume_cm3", volume_cm3(
                "product_length_cm", "product_height_cm", "product_width_cm"))
            # Kilograms come from the grams as landed, before the BIGINT cast.
            .withColumn("product_weight_kg", grams_to_kg("product_weight_g"))
            .withColumnsRenamed({"product_name_lenght": "product_name_length",
                                 "product_description_lenght": "product_description_length"}))


def _product_category(df: DataFrame, clock=None) -> DataFrame:
    return (filter_not_null(df, "product_category_name", "product_category_name_english",
                            "ingest_at")
            .withColumn("product_category_name", upper_case("product_category_name"))
            .withColumn("product_category_name_english",
                        upper_case("product_category_name_english")))


def _sellers(df: DataFrame, clock=None) -> DataFrame:
    return (filter_not_null(df, "seller_id")
            .where(F.col("seller_zip_code_prefix") > 0)
            .withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("bigint"))
            .withColumn("seller_city", upper_case("seller_city")))


SILVER: dict[str, SilverSpec] = {s.entity: s for s in (
    SilverSpec("customers", "customers", ("customer_id",),
               "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix BIGINT, "
               "customer_city STRING, customer_state STRING, ingest_at TIMESTAMP",
               _customers),
    SilverSpec("geolocation", "geolocation", ("geolocation_zip_code_prefix",),
               "geolocation_zip_code_prefix BIGINT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
               "geolocation_city STRING, geolocation_state STRING, ingest_at TIMESTAMP",
               _geolocation, required=("ingest_at",)),
    SilverSpec("orders", "orders", ("order_id",),
               "order_id STRING, customer_id STRING, order_status STRING, "
               "order_purchase_timestamp TIMESTAMP, order_approved_at TIMESTAMP, "
               "order_delivered_carrier_date TIMESTAMP, order_delivered_customer_date TIMESTAMP, "
               "order_estimated_delivery_date TIMESTAMP, ingest_at TIMESTAMP",
               _orders),
    SilverSpec("order_items", "order_items", ("order_id", "order_item_id"),
               "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, "
               "shipping_limit_date TIMESTAMP, price DOUBLE, freight_value DOUBLE, "
               "total_price DOUBLE, ingest_at TIMESTAMP",
               _order_items),
    SilverSpec("order_reviews", "order_review", ("review_id",),
               "review_id STRING, order_id STRING, review_score BIGINT, rating STRING, "
               "review_comment_message STRING, review_creation_date TIMESTAMP, "
               "review_answer_timestamp TIMESTAMP, ingest_at TIMESTAMP",
               _order_reviews),
    SilverSpec("payments", "payments", ("order_id",),
               "order_id STRING, payment_sequential BIGINT, payment_type STRING, "
               "payment_installments BIGINT, payment_value DOUBLE, total_amount DOUBLE, "
               "ingest_at TIMESTAMP",
               _payments),
    SilverSpec("products", "products", ("product_id",),
               "product_id STRING, product_category_name STRING, product_name_length BIGINT, "
               "product_description_length BIGINT, product_photos_qty BIGINT, "
               "product_weight_g BIGINT, product_weight_kg DOUBLE, product_length_cm BIGINT, "
               "product_height_cm BIGINT, product_width_cm BIGINT, product_volume_cm3 BIGINT, "
               "ingest_at TIMESTAMP",
               _products),
    SilverSpec("product_category", "product_category",
               ("product_category_name", "product_category_name_english"),
               "product_category_name STRING, product_category_name_english STRING, "
               "ingest_at TIMESTAMP",
               _product_category),
    SilverSpec("sellers", "sellers", ("seller_id",),
               "seller_id STRING, seller_zip_code_prefix BIGINT, seller_city STRING, "
               "seller_state STRING, ingest_at TIMESTAMP",
               _sellers),
)}


def clean(bronze_df: DataFrame, entity: str, clock: Column | None = None) -> DataFrame:
    """Cleaning step of ``entity``: bronze rows projected to the silver schema."""
    spec = SILVER[entity]
    return enforce_schema(spec.clean(bronze_df, clock), spec.ddl, spec.required)


def merge_latest(cleaned: DataFrame, entity: str) -> DataFrame:
    """Type 1 merge of cleaned rows: the latest ``ingest_at`` wins per key."""
    spec = SILVER[entity]
    return latest_per_key(cleaned, spec.keys, SEQUENCE)


def silver(bronze_df: DataFrame, entity: str, clock: Column | None = None) -> DataFrame:
    """Current silver table of ``entity`` from its bronze rows."""
    return merge_latest(clean(bronze_df, entity, clock), entity)


# -- Reference SQL ------------------------------------------------------------
# DuckDB text of each current silver table without ``ingest_at`` (one delivery,
# so every row shares it), over views named like the landing tables.  Ties are
# broken exactly as :func:`merge_latest` breaks them: remaining columns in
# schema order, descending, NULLs last.  Tests compare the Spark tables and the
# reports built on them with these.

_REFERENCE_SELECT = {
    "customers": "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, "
                 "customer_state",
    "geolocation": "geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, "
                   "geolocation_city, geolocation_state",
    "orders": "order_id, customer_id, upper(order_status) AS order_status, "
              "order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, "
              "order_delivered_customer_date, order_estimated_delivery_date",
    "order_items": "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, "
                   "freight_value, price + freight_value AS total_price",
    "order_reviews": "review_id, order_id, review_score, CASE WHEN review_score > 4 THEN 'Excellent' "
                     "WHEN review_score > 3 THEN 'Good' WHEN review_score > 2 THEN 'Average' "
                     "WHEN review_score > 1 THEN 'Poor' ELSE 'Very Poor' END AS rating, "
                     "review_comment_message, review_creation_date, review_answer_timestamp",
    "payments": "order_id, payment_sequential, upper(payment_type) AS payment_type, "
                "payment_installments, payment_value, "
                "payment_installments * payment_value AS total_amount",
    "products": "product_id, upper(product_category_name) AS product_category_name, "
                "product_name_lenght AS product_name_length, "
                "product_description_lenght AS product_description_length, product_photos_qty, "
                "product_weight_g, product_weight_g / 1000 AS product_weight_kg, "
                "product_length_cm, product_height_cm, product_width_cm, "
                "product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3",
    "product_category": "upper(product_category_name) AS product_category_name, "
                        "upper(product_category_name_english) AS product_category_name_english",
    "sellers": "seller_id, seller_zip_code_prefix, upper(seller_city) AS seller_city, seller_state",
}

_REFERENCE_WHERE = {"sellers": "seller_zip_code_prefix > 0"}


def _reference_sql(entity: str) -> str:
    from starflow.plans.rules import BRONZE_RULES
    spec = SILVER[entity]
    rules = " AND ".join(f"coalesce({sql}, false)" for sql in BRONZE_RULES[entity].values())
    where = rules + "".join(f" AND {k} IS NOT NULL" for k in spec.keys)
    if entity in _REFERENCE_WHERE:
        where += f" AND {_REFERENCE_WHERE[entity]}"
    rest = [c for c in spec.columns if c not in spec.keys and c != SEQUENCE]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest) or "1"
    keys = ", ".join(spec.keys)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY {order}) AS _rn FROM (SELECT {_REFERENCE_SELECT[entity]} "
            f"FROM landing_{entity} WHERE {where})) WHERE _rn = 1")


SILVER_REFERENCE_SQL: dict[str, str] = {e: _reference_sql(e) for e in SILVER}


def with_silver(*entities: str) -> str:
    """``WITH silver_<entity> AS (...)`` clauses for reference SQL of reports."""
    return "WITH " + ",\n".join(f"silver_{e} AS ({SILVER_REFERENCE_SQL[e]})" for e in entities) + "\n"
