"""Landing tables: the raw marketplace extracts as the upstream systems deliver them.

Every landing table is read with a declared schema, never an inferred one, so a
batch read and a stream over the same files see the same columns and types, and
no job pays for schema discovery.  Each table is one Parquet path per entity,
``<dir>/landing_<entity>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column layout of each landing table, in stored order.  The ``_lenght``
# spellings are the source system's own column names.
LANDING_DDL = {
    "customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix BIGINT, "
        "customer_city STRING, customer_state STRING, customer_email STRING"),
    "geolocation": (
        "geolocation_zip_code_prefix BIGINT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"),
    "orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP, order_approved_at TIMESTAMP, "
        "order_delivered_carrier_date TIMESTAMP, order_delivered_customer_date TIMESTAMP, "
        "order_estimated_delivery_date TIMESTAMP"),
    "order_items": (
        "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP, price DOUBLE, freight_value DOUBLE"),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score BIGINT, review_comment_message STRING, "
        "review_creation_date TIMESTAMP, review_answer_timestamp TIMESTAMP"),
    "payments": (
        "order_id STRING, payment_sequential BIGINT, payment_type STRING, "
        "payment_installments BIGINT, payment_value DOUBLE"),
    "payment_feed": (
        "order_id STRING, payment_sequential STRING, payment_type STRING, "
        "payment_installments STRING, payment_value STRING"),
    "products": (
        "product_id STRING, product_category_name STRING, product_name_lenght BIGINT, "
        "product_description_lenght BIGINT, product_photos_qty BIGINT, product_weight_g BIGINT, "
        "product_length_cm BIGINT, product_height_cm BIGINT, product_width_cm BIGINT"),
    "product_category": "product_category_name STRING, product_category_name_english STRING",
    "sellers": (
        "seller_id STRING, seller_zip_code_prefix BIGINT, seller_city STRING, seller_state STRING"),
}

# The nine entities that flow through bronze, silver and gold (the payment text
# feed has its own typed ingestion and is not part of the layered model).
ENTITIES = ("customers", "geolocation", "orders", "order_items", "order_reviews",
            "payments", "products", "product_category", "sellers")


def landing_schema(entity: str) -> StructType:
    return StructType.fromDDL(LANDING_DDL[entity])


def landing_table_name(entity: str) -> str:
    return f"landing_{entity}"


def landing_path(base_dir: str, entity: str) -> str:
    return f"{base_dir.rstrip('/')}/landing_{entity}.parquet"


def read_landing(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """Batch read of one landing table with its declared schema."""
    return spark.read.schema(landing_schema(entity)).parquet(landing_path(base_dir, entity))


def stream_landing(spark: SparkSession, path: str, entity: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder; each new file is a new delivery."""
    reader = spark.readStream.schema(landing_schema(entity))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Landing:
    """The landing tables found in one folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, entity: str) -> DataFrame:
        if entity not in self._frames:
            self._frames[entity] = read_landing(self.spark, self.base_dir, entity)
        return self._frames[entity]

    def table(self, entity: str) -> DataFrame:
        return self[entity]
