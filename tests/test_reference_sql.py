"""Every report with a fixed result equals its DuckDB reference SQL at sf0.01.

The landing tables are read as one delivery; the reference SQL rebuilds the
silver tables with the same tie rule, so even tables with conflicting repeated
keys give identical results.
"""

from __future__ import annotations

import pytest

from starflow import jobs
from starflow.plans import bronze, delivery, sellers
from tests.compare import diff_rows, duck, spark_rows


@pytest.mark.parametrize("entity", sorted(
    ["customers", "geolocation", "orders", "order_items", "order_reviews", "payments",
     "products", "product_category", "sellers"]))
def test_silver_tables_match_reference_sql(spark, sf001, entity):
    from starflow.plans.silver import SILVER_REFERENCE_SQL
    from starflow.plans.warehouse import BatchWarehouse
    df = BatchWarehouse(spark, sf001).silver(entity).drop("ingest_at")
    cols, expected = duck(SILVER_REFERENCE_SQL[entity], sf001)
    assert df.columns == cols
    assert diff_rows(spark_rows(df), expected) == []


def test_rejected_rows_match_reference_sql_and_records_parse(spark, sf001):
    import json

    df = jobs.rejected_rows(spark, sf001)
    cols, expected = duck(bronze.REJECTED_ROW_RULES_SQL, sf001)
    assert df.drop("record").columns == cols
    assert diff_rows(spark_rows(df.drop("record")), expected) == []
    for r in df.limit(200).collect():
        record = json.loads(r.record)
        first = next(iter(record.values()))
        assert (None if first is None else str(first)) == r.row_key
