"""The 35 named bronze rules of the marketplace model, per landing entity.

Each rule is a SQL predicate; a row is kept in bronze only when every rule of
its table is TRUE.  Names and their order are part of the published quality
reports (per-rule counts and the quarantine's list of broken rules), so they
are stated here exactly, including the historical spelling ``englist``.
"""

from __future__ import annotations


def _required(*columns: str) -> dict[str, str]:
    return {f"{c}_not_null": f"{c} IS NOT NULL" for c in columns}


BRONZE_RULES: dict[str, dict[str, str]] = {
    "customers": _required("customer_id"),
    # Zip map rules are named by the bare column names.
    "geolocation": {
        c: f"{c} IS NOT NULL" for c in (
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
            "geolocation_city", "geolocation_state")
    },
    "orders": _required(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": {
        **_required("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date"),
        "price_not_null": "price IS NOT NULL AND price > 0",
        "freight_value_not_null": "freight_value IS NOT NULL AND freight_value >= 0",
    },
    "order_reviews": _required("review_id", "order_id"),
    "payments": {
        **_required("order_id", "payment_sequential", "payment_installments"),
        "payment_value_positive": "payment_value > 0",
    },
    "products": _required("product_id", "product_category_name"),
    "product_category": {
        "product_category_name_not_null": "product_category_name IS NOT NULL",
        "product_category_name_englist_not_null": "product_category_name_english IS NOT NULL",
    },
    "sellers": _required("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
}

# Rules of the typed payment feed: every parsed field present, value positive.
PAYMENT_FEED_RULES = {
    **_required("order_id", "payment_sequential", "payment_type", "payment_installments"),
    "payment_value_positive": "payment_value IS NOT NULL AND payment_value > 0",
}
