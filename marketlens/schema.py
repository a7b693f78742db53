"""Declared schema of the marketplace tables and the rules the loader enforces.

Every table is read with an explicit ``StructType``; nothing is inferred. The rule tables
below (keys, references, required columns, text limits) drive the constraint checks in
``marketlens.operators.constraints`` and the all-or-nothing loader in
``marketlens.plans.ingest``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_DIM = T.DecimalType(8, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("zip_code_prefix", _S),
        ("city", _S),
        ("state", _S),
    ),
    "sellers": _struct(
        ("seller_id", _S),
        ("zip_code_prefix", _S),
        ("city", _S),
        ("state", _S),
    ),
    "products": _struct(
        ("product_id", _S),
        ("category_name", _S),
        ("name_length", T.IntegerType()),
        ("description_length", T.IntegerType()),
        ("photos_qty", T.IntegerType()),
        ("weight_g", _MONEY),
        ("length_cm", _DIM),
        ("height_cm", _DIM),
        ("width_cm", _DIM),
    ),
    "category_translation": _struct(
        ("category_name_portuguese", _S),
        ("category_name_english", _S),
    ),
    "shop_orders": _struct(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("purchase_timestamp", _TS),
        ("approved_at", _TS),
        ("delivered_carrier_at", _TS),
        ("delivered_customer_at", _TS),
        ("estimated_delivery", _TS),
    ),
    "order_items": _struct(
        ("order_id", _S),
        ("order_item_id", T.IntegerType()),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "payments": _struct(
        ("order_id", _S),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", _S),
        ("payment_installments", T.IntegerType()),
        ("payment_value", _MONEY),
    ),
    "reviews": _struct(
        ("review_id", _S),
        ("order_id", _S),
        ("score", T.ByteType()),
        ("comment_title", _S),
        ("comment_message", _S),
        ("creation_date", _TS),
        ("answer_timestamp", _TS),
    ),
}

# Load order: parents before children.
TABLES: tuple[str, ...] = (
    "customers",
    "sellers",
    "products",
    "category_translation",
    "shop_orders",
    "order_items",
    "payments",
    "reviews",
)

# Primary keys; category_translation has none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
)

# Columns declared NOT NULL beyond the keys.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_unique_id",),
    "shop_orders": ("order_status",),
}

# Review score range, inclusive.
SCORE_RANGE: tuple[int, int] = (1, 5)

# Declared text limits in characters (Unicode code points), by column name.
TEXT_LIMITS: dict[str, int] = {
    "customer_id": 40,
    "customer_unique_id": 40,
    "seller_id": 40,
    "product_id": 40,
    "order_id": 40,
    "review_id": 40,
    "zip_code_prefix": 10,
    "city": 60,
    "state": 2,
    "category_name": 80,
    "category_name_portuguese": 80,
    "category_name_english": 80,
    "order_status": 20,
    "payment_type": 20,
}

# Header names of the raw CSV extracts, mapped to the column names above. Headers not
# listed already equal their column name.
CSV_HEADERS: dict[str, dict[str, str]] = {
    "customers": {
        "customer_zip_code_prefix": "zip_code_prefix",
        "customer_city": "city",
        "customer_state": "state",
    },
    "sellers": {
        "seller_zip_code_prefix": "zip_code_prefix",
        "seller_city": "city",
        "seller_state": "state",
    },
    "products": {
        "product_category_name": "category_name",
        "product_name_lenght": "name_length",
        "product_description_lenght": "description_length",
        "product_photos_qty": "photos_qty",
        "product_weight_g": "weight_g",
        "product_length_cm": "length_cm",
        "product_height_cm": "height_cm",
        "product_width_cm": "width_cm",
    },
    "category_translation": {
        "product_category_name": "category_name_portuguese",
        "product_category_name_english": "category_name_english",
    },
    "shop_orders": {
        "order_purchase_timestamp": "purchase_timestamp",
        "order_approved_at": "approved_at",
        "order_delivered_carrier_date": "delivered_carrier_at",
        "order_delivered_customer_date": "delivered_customer_at",
        "order_estimated_delivery_date": "estimated_delivery",
    },
    "order_items": {},
    "payments": {},
    "reviews": {
        "review_score": "score",
        "review_comment_title": "comment_title",
        "review_comment_message": "comment_message",
        "review_creation_date": "creation_date",
        "review_answer_timestamp": "answer_timestamp",
    },
}


def text_columns(table: str) -> list[str]:
    """Columns of ``table`` that carry a declared text limit, in schema order."""
    return [f.name for f in SCHEMAS[table].fields if f.name in TEXT_LIMITS]
