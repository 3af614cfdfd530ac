"""Declared schemas of the raw shop exports (types are never inferred).

Dates arrive as text and are parsed by the cleaning job; age and rating are
doubles because the exports hold integers with gaps.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", LongType()), ("customer_name", StringType()), ("email", StringType()),
        ("gender", StringType()), ("age", DoubleType()), ("city", StringType()),
        ("state", StringType()), ("signup_date", StringType())),
    "products": _schema(
        ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
        ("sub_category", StringType()), ("brand", StringType()), ("cost_price", DoubleType()),
        ("selling_price", DoubleType()), ("ingest_seq", LongType())),
    "shop_orders": _schema(
        ("order_id", LongType()), ("customer_id", LongType()), ("order_date", StringType()),
        ("order_status", StringType()), ("shipping_date", StringType()),
        ("delivery_date", StringType()), ("payment_id", LongType()), ("ingest_seq", LongType()),
        ("loaded_at", TimestampType())),
    "order_items": _schema(
        ("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
        ("quantity", IntegerType()), ("unit_price", DoubleType()), ("discount", DoubleType())),
    "payments": _schema(
        ("payment_id", LongType()), ("order_id", LongType()), ("payment_method", StringType()),
        ("payment_status", StringType()), ("payment_amount", DoubleType()),
        ("ingest_seq", LongType())),
    "shipping": _schema(
        ("shipping_id", LongType()), ("order_id", LongType()), ("shipping_date", StringType()),
        ("delivery_date", StringType()), ("shipping_method", StringType()),
        ("shipping_cost", DoubleType()), ("ingest_seq", LongType())),
    "reviews": _schema(
        ("review_id", LongType()), ("order_id", LongType()), ("customer_id", LongType()),
        ("product_id", LongType()), ("rating", DoubleType()), ("review_date", StringType()),
        ("ingest_seq", LongType())),
}

# Columns a cleaning run cannot do without; a raw file lacking one is rejected.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields) for name, schema in RAW_SCHEMAS.items()
}
