"""Data quality checks on raw and cleaned tables.

Each check is a query whose rows are the problems it finds, so a clean
table gives an empty result (or zero counts). Keys are tested with
``left_anti`` joins; profiles are one aggregate per table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, money, parse_date, round_out, safe_ratio
from shoplens.operators import with_scalars
from shoplens.plans.rfm import SEGMENT_ORDER

RAW_KEYS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("shop_orders", "order_id"),
    ("payments", "payment_id"),
    ("shipping", "shipping_id"),
    ("reviews", "review_id"),
)

DISTINCT_VALUE_COLUMNS = (
    ("shop_orders", "order_status"),
    ("payments", "payment_method"),
    ("shipping", "shipping_method"),
    ("products", "category"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def dq_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in each raw table."""
    return _union([df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in raw.items()])


def dq_required_columns(spark, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Required columns missing from each raw export (no rows when every export is complete).

    Reads only the file schemas, never the rows.
    """
    from shoplens.sources.raw import RAW_TABLES, missing_columns
    from shoplens.sources.schemas import REQUIRED_COLUMNS

    rows = []
    for name in RAW_TABLES:
        path = f"{raw_dir.rstrip('/')}/{name}.{fmt}"
        header = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.parquet(path)
        rows += [(name, c) for c in missing_columns(header, REQUIRED_COLUMNS[name])]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values occurring more than once, with their row counts."""
    return (df.groupBy(key).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    "occurrences"))


def dq_duplicate_keys(raw: Mapping[str, DataFrame], clean_customers: DataFrame) -> DataFrame:
    frames = [duplicate_keys(raw[t], k, t) for t, k in RAW_KEYS]
    frames.append(duplicate_keys(clean_customers, "customer_id", "customers_clean"))
    return _union(frames)


def dq_orphan_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    o = orders.select(F.col("order_id").alias("_oid")).distinct().withColumn("_has_order", F.lit(True))
    p = products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_has_product", F.lit(True))
    tagged = (items.select("order_item_id", "order_id", "product_id")
              .join(o, F.col("order_id") == F.col("_oid"), "left")
              .join(p, F.col("product_id") == F.col("_pid"), "left"))
    no_order, no_product = F.col("_has_order").isNull(), F.col("_has_product").isNull()
    missing = (F.when(no_order & no_product, "both").when(no_order, "order").when(no_product, "product"))
    return (tagged.where(no_order | no_product)
            .select("order_item_id", "order_id", "product_id", missing.alias("missing")))


def dq_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (orders.select("order_id", "customer_id")
            .join(customers.select("customer_id"), "customer_id", "left_anti")
            .select("order_id", "customer_id").distinct())


def dq_bad_lines(items: DataFrame) -> DataFrame:
    price = F.col("unit_price").cast(MONEY)
    disc = F.col("discount").cast("decimal(10,4)")
    revenue = money(F.col("quantity") * price * (F.lit(1) - disc))
    flagged = items.withColumn("revenue", revenue).where(
        F.coalesce(F.col("quantity") <= 0, F.lit(False)) | F.coalesce(F.col("revenue") < 0, F.lit(False)))
    return flagged.select("order_item_id", "quantity", "unit_price", "discount",
                          F.col("revenue").cast("double"))


def dq_delivery_before_order(orders: DataFrame) -> DataFrame:
    parsed = orders.select("order_id", parse_date("order_date").alias("order_date"),
                           parse_date("delivery_date").alias("delivery_date"))
    return parsed.where(F.col("delivery_date") < F.col("order_date")).distinct()


def dq_null_counts(customers: DataFrame) -> DataFrame:
    return customers.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}")
                           for c in ("customer_name", "email", "city")])


def dq_rating_range(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5))
            .select("review_id", "rating").distinct())


def dq_price_below_cost(products: DataFrame) -> DataFrame:
    return (products.where(F.col("selling_price") <= F.col("cost_price"))
            .select("product_id", "ingest_seq", "product_name", "cost_price", "selling_price"))


def dq_distinct_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    frames = [raw[t].groupBy(F.col(c).alias("value")).agg(F.count("*").alias("rows"))
              .select(F.lit(c).alias("column_name"), "value", "rows")
              for t, c in DISTINCT_VALUE_COLUMNS]
    return _union(frames)


def dq_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in raw.items():
        first = df.columns[0]
        nulls = sum(F.count_if(F.col(c).isNull()) for c in df.columns)
        frames.append(df.agg(F.count("*").alias("rows"),
                             (F.count("*") - F.count_distinct(F.col(first))
                              - F.max(F.when(F.col(first).isNull(), 1).otherwise(0))).alias("duplicate_pk"),
                             nulls.alias("total_nulls"))
                      .select(F.lit(name).alias("table_name"), "rows",
                              F.col("duplicate_pk").cast("bigint"), F.col("total_nulls").cast("bigint")))
    return _union(frames)


def dq_value_rules(orders_enriched: DataFrame, items: DataFrame, customers: DataFrame, rfm: DataFrame,
                   age_range=(13, 100), score_range=(1, 5),
                   date_range=("2020-01-01", "2030-01-01")) -> DataFrame:
    """Violation counts of the value rules; one scan per table."""
    def viol(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    s_lo, s_hi = score_range
    scores_bad = None
    for c in ("R_score", "F_score", "M_score"):
        bad = ~F.col(c).between(s_lo, s_hi)
        scores_bad = bad if scores_bad is None else (scores_bad | bad)
    d_lo, d_hi = (F.to_date(F.lit(d)) for d in date_range)
    orders_rules = orders_enriched.agg(
        viol(F.col("revenue") < 0).alias("revenue_non_negative"),
        F.count_if(F.col("order_date").isNull()).alias("order_date_present"),
        viol(~F.col("order_date").between(d_lo, d_hi)).alias("order_date_in_range"))
    items_rules = items.agg(viol(F.col("quantity") <= 0).alias("quantity_positive"))
    cust_rules = customers.agg(viol(~F.col("age").between(*age_range)).alias("age_in_range"))
    rfm_rules = rfm.agg(viol(scores_bad).alias("scores_in_range"),
                        viol(~F.col("segment").isin(*SEGMENT_ORDER)).alias("known_segment"))

    def long(df):
        stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        return df.select(F.expr(f"stack({len(df.columns)}, {stack}) as (rule, violations)"))

    order = ["revenue_non_negative", "quantity_positive", "age_in_range", "scores_in_range",
             "known_segment", "order_date_present", "order_date_in_range"]
    out = _union([long(orders_rules), long(items_rules), long(cust_rules), long(rfm_rules)])
    return out.select("rule", F.col("violations").cast("bigint")).orderBy(
        F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule")))


def reconcile_line_formulas(lines: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Lines whose stored revenue or profit differs from the unrounded formula by more than ``tolerance``."""
    q, price, disc = F.col("quantity"), F.col("unit_price"), F.col("discount")
    expected_revenue = q * price * (F.lit(1) - disc)
    expected_profit = F.col("revenue") - q * F.col("cost_price")
    tol = F.lit(str(tolerance)).cast("decimal(10,4)")
    with_expected = lines.select("order_item_id", "revenue", "profit",
                                 expected_revenue.alias("_er"), expected_profit.alias("_ep"))
    bad = (F.coalesce(F.abs(F.col("revenue") - F.col("_er")) > tol, F.lit(False))
           | F.coalesce(F.abs(F.col("profit") - F.col("_ep")) > tol, F.lit(False)))
    return with_expected.where(bad).select(
        "order_item_id", F.col("revenue").cast("double"), F.col("_er").cast("double").alias("expected_revenue"),
        F.col("profit").cast("double"), F.col("_ep").cast("double").alias("expected_profit"))


def reconcile_order_revenue(orders_enriched: DataFrame, lines: DataFrame, tolerance: float = 0.05) -> DataFrame:
    line_totals = lines.groupBy("order_id").agg(F.sum("revenue").alias("_lines"))
    joined = orders_enriched.select("order_id", "revenue").join(line_totals, "order_id")
    tol = F.lit(str(tolerance)).cast("decimal(10,4)")
    return (joined.where(F.coalesce(F.abs(F.col("revenue") - F.col("_lines")) > tol, F.lit(False)))
            .select("order_id", F.col("revenue").cast("double"), F.col("_lines").cast("double").alias("line_revenue")))


def dataset_statistics(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Ordering customers, order date range, categories and lines per order of the cleaned tables."""
    o = orders.agg(F.count_distinct("customer_id").alias("ordering_customers"),
                   F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                   F.count("*").alias("_orders"))
    i = items.agg(F.count("*").alias("_lines"))
    p = products.agg(F.count_distinct("category").alias("categories"))
    return with_scalars(with_scalars(o, i), p).select(
        "ordering_customers", "first_order_date", "last_order_date", "categories",
        round_out(safe_ratio("_lines", "_orders")).alias("items_per_order"))
