"""Enrichment stage: enriched lines, enriched orders and customer features.

Lines are rolled up to orders before they meet the order table (aggregate
before join), and all order-grain joins share the ``order_id`` key so Spark
keeps one partitioning for them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, days_between, money, pct
from shoplens.operators import first_per_key, with_scalars

CANCELLED = "Cancelled"

ORDER_ITEMS_ENRICHED_COLUMNS = (
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount", "category",
    "sub_category", "brand", "cost_price", "selling_price", "revenue", "discount_amount", "cost",
    "profit", "profit_margin")

ORDERS_ENRICHED_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_status", "shipping_date", "delivery_date",
    "payment_id", "revenue", "cost", "profit", "discount_amount", "item_count", "distinct_products",
    "profit_margin", "order_year", "order_month", "order_month_name", "order_week", "order_day",
    "day_of_week", "year_month", "delivery_days", "payment_method", "payment_status",
    "shipping_method", "shipping_cost", "city", "state", "customer_order_count",
    "customer_order_seq", "is_repeat_customer", "is_first_order")

CUSTOMER_FEATURE_COLUMNS = (
    "customer_id", "customer_name", "email", "gender", "age", "city", "state", "signup_date",
    "order_count", "total_revenue", "total_profit", "first_order_date", "last_order_date",
    "avg_delivery_days", "average_order_value", "is_repeat_customer", "customer_tenure_days")


def margin(profit: Column, revenue: Column) -> Column:
    """profit / revenue at 4 places when revenue > 0 and profit is known, else 0."""
    ok = (revenue > 0) & profit.isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)),
                  F.round(profit.cast("decimal(28,2)") / revenue.cast("decimal(28,2)"), 4)) \
            .otherwise(F.lit(0)).cast("double")


def order_items_enriched(items: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product attributes to each line and compute its money, rounded per line."""
    attrs = products.select("product_id", "category", "sub_category", "brand", "cost_price", "selling_price")
    q, price, disc = F.col("quantity"), F.col("unit_price"), F.col("discount")
    revenue = money(q * price * (F.lit(1) - disc))
    cost = money(q * F.col("cost_price"))
    return (items.join(attrs, "product_id", "left")
            .withColumns({
                "revenue": revenue,
                "discount_amount": money(q * price * disc),
                "cost": cost,
            })
            .withColumn("profit", (F.col("revenue") - F.col("cost")).cast(MONEY))
            .withColumn("profit_margin", margin(F.col("profit"), F.col("revenue")))
            .select(*ORDER_ITEMS_ENRICHED_COLUMNS))


def order_rollup(lines: DataFrame) -> DataFrame:
    """Line totals per order: money sums, units (sum of quantity), distinct products."""
    return lines.groupBy("order_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"), F.sum("discount_amount").alias("discount_amount"),
        F.sum("quantity").alias("item_count"),
        F.count_distinct("product_id").alias("distinct_products"))


def order_calendar(order_date: Column) -> dict[str, Column]:
    """Calendar parts of the order date."""
    return {
        "order_year": F.year(order_date),
        "order_month": F.month(order_date),
        "order_month_name": F.date_format(order_date, "MMM"),
        "order_week": F.weekofyear(order_date),
        "order_day": F.dayofmonth(order_date),
        "day_of_week": F.date_format(order_date, "EEEE"),
        "year_month": F.date_format(order_date, "yyyy-MM"),
    }


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer id with the smallest name, city and state of its rows."""
    return customers.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"), F.min("city").alias("city"),
        F.min("state").alias("state"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Per-customer order count and sequence (cancelled orders included).

    Orders are numbered inside (customer, order day) groups and offset by the
    customer's orders on earlier days. The offsets come from a per-day count
    table whose size per customer is bounded by the calendar, so a reseller
    account with a large share of all orders is split across many day groups
    instead of landing in one task, and the numbering needs no sampled range
    boundaries or materialisation. Undated orders sort after dated ones.
    """
    day = F.col("order_date")
    daily = orders.groupBy("customer_id", "order_date").agg(F.count("*").alias("_day_n"))
    by_day = Window.partitionBy("customer_id").orderBy(day.asc_nulls_last())
    daily = (daily
             .withColumn("_before", F.coalesce(
                 F.sum("_day_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("customer_order_count", F.sum("_day_n").over(Window.partitionBy("customer_id")))
             .drop("_day_n"))
    within_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    numbered = orders.withColumn("_in_day", F.row_number().over(within_day))
    cond = [numbered["customer_id"] == daily["customer_id"], numbered["order_date"].eqNullSafe(daily["order_date"])]
    return (numbered.join(daily, cond, "inner")
            .select(numbered["*"], daily["_before"], daily["customer_order_count"])
            .withColumn("customer_order_seq", (F.col("_before") + F.col("_in_day")).cast("int"))
            .withColumn("customer_order_count", F.col("customer_order_count").cast("bigint"))
            .withColumn("is_repeat_customer", F.col("customer_order_count") > 1)
            .withColumn("is_first_order", F.col("customer_order_seq") == 1)
            .drop("_before", "_in_day"))


#: Columns of enriched orders that need a join or a window, by what they come from.
ORDER_PARTS = {
    "sequence": ("customer_order_count", "customer_order_seq", "is_repeat_customer", "is_first_order"),
    "lines": ("revenue", "cost", "profit", "discount_amount", "item_count", "distinct_products", "profit_margin"),
    "customers": ("city", "state"),
    "payments": ("payment_method", "payment_status"),
    "shipping": ("shipping_method", "shipping_cost"),
}


def orders_enriched(orders: DataFrame, lines: DataFrame, customers: DataFrame, payments: DataFrame, shipping: DataFrame,
                    columns: Collection[str] = ORDERS_ENRICHED_COLUMNS, history: DataFrame | None = None) -> DataFrame:
    """One row per cleaned order with ``columns``, in the order of ``ORDERS_ENRICHED_COLUMNS``.

    Only the tables that the columns come from are joined, so a monthly revenue report
    reads neither payments nor shipments. ``history`` are the orders that a customer's
    order sequence counts, where ``orders`` are only some of them.
    """
    if unknown := set(columns) - set(ORDERS_ENRICHED_COLUMNS):
        raise ValueError(f"enriched orders have no {', '.join(sorted(unknown))}")
    needs = {part for part, made in ORDER_PARTS.items() if set(made) & set(columns)}
    found = orders
    if "sequence" in needs:
        found = order_sequence(orders) if history is None else orders.join(
            order_sequence(history.select("order_id", "customer_id", "order_date")).drop("customer_id", "order_date"), "order_id")
    if "customers" in needs:
        found = found.join(customer_dimension(customers).select("customer_id", "city", "state"), "customer_id", "left")
    if "lines" in needs:
        zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in ORDER_PARTS["lines"][:-1]}
        found = found.join(order_rollup(lines), "order_id", "left").withColumns(
            {c: v.cast("bigint" if c in ("item_count", "distinct_products") else MONEY) for c, v in zero.items()})
        found = found.withColumn("profit_margin", margin(F.col("profit"), F.col("revenue")))
    if "payments" in needs:
        found = found.join(first_per_key(payments.select("order_id", "payment_id", "payment_method", "payment_status"),
                                         ["order_id"], "payment_id").drop("payment_id"), "order_id", "left")
    if "shipping" in needs:
        found = found.join(shipping.select("order_id", "shipping_method", "shipping_cost"), "order_id", "left")
    return (found
            .withColumns(order_calendar(F.col("order_date")))
            .withColumn("delivery_days", days_between("delivery_date", "order_date"))
            .select(*(c for c in ORDERS_ENRICHED_COLUMNS if c in columns)))


def valid_orders(orders_enriched_df: DataFrame) -> DataFrame:
    """Orders that count as sales: every status but Cancelled."""
    return orders_enriched_df.where(F.col("order_status") != CANCELLED)


def valid_lines(lines: DataFrame, orders_enriched_df: DataFrame) -> DataFrame:
    """Lines of valid orders (a semi-join on order id)."""
    return lines.join(valid_orders(orders_enriched_df).select("order_id"), "order_id", "left_semi")


def customer_features(orders_enriched_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Per registered customer row: valid-order totals, dates, order value, tenure."""
    per_customer = valid_orders(orders_enriched_df).groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"))
    per_customer = per_customer.withColumn(
        "average_order_value", money(F.try_divide(F.col("total_revenue"), F.col("order_count"))))
    joined = customers.join(per_customer, "customer_id", "left")
    active = F.col("order_count").isNotNull()
    zero = F.lit(0).cast(MONEY)
    return (joined
            .withColumn("customer_tenure_days",
                        F.when(active, days_between("last_order_date", "first_order_date"))
                         .otherwise(F.lit(0)).cast("int"))
            .withColumn("order_count", F.coalesce("order_count", F.lit(0)).cast("bigint"))
            .withColumn("total_revenue", F.coalesce("total_revenue", zero).cast(MONEY))
            .withColumn("total_profit", F.coalesce("total_profit", zero).cast(MONEY))
            .withColumn("average_order_value", F.coalesce("average_order_value", zero).cast(MONEY))
            .withColumn("is_repeat_customer", F.col("order_count") > 1)
            .select(*CUSTOMER_FEATURE_COLUMNS))


def feature_summary(orders_enriched_df: DataFrame, features: DataFrame) -> DataFrame:
    """Headline revenue, profit and margin, and the repeat rate over all and over active customers."""
    totals = valid_orders(orders_enriched_df).agg(
        F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit"))
    people = features.agg(
        F.count_distinct("customer_id").alias("_all"),
        F.count_distinct(F.when(F.col("order_count") > 0, F.col("customer_id"))).alias("_active"),
        F.count_distinct(F.when(F.col("is_repeat_customer"), F.col("customer_id"))).alias("_repeat"))
    return with_scalars(totals, people).select(
        F.round(F.coalesce("_rev", F.lit(0)), 2).cast("double").alias("total_revenue"),
        F.round(F.coalesce("_profit", F.lit(0)), 2).cast("double").alias("total_profit"),
        pct("_profit", "_rev").alias("profit_margin_pct"),
        pct("_repeat", "_all").alias("repeat_rate_all_pct"),
        pct("_repeat", "_active").alias("repeat_rate_active_pct"))
