"""Cleaning stage: raw exports to cleaned tables, in dependency order.

Customers and products are cleaned first, then orders (which need cleaned
customers), then the four child tables, whose parent tests use the cleaned
parents. Every key test is a ``left_semi`` join, never a collected key set.
``shoplens.plans.rejected`` tells which raw rows are dropped, and counts what every
rule touched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import DISCOUNT, MONEY, money, parse_date, strip_text, title_case
from shoplens.operators import exact_median, first_per_key, with_scalars
from shoplens.session import shuffle_partitions

UNKNOWN_EMAIL = "unknown@unknown.com"
UNKNOWN_STATUS = "Unknown"
AGE_RANGE = (13, 100)
QUANTITY_RANGE = (1, 50)
DISCOUNT_RANGE = ("0", "0.9")
RATING_RANGE = (1, 5)
PRICE_REPAIR_MARKUP = "1.25"


@dataclass
class Cleaned:
    """A cleaned table plus the intermediate frames its audit counts on."""

    table: DataFrame
    steps: dict[str, DataFrame] = field(default_factory=dict)


def _semi(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return df.join(keys, key, "left_semi").select(*df.columns)


def _customer_ids(customers: DataFrame) -> DataFrame:
    """The ids, to be joined by merging: by the size of their compressed column Spark would broadcast millions."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).hint("merge")


def _median_fill(df: DataFrame, value: str, group_by: list[str], source: DataFrame | None = None,
                 cast_to=MONEY) -> DataFrame:
    """Fill nulls in ``value`` with the exact median of ``source`` rows of the same group.

    Only rows with a null value are joined to the medians, so the large side
    is never shuffled for the fill.
    """
    source = df if source is None else source
    medians = exact_median(source, value, group_by)
    present = df.where(F.col(value).isNotNull())
    missing = df.where(F.col(value).isNull())
    if group_by:
        filled = missing.join(medians, group_by, "left")
    else:
        filled = with_scalars(missing, medians)
    filled = filled.withColumn(value, F.col("_median").cast(cast_to)).drop("_median")
    return present.unionByName(filled.select(*df.columns))


def clean_customers(raw: DataFrame) -> Cleaned:
    """Exact dedup, title-cased city/state/gender, stripped name, parsed signup
    date, repaired age (out of range or null -> floor of the median) and email."""
    distinct = raw.dropDuplicates()
    lo, hi = AGE_RANGE
    age_ok = F.when(F.col("age").between(lo, hi), F.col("age"))
    normalised = distinct.select(
        "customer_id",
        strip_text("customer_name").alias("customer_name"),
        F.coalesce(F.col("email"), F.lit(UNKNOWN_EMAIL)).alias("email"),
        title_case("gender").alias("gender"),
        age_ok.alias("age"),
        title_case("city").alias("city"),
        title_case("state").alias("state"),
        parse_date("signup_date").alias("signup_date"),
    )
    median_age = exact_median(normalised, "age")
    table = (with_scalars(normalised, median_age)
             .withColumn("age", F.coalesce(F.col("age"), F.floor("_median")).cast("int"))
             .drop("_median"))
    return Cleaned(table)


def clean_products(raw: DataFrame) -> Cleaned:
    """First row per id by ingest order, title-cased category labels, stripped
    brand and name, cost filled by category median, impossible prices repaired."""
    kept = first_per_key(raw, ["product_id"], "ingest_seq")
    normalised = kept.select(
        "product_id",
        strip_text("product_name").alias("product_name"),
        title_case("category").alias("category"),
        title_case("sub_category").alias("sub_category"),
        strip_text("brand").alias("brand"),
        F.col("cost_price").cast(MONEY).alias("cost_price"),
        F.col("selling_price").cast(MONEY).alias("selling_price"),
    )
    costed = _median_fill(normalised, "cost_price", ["category"])
    bad_margin = F.col("selling_price") <= F.col("cost_price")
    table = costed.withColumn(
        "selling_price",
        F.when(bad_margin, money(F.col("cost_price") * F.lit(PRICE_REPAIR_MARKUP).cast("decimal(3,2)")))
         .otherwise(F.col("selling_price")))
    return Cleaned(table, {"normalised": normalised, "costed": costed})


def normalise_orders(rows: DataFrame) -> DataFrame:
    """Row-local order cleaning: parsed dates, status text, impossible delivery dates nulled."""
    order_date = parse_date("order_date")
    delivery = parse_date("delivery_date")
    return rows.select(
        "order_id", "customer_id",
        order_date.alias("order_date"),
        title_case(F.coalesce(F.col("order_status"), F.lit(UNKNOWN_STATUS))).alias("order_status"),
        parse_date("shipping_date").alias("shipping_date"),
        F.when(~F.coalesce(delivery < order_date, F.lit(False)), delivery).alias("delivery_date"),
        "payment_id",
    )


def clean_orders(raw: DataFrame, customers: DataFrame) -> Cleaned:
    """First row per order by ingest order, normalised, unknown customers dropped.

    Lines, payments, shipments and reviews meet the orders in the tasks that choose the first
    rows. An explicit number of partitions keeps Spark from merging them into few large tasks.
    """
    known = _customer_ids(customers.select("customer_id").distinct()).withColumn("_known", F.lit(True))
    tested = raw.join(known, "customer_id", "left").select(*raw.columns, "_known")
    dealt = tested.repartition(shuffle_partitions(raw.sparkSession), "order_id")
    table = normalise_orders(first_per_key(dealt, ["order_id"], "ingest_seq").where("_known"))
    return Cleaned(table)


def clean_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame) -> Cleaned:
    """Drop bad quantities, fill prices by product median, bound discounts, drop orphans."""
    lo, hi = QUANTITY_RANGE
    qty_ok = raw.where(F.col("quantity").isNull() | F.col("quantity").between(lo, hi))
    typed = qty_ok.withColumn("unit_price", F.col("unit_price").cast(MONEY))
    priced_all = _median_fill(typed, "unit_price", ["product_id"])
    priced = priced_all.where(F.col("unit_price").isNotNull())
    d_lo, d_hi = (F.lit(v).cast("double") for v in DISCOUNT_RANGE)
    discount = F.coalesce(F.col("discount").cast("double"), F.lit(0.0))
    bounded = priced.withColumn("discount", F.least(F.greatest(discount, d_lo), d_hi).cast(DISCOUNT))
    table = _semi(_semi(bounded, orders, "order_id"), products, "product_id")
    return Cleaned(table.select("order_item_id", "order_id", "product_id", "quantity",
                                "unit_price", "discount"))


def clean_payments(raw: DataFrame, orders: DataFrame) -> Cleaned:
    """First row per payment id, null or negative amounts to zero, labels title-cased, orphans dropped."""
    kept = first_per_key(raw, ["payment_id"], "ingest_seq")
    amount = F.col("payment_amount").cast(MONEY)
    normalised = kept.select(
        "payment_id", "order_id",
        title_case("payment_method").alias("payment_method"),
        title_case("payment_status").alias("payment_status"),
        F.when(amount.isNull() | (amount < 0), F.lit(0).cast(MONEY)).otherwise(amount).alias("payment_amount"),
    )
    return Cleaned(_semi(normalised, orders, "order_id"))


def clean_shipping(raw: DataFrame, orders: DataFrame) -> Cleaned:
    """One row per shipment id, then per order, parsed dates, method title-cased,
    cost filled by method median, orphans dropped. Dates are not repaired."""
    per_id = first_per_key(raw, ["shipping_id"], "ingest_seq")
    per_order = first_per_key(per_id, ["order_id"], "ingest_seq")
    normalised = per_order.select(
        "shipping_id", "order_id",
        parse_date("shipping_date").alias("shipping_date"),
        parse_date("delivery_date").alias("delivery_date"),
        title_case("shipping_method").alias("shipping_method"),
        F.col("shipping_cost").cast(MONEY).alias("shipping_cost"),
    )
    costed = _median_fill(normalised, "shipping_cost", ["shipping_method"])
    return Cleaned(_semi(costed, orders, "order_id"))


def clean_reviews(raw: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> Cleaned:
    """One row per review id, then per order; rating filled with the median,
    rounded half to even into 1-5; date parsed; unknown parents dropped."""
    per_id = first_per_key(raw, ["review_id"], "ingest_seq")
    per_order = first_per_key(per_id, ["order_id"], "ingest_seq")
    filled = _median_fill(per_order, "rating", [], cast_to="double")
    lo, hi = RATING_RANGE
    rated = filled.select(
        "review_id", "order_id", "customer_id", "product_id",
        F.least(F.greatest(F.bround("rating", 0), F.lit(float(lo))), F.lit(float(hi))).cast("int").alias("rating"),
        parse_date("review_date").alias("review_date"),
    )
    table = _semi(_semi(_semi(rated, orders, "order_id"), _customer_ids(customers), "customer_id"), products, "product_id")
    return Cleaned(table)


@dataclass
class CleanTables:
    customers: Cleaned
    products: Cleaned
    orders: Cleaned
    order_items: Cleaned
    payments: Cleaned
    shipping: Cleaned
    reviews: Cleaned

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name).table for name in CLEAN_ORDER}


CLEAN_ORDER = ("customers", "products", "orders", "order_items", "payments", "shipping", "reviews")
RAW_NAME = {"orders": "shop_orders"}


def clean_all(raw: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> CleanTables:
    """Clean all seven tables in dependency order.

    ``parents`` may supply already-materialised cleaned customers, products
    and orders, so child tables test keys against stored tables instead of
    recomputing their parents.
    """
    parents = parents or {}
    customers = clean_customers(raw["customers"])
    products = clean_products(raw["products"])
    c_tab = parents.get("customers", customers.table)
    p_tab = parents.get("products", products.table)
    orders = clean_orders(raw["shop_orders"], c_tab)
    o_tab = parents.get("orders", orders.table)
    return CleanTables(
        customers=customers,
        products=products,
        orders=orders,
        order_items=clean_order_items(raw["order_items"], o_tab, p_tab),
        payments=clean_payments(raw["payments"], o_tab),
        shipping=clean_shipping(raw["shipping"], o_tab),
        reviews=clean_reviews(raw["reviews"], o_tab, c_tab, p_tab),
    )
