"""Which raw rows cleaning drops, and by which rule.

Every raw row gets the first rule that removes it as its ``reason``, or null if it
stays. The quarantine stores the dropped rows with all their columns, and the cleaning
audit counts on the same judgement, so the two can't disagree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import parse_date, title_case
from shoplens.plans.cleaning import AGE_RANGE, QUANTITY_RANGE, Cleaned
from shoplens.sources.layers import LayerStore


def _repeated(keys: Sequence[str], order: str) -> Column:
    """Whether a row comes after another one with the same keys."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order)) > 1


def _with_parent(df: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Add whether ``parent`` has the row's key."""
    keys = parent.select(key).dropDuplicates().withColumn(name, F.lit(True))
    return df.join(keys, key, "left").withColumn(name, F.col(name).isNotNull())


def _first_reason(**rules: Column) -> Column:
    return F.coalesce(*[F.when(rule, F.lit(name)) for name, rule in rules.items()])


def judge_customers(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason(exact_duplicates=_repeated(raw.columns, "customer_id")))


def judge_products(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason(duplicate_ids=_repeated(["product_id"], "ingest_seq")))


def judge_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    numbered = raw.withColumn("_again", _repeated(["order_id"], "ingest_seq"))
    found = _with_parent(numbered, customers, "customer_id", "_known")
    reason = _first_reason(duplicate_ids=F.col("_again"), orphan_customer=~F.col("_known"))
    return found.select(*raw.columns, reason.alias("reason"))


def judge_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """A line without a price stays if any other usable line of its product has one."""
    usable = F.col("quantity").isNull() | F.col("quantity").between(*QUANTITY_RANGE)
    found = _with_parent(raw, raw.where(usable & F.col("unit_price").isNotNull()), "product_id", "_priced")
    found = _with_parent(_with_parent(found, products, "product_id", "_product"), orders, "order_id", "_order")
    reason = _first_reason(bad_quantity=~usable, missing_price=~F.col("_priced"), orphan_parent=~(F.col("_order") & F.col("_product")))
    return found.select(*raw.columns, reason.alias("reason"))


def judge_payments(raw: DataFrame, orders: DataFrame) -> DataFrame:
    numbered = raw.withColumn("_again", _repeated(["payment_id"], "ingest_seq"))
    found = _with_parent(numbered, orders, "order_id", "_order")
    return found.select(*raw.columns, _first_reason(duplicate_ids=F.col("_again"), orphan_order=~F.col("_order")).alias("reason"))


def _one_per_order(raw: DataFrame, key: str) -> DataFrame:
    """Add whether a row repeats an id, and whether it is a further one for its order."""
    by_id = raw.withColumn("_again", _repeated([key], "ingest_seq"))
    return by_id.withColumn("_second", _repeated(["order_id", "_again"], "ingest_seq"))


def judge_shipping(raw: DataFrame, orders: DataFrame) -> DataFrame:
    found = _with_parent(_one_per_order(raw, "shipping_id"), orders, "order_id", "_order")
    reason = _first_reason(duplicate_ids=F.col("_again"), duplicate_orders=F.col("_second"), orphan_order=~F.col("_order"))
    return found.select(*raw.columns, reason.alias("reason"))


def judge_reviews(raw: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    found = _with_parent(_one_per_order(raw, "review_id"), orders, "order_id", "_order")
    found = _with_parent(_with_parent(found, customers, "customer_id", "_customer"), products, "product_id", "_product")
    known = F.col("_order") & F.col("_customer") & F.col("_product")
    reason = _first_reason(duplicate_ids=F.col("_again"), duplicate_orders=F.col("_second"), orphan_parent=~known)
    return found.select(*raw.columns, reason.alias("reason"))


def judge_all(raw: Mapping[str, DataFrame], customers: DataFrame, products: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """All raw tables with a ``reason``; the parents are the cleaned tables."""
    return {
        "customers": judge_customers(raw["customers"]),
        "products": judge_products(raw["products"]),
        "shop_orders": judge_orders(raw["shop_orders"], customers),
        "order_items": judge_order_items(raw["order_items"], orders, products),
        "payments": judge_payments(raw["payments"], orders),
        "shipping": judge_shipping(raw["shipping"], orders),
        "reviews": judge_reviews(raw["reviews"], orders, customers, products),
    }


def quarantine(judged: Mapping[str, DataFrame], store: LayerStore, run_id: str) -> DataFrame:
    """Store the dropped rows of every table, and count them by table, first column and reason."""
    paths = {f"rejected_{name}": store.write(f"rejected_{name}", df.where(F.col("reason").isNotNull())) for name, df in judged.items()}
    store.finish(run_id, "quarantine", paths)
    counts = [store.spark.read.parquet(paths[f"rejected_{name}"]).groupBy(F.col(df.columns[0]).alias("row_id"), "reason")
              .agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "row_id", "reason", "rows") for name, df in judged.items()]
    return reduce(DataFrame.unionByName, counts)


def cleaning_audit(judged: Mapping[str, DataFrame], products: Cleaned) -> DataFrame:
    """Rows each cleaning rule changed or dropped, one row per (table, rule).

    Each judged table is read by one aggregate that counts all of its rules.
    """
    rows = []

    def count(table: str, df: DataFrame, **rules: Column | str) -> None:
        """Count rows by rule: a condition, or the reason that a row was dropped for."""
        tests = {rule: F.col("reason") == test if isinstance(test, str) else test for rule, test in rules.items()}
        counts = df.agg(*[F.count_if(test).alias(rule) for rule, test in tests.items()])
        rows.append(counts.unpivot([], list(rules), "rule", "rows_affected").select(F.lit(table).alias("table_name"), "rule", "rows_affected"))

    stays = lambda *earlier: F.col("reason").isNull() | ~F.col("reason").isin(*earlier)
    no_age = F.col("age").isNull() | ~F.col("age").between(*AGE_RANGE)
    count("customers", judged["customers"], exact_duplicates="exact_duplicates",
          invalid_age=stays("exact_duplicates") & F.col("age").isNotNull() & no_age,
          missing_age=stays("exact_duplicates") & no_age, missing_email=stays("exact_duplicates") & F.col("email").isNull())

    count("products", judged["products"], duplicate_ids="duplicate_ids")
    was = products.steps["normalised"].select("product_id", F.col("cost_price").alias("_raw_cost"))
    count("products", products.steps["costed"].join(was, "product_id"),
          missing_cost=F.col("_raw_cost").isNull() & F.col("cost_price").isNotNull(), bad_margin=F.col("selling_price") <= F.col("cost_price"))

    count("shop_orders", judged["shop_orders"], duplicate_ids="duplicate_ids",
          missing_status=stays("duplicate_ids") & F.col("order_status").isNull(),
          bad_delivery_date=stays("duplicate_ids") & (parse_date("delivery_date") < parse_date("order_date")),
          orphan_customer="orphan_customer")
    count("order_items", judged["order_items"], bad_quantity="bad_quantity",
          missing_price=stays("bad_quantity") & F.col("unit_price").isNull(), orphan_parent="orphan_parent")
    count("payments", judged["payments"],
          missing_amount=stays("duplicate_ids") & (F.col("payment_amount").isNull() | (F.col("payment_amount") < 0)),
          orphan_order="orphan_order")

    one_each = stays("duplicate_ids", "duplicate_orders")
    # A missing cost is filled where any shipment of the method has one.
    by_method = (judged["shipping"].groupBy(title_case("shipping_method").alias("method")).agg(
        F.count_if(one_each & F.col("shipping_cost").isNull()).alias("_missing"),
        F.count_if(one_each & F.col("shipping_cost").isNotNull()).alias("_known"),
        F.count_if(F.col("reason") == "orphan_order").alias("_orphans")))
    filled = F.when(F.col("method").isNotNull() & (F.col("_known") > 0), F.col("_missing"))
    sums = by_method.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in (("missing_cost", filled), ("orphan_order", F.col("_orphans")))])
    rows.append(sums.unpivot([], sums.columns, "rule", "rows_affected").select(F.lit("shipping").alias("table_name"), "rule", "rows_affected"))

    count("reviews", judged["reviews"], missing_rating=one_each & F.col("rating").isNull(), orphan_parent="orphan_parent")
    return reduce(DataFrame.unionByName, rows)
