"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import with_scalars
from shoplens.sources.sinks import materialize


def baskets(lines: DataFrame) -> DataFrame:
    """Each order's different products, in ascending order."""
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def product_affinity(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    The baskets are written once, as pairs, product counts and the number of orders all
    read them. Pairs are counted before they are shuffled; there are at most as many as
    the square of the catalogue, however many orders there are.
    """
    held = materialize(baskets(lines), "baskets")
    per_product = held.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    later = F.slice("products", F.col("_at") + 2, F.size("products"))
    pairs = (held.select("products", F.posexplode("products").alias("_at", "product_a"))
             .select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        counts = per_product.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(counts, f"product_{side}")
    together, a, b, n = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b", "_orders"))
    return with_scalars(pairs, held.agg(F.count("*").alias("_orders"))).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (together * n / (a * b)).alias("lift"))
