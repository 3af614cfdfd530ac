"""Product and category reports over the lines of valid orders.

Lines are summed per product or category first (partial aggregation absorbs
the best-selling product), and only then joined to catalogue names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import DISCOUNT, money_out, pct, round_out, safe_ratio
from shoplens.operators import with_scalars
from shoplens.plans.features import CANCELLED, valid_orders

DISCOUNT_BANDS = (
    ("0", "0% (no discount)"),
    ("0.10", "1-10%"),
    ("0.20", "11-20%"),
    ("0.30", "21-30%"),
)
TOP_DISCOUNT_BAND = "30%+"


def margin_pct(profit: Column, revenue: Column) -> Column:
    """100 x profit / revenue at 2 places; null on a zero revenue sum."""
    return pct(profit, F.when(revenue != 0, revenue))


def product_totals(lines: DataFrame) -> DataFrame:
    """Exact per-product sums: _rev, _profit, units_sold, _discount, line_items."""
    return lines.groupBy("product_id").agg(
        F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit"),
        F.sum("quantity").alias("units_sold"), F.sum("discount_amount").alias("_discount"),
        F.count("*").alias("line_items"))


def _names(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "brand")


def category_profit(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("category").agg(F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit"))
    return (per.where(F.col("_rev") > 0)
            .select("category", money_out("_rev").alias("category_revenue"),
                    money_out("_profit").alias("category_profit"),
                    margin_pct(F.col("_profit"), F.col("_rev")).alias("profit_margin_pct"))
            .orderBy(F.col("category_revenue").desc(), F.col("category").asc_nulls_first()))


def top_products_by_revenue(lines: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    leaders = product_totals(lines).orderBy(F.col("_rev").desc(), "product_id").limit(top)
    ranked = leaders.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("_rev").desc())))
    return (ranked.join(_names(products), "product_id", "left")
            .select("product_id", "product_name", "category", money_out("_rev").alias("total_revenue"),
                    money_out("_profit").alias("total_profit"), F.col("revenue_rank").cast("int"))
            .orderBy("revenue_rank", "product_id"))


def _margin_ranked(lines: DataFrame, products: DataFrame, min_units: int, highest: bool, top: int) -> DataFrame:
    totals = product_totals(lines).where(F.col("units_sold") >= min_units)
    exact_margin = safe_ratio(F.col("_profit"), F.when(F.col("_rev") != 0, F.col("_rev")))
    totals = totals.withColumn("_margin", exact_margin)
    order = F.col("_margin").desc_nulls_last() if highest else F.col("_margin").asc_nulls_first()
    picked = totals.orderBy(order, "product_id").limit(top)
    return (picked.join(_names(products), "product_id", "left")
            .select("product_id", "product_name", "category", F.col("units_sold").cast("bigint"),
                    money_out("_rev").alias("total_revenue"), money_out("_profit").alias("total_profit"),
                    margin_pct(F.col("_profit"), F.col("_rev")).alias("profit_margin_pct"), "_margin")
            .orderBy(order, "product_id").drop("_margin"))


def highest_margin_products(lines: DataFrame, products: DataFrame, min_units: int = 20, top: int = 10) -> DataFrame:
    return _margin_ranked(lines, products, min_units, True, top)


def lowest_margin_products(lines: DataFrame, products: DataFrame, min_units: int = 10, top: int = 10) -> DataFrame:
    return _margin_ranked(lines, products, min_units, False, top)


def top_products_by_units(lines: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    leaders = product_totals(lines).orderBy(F.col("units_sold").desc_nulls_last(), "product_id").limit(top)
    return (leaders.join(_names(products), "product_id", "left")
            .select("product_id", "product_name", "category", F.col("units_sold").cast("bigint"),
                    money_out("_rev").alias("total_revenue"))
            .orderBy(F.col("units_sold").desc_nulls_last(), "product_id"))


def category_share(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("category").agg(F.sum("revenue").alias("_rev"))
    total = lines.agg(F.sum("revenue").alias("_all"))
    return (with_scalars(per, total)
            .select("category", money_out("_rev").alias("category_revenue"),
                    pct("_rev", "_all").alias("pct_of_total_revenue"))
            .orderBy(F.col("category_revenue").desc(), F.col("category").asc_nulls_first()))


def top_subcategories(lines: DataFrame, top: int = 15) -> DataFrame:
    per = lines.groupBy("category", "sub_category").agg(
        F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit"), F.sum("quantity").alias("units_sold"))
    return (per.orderBy(F.col("_rev").desc(), F.col("category").asc_nulls_first(),
                        F.col("sub_category").asc_nulls_first()).limit(top)
            .select("category", "sub_category", money_out("_rev").alias("revenue"),
                    money_out("_profit").alias("profit"), F.col("units_sold").cast("bigint")))


def discount_band(discount: Column) -> Column:
    band = F.lit(TOP_DISCOUNT_BAND)
    for bound, label in reversed(DISCOUNT_BANDS[1:]):
        band = F.when(discount <= F.lit(bound).cast(DISCOUNT), label).otherwise(band)
    zero_bound, zero_label = DISCOUNT_BANDS[0]
    return F.when(discount == F.lit(zero_bound).cast(DISCOUNT), zero_label).otherwise(band)


def discount_bands(lines: DataFrame) -> DataFrame:
    per = (lines.withColumn("discount_band", discount_band(F.col("discount"))).groupBy("discount_band")
           .agg(F.count("*").alias("line_items"), F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit")))
    return (per.select("discount_band", "line_items", money_out("_rev").alias("revenue"),
                       money_out("_profit").alias("profit"),
                       margin_pct(F.col("_profit"), F.col("_rev")).alias("profit_margin_pct"))
            .orderBy("discount_band"))


def high_revenue_low_margin(lines: DataFrame, products: DataFrame, top: int = 20) -> DataFrame:
    """Top-revenue products whose margin is below the unweighted mean margin of all sold products."""
    totals = product_totals(lines).withColumn(
        "_margin", safe_ratio(F.col("_profit") * 100, F.when(F.col("_rev") != 0, F.col("_rev"))))
    mean_margin = totals.agg(safe_ratio(F.sum("_margin"), F.count("_margin")).alias("_avg"))
    leaders = totals.orderBy(F.col("_rev").desc(), "product_id").limit(top)
    below = with_scalars(leaders, mean_margin).where(F.col("_margin") < F.col("_avg"))
    return (below.join(_names(products), "product_id", "left")
            .select("product_id", "product_name", "category", money_out("_rev").alias("revenue"),
                    round_out("_margin").alias("margin_pct"), round_out("_avg").alias("overall_avg_margin_pct"))
            .orderBy(F.col("revenue").desc(), "product_id"))


def top_product_per_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    per = lines.groupBy("category", "product_id").agg(F.sum("revenue").alias("_rev"))
    # max over (revenue, -product_id): the largest revenue, ties to the smallest id.
    leader = per.groupBy("category").agg(
        F.max(F.struct(F.col("_rev"), (-F.col("product_id")).alias("_neg_id"))).alias("_best"))
    picked = leader.select("category", (-F.col("_best._neg_id")).alias("product_id"),
                           F.col("_best._rev").alias("_rev"))
    names = products.select("product_id", "product_name")
    return (picked.join(names, "product_id", "left")
            .select("category", "product_id", "product_name", money_out("_rev").alias("revenue"))
            .orderBy(F.col("category").asc_nulls_first()))


def category_cancellation_rate(lines: DataFrame, orders: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Cancelled lines over distinct orders per category (can exceed 100);
    ``distinct_orders=True`` counts cancelled orders instead, the true rate."""
    joined = lines.select("order_id", "category").join(orders.select("order_id", "order_status"), "order_id")
    cancelled = F.col("order_status") == "Cancelled"
    cancelled_count = (F.count_distinct(F.when(cancelled, F.col("order_id"))) if distinct_orders
                       else F.count_if(cancelled))
    per = joined.groupBy("category").agg(F.count_distinct("order_id").alias("total_orders"),
                                         cancelled_count.alias("cancelled_orders"))
    return (per.select("category", "total_orders", F.col("cancelled_orders").cast("bigint"),
                       pct("cancelled_orders", "total_orders").alias("cancellation_rate_pct"))
            .orderBy(F.col("cancellation_rate_pct").desc(), F.col("category").asc_nulls_first()))


def category_cancellation_rate_true(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Cancelled orders over all orders per category, next to the historic rate that counts cancelled lines."""
    per_order = lines.groupBy("category", "order_id").agg(F.count("*").alias("_lines"))
    cancelled = F.col("order_status") == CANCELLED
    per = (per_order.join(orders.select("order_id", "order_status"), "order_id").groupBy("category").agg(
        F.count("*").alias("total_orders"), F.count_if(cancelled).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(cancelled, F.col("_lines"))), F.lit(0)).alias("_cancelled_lines")))
    return (per.select("category", "total_orders", "cancelled_orders",
                       pct("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
                       pct("_cancelled_lines", "total_orders").alias("historic_rate_pct"))
            .orderBy(F.col("cancellation_rate_pct").desc(), F.col("category").asc_nulls_first()))


def discount_response(lines: DataFrame, orders: DataFrame, deep: str = "0.20") -> DataFrame:
    """Per product, how often it is discounted by ``deep`` or more, and whether deeper discounts sell more of it.

    ``volume_effect`` is the slope of the product's monthly share of all units (in percent)
    on its mean discount of the month; months in which nothing was sold don't count.
    """
    dated = valid_orders(orders).where(F.col("order_date").isNotNull())
    monthly = (lines.join(dated.select("order_id", F.trunc("order_date", "month").alias("_month")), "order_id")
               .groupBy("product_id", "_month").agg(
                   F.count("*").alias("_lines"), F.count_if(F.col("discount") >= F.lit(deep).cast(DISCOUNT)).alias("_deep"),
                   F.sum("discount").alias("_discount"), F.sum(F.coalesce("quantity", F.lit(0))).alias("_units")))
    # One row a product and month by now, so a month's rows are no more than the catalogue.
    total = F.sum("_units").over(Window.partitionBy("_month"))
    shares = monthly.withColumn("_all", total).select(
        "product_id", "_lines", "_deep",
        F.when(F.col("_all") != 0, round_out(safe_ratio("_discount", "_lines"), 6)).alias("_mean"),
        F.when(F.col("_all") != 0, F.col("_units") * F.lit(100.0) / F.col("_all")).alias("_share"))
    varies = F.min("_mean") < F.max("_mean")
    return shares.groupBy("product_id").agg(
        F.sum("_lines").alias("line_items"), pct(F.sum("_deep"), F.sum("_lines")).alias("deep_discount_pct"),
        F.count("_mean").cast("int").alias("months"),
        F.when(varies, F.regr_slope("_share", "_mean")).alias("volume_effect"))
