"""Payment, shipping and review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, days_between, money_out, pct, round_out, safe_ratio
from shoplens.operators import with_scalars
from shoplens.plans.features import CANCELLED

LATE_AFTER_DAYS = 7
#: Largest difference between what was charged and an order's revenue that rounding explains.
CHARGE_TOLERANCE = "0.05"
DELIVERY_BUCKETS = (
    (3, "0-3 days"),
    (5, "4-5 days"),
    (7, "6-7 days"),
    (10, "8-10 days"),
)
TOP_DELIVERY_BUCKET = "10+ days"


def _mean(c) -> F.Column:
    return safe_ratio(F.sum(c), F.count(c))


def payment_revenue_share(payments: DataFrame) -> DataFrame:
    ok = payments.where(F.col("payment_status") == "Success")
    per = ok.groupBy("payment_method").agg(F.count("*").alias("txn_count"),
                                           F.sum("payment_amount").alias("_rev"))
    total = ok.agg(F.sum("payment_amount").alias("_all"))
    return (with_scalars(per, total)
            .select("payment_method", "txn_count", money_out("_rev").alias("revenue"),
                    pct("_rev", "_all").alias("pct_of_revenue"))
            .orderBy(F.col("revenue").desc(), F.col("payment_method").asc_nulls_first()))


def payment_failure_rate(payments: DataFrame) -> DataFrame:
    per = payments.groupBy("payment_method").agg(
        F.count("*").alias("total_transactions"),
        F.count_if(F.coalesce(F.col("payment_status") == "Failed", F.lit(False))).alias("failed_transactions"))
    return (per.select("payment_method", "total_transactions", F.col("failed_transactions").cast("bigint"),
                       pct("failed_transactions", "total_transactions").alias("failed_rate_pct"))
            .orderBy(F.col("failed_rate_pct").desc(), F.col("payment_method").asc_nulls_first()))


def _delivered(shipping: DataFrame) -> DataFrame:
    return (shipping.where(F.col("delivery_date").isNotNull())
            .withColumn("_transit", days_between("delivery_date", "shipping_date")))


def transit_time(shipping: DataFrame) -> DataFrame:
    """Shipping-to-delivery days (negative spans kept) and cost, delivered shipments only."""
    per = _delivered(shipping).groupBy("shipping_method").agg(
        F.count("*").alias("shipments"), _mean(F.col("_transit")).alias("_days"),
        _mean(F.col("shipping_cost")).alias("_cost"))
    return per.select("shipping_method", "shipments", round_out("_days").alias("avg_delivery_days"),
                      round_out("_cost").alias("avg_shipping_cost")).orderBy(F.col("shipping_method").asc_nulls_first())


def late_delivery_rate(shipping: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    per = _delivered(shipping).groupBy("shipping_method").agg(
        F.count("*").alias("shipments"),
        F.count_if(F.coalesce(F.col("_transit") > late_after, F.lit(False))).alias("late_shipments"))
    return (per.select("shipping_method", "shipments", F.col("late_shipments").cast("bigint"),
                       pct("late_shipments", "shipments").alias("late_delivery_rate_pct"))
            .orderBy(F.col("shipping_method").asc_nulls_first()))


def _shipments_with_days(shipping: DataFrame, orders: DataFrame) -> DataFrame:
    return shipping.join(orders.select("order_id", "delivery_days"), "order_id", "left")


def delivery_days_spread(shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Box-plot statistics of order-to-delivery days per method (whiskers at 1.5 IQR)."""
    x = _shipments_with_days(shipping, orders).where(F.col("delivery_days").isNotNull())
    # percentile keeps one count per distinct day count (a bounded domain); quartile
    # positions of integers interpolate exactly in floating point.
    q = (x.groupBy("shipping_method")
         .agg(F.percentile(F.col("delivery_days"), F.array(*[F.lit(v) for v in (0.25, 0.5, 0.75)])).alias("_q"))
         .select("shipping_method", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))]))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("shipping_method", "q1", "median", "q3",
                      (F.col("q1") - iqr * 1.5).alias("_lo_fence"), (F.col("q3") + iqr * 1.5).alias("_hi_fence"))
    joined = x.join(fences, x["shipping_method"].eqNullSafe(fences["shipping_method"])).drop(fences["shipping_method"])
    d = F.col("delivery_days")
    inside = (d >= F.col("_lo_fence")) & (d <= F.col("_hi_fence"))
    per = joined.groupBy("shipping_method").agg(
        F.count("*").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(d >= F.col("_lo_fence"), d)).alias("low"),
        F.max(F.when(d <= F.col("_hi_fence"), d)).alias("high"),
        F.count_if(~inside).alias("outliers"))
    return per.select("shipping_method", "n", *[F.col(c).cast("double").alias(c) for c in ("q1", "median", "q3")],
                      F.col("low").cast("int"), F.col("high").cast("int"),
                      F.col("outliers").cast("bigint")).orderBy(F.col("shipping_method").asc_nulls_first())


def rating_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    joined = reviews.select("product_id", "rating").join(products.select("product_id", "category"), "product_id")
    per = joined.groupBy("category").agg(_mean(F.col("rating")).alias("_avg"), F.count("*").alias("review_count"))
    return (per.select("category", round_out("_avg").alias("avg_rating"), "review_count")
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("category").asc_nulls_first()))


def delivery_bucket(days):
    bucket = F.lit(TOP_DELIVERY_BUCKET)
    order = F.lit(len(DELIVERY_BUCKETS) + 1)
    for i, (bound, label) in reversed(list(enumerate(DELIVERY_BUCKETS, start=1))):
        bucket = F.when(days <= bound, label).otherwise(bucket)
        order = F.when(days <= bound, F.lit(i)).otherwise(order)
    return bucket, order.cast("int")


def rating_by_delivery_time(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    joined = (reviews.select("order_id", "rating").join(orders.select("order_id", "delivery_days"), "order_id")
              .where(F.col("delivery_days").isNotNull()))
    bucket, order = delivery_bucket(F.col("delivery_days"))
    per = (joined.withColumn("delivery_bucket", bucket).withColumn("bucket_order", order)
           .groupBy("delivery_bucket", "bucket_order")
           .agg(_mean(F.col("rating")).alias("_avg"), F.count("*").alias("review_count")))
    return per.select("delivery_bucket", "bucket_order", round_out("_avg").alias("avg_rating"),
                      "review_count").orderBy("bucket_order")


def rating_distribution(reviews: DataFrame) -> DataFrame:
    rated = reviews.where(F.col("rating").isNotNull())
    per = rated.groupBy("rating").agg(F.count("*").alias("reviews"))
    overall = reviews.agg(F.count("*").alias("_all"), _mean(F.col("rating")).alias("_avg"))
    return (with_scalars(per, overall)
            .select(F.col("rating").cast("int"), "reviews", pct("reviews", "_all").alias("pct"),
                    round_out("_avg").alias("avg_rating"))
            .orderBy("rating"))


def shipping_performance(shipping: DataFrame, orders: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Order-to-delivery days per method; undelivered shipments count as not late."""
    x = _shipments_with_days(shipping, orders)
    per = x.groupBy("shipping_method").agg(
        F.count("*").alias("shipments"), _mean(F.col("shipping_cost")).alias("_cost"),
        _mean(F.col("delivery_days")).alias("_days"),
        F.count_if(F.coalesce(F.col("delivery_days") > late_after, F.lit(False))).alias("_late"))
    return (per.select("shipping_method", "shipments", round_out("_cost").alias("avg_shipping_cost"),
                       round_out("_days").alias("avg_delivery_days"),
                       pct("_late", "shipments").alias("late_delivery_rate_pct"))
            .orderBy(F.col("shipping_method").asc_nulls_first()))


def payment_method_performance(orders: DataFrame) -> DataFrame:
    """Orders and order revenue per payment method, cancelled orders included."""
    per = (orders.where(F.col("payment_method").isNotNull()).groupBy("payment_method")
           .agg(F.count("*").alias("orders"), F.sum("revenue").alias("_rev")))
    return per.select("payment_method", "orders", money_out("_rev").alias("revenue")) \
              .orderBy(F.col("revenue").desc(), "payment_method")


def payment_status_breakdown(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("payment_method").isNotNull() & F.col("payment_status").isNotNull())
            .groupBy("payment_method", "payment_status").agg(F.count("*").alias("count"))
            .orderBy("payment_method", "payment_status"))


def payment_mix(orders: DataFrame) -> DataFrame:
    per = orders.groupBy("payment_method").agg(F.count("*").alias("orders"))
    total = orders.agg(F.count("*").alias("_all"))
    return (with_scalars(per, total).select("payment_method", "orders", pct("orders", "_all").alias("pct"))
            .orderBy(F.col("orders").desc(), F.col("payment_method").asc_nulls_first()))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, what was charged and received against its revenue.

    ``revenue_gap`` is revenue counted without money kept; below zero, money is kept that
    isn't counted, as for a cancelled order with a successful payment.
    """
    paid = payments.groupBy("order_id").agg(
        F.sum("payment_amount").alias("charged"),
        F.sum(F.when(F.col("payment_status") == "Success", F.col("payment_amount"))).alias("received"))
    zero = F.lit(0).cast(MONEY)
    sums = orders.join(paid, "order_id", "left").withColumns(
        {c: F.coalesce(F.col(c), zero).cast(MONEY) for c in ("charged", "received")})
    counted = F.when(F.col("order_status") == CANCELLED, zero).otherwise(F.col("revenue"))
    return sums.select(
        "order_id", "order_status", F.col("revenue").cast(MONEY).alias("revenue"), "charged", "received",
        (F.abs(F.col("charged") - F.col("revenue")) <= F.lit(CHARGE_TOLERANCE).cast(MONEY)).alias("amount_matches"),
        (counted - F.col("received")).cast(MONEY).alias("revenue_gap"))
