"""Customer reports over valid orders and customer features.

Per-customer totals are plain aggregates (partial aggregation absorbs a hot
reseller account). Top-k per group uses a rank filter that Spark executes as
a window group limit on both sides of the shuffle, so a large state or a
customer with many orders never ships all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money_out, pct, round_out, safe_ratio
from shoplens.operators import equal_width_histogram, ranked_quantiles, with_scalars
from shoplens.plans.features import customer_dimension, valid_orders

REVENUE_BANDS = (
    (5000, "1. Under 5K"),
    (20000, "2. 5K - 20K"),
    (50000, "3. 20K - 50K"),
    (150000, "4. 50K - 150K"),
)
TOP_BAND = "5. 150K+"


def customer_revenue(valid: DataFrame) -> DataFrame:
    """customer_id, exact lifetime revenue (_rev) and order_count of customers with a valid order."""
    return valid.groupBy("customer_id").agg(F.sum("revenue").alias("_rev"),
                                            F.count("*").alias("order_count"))


def active_features(features: DataFrame) -> DataFrame:
    """One row per customer id with a valid order (near-repeat registrations collapsed)."""
    return (features.where(F.col("order_count") > 0)
            .groupBy("customer_id").agg(F.max("order_count").alias("order_count"),
                                        F.max("total_revenue").alias("total_revenue"),
                                        F.min("state").alias("state")))


def repeat_purchase_rate(valid: DataFrame, customers: DataFrame) -> DataFrame:
    per = customer_revenue(valid)
    buyers = per.agg(F.count("*").alias("active_customers"),
                     F.count_if(F.col("order_count") >= 2).alias("repeat_customers"),
                     F.sum("order_count").alias("_orders"), F.sum("_rev").alias("_rev"))
    registered = customers.agg(F.count_distinct("customer_id").alias("total_customers"))
    return with_scalars(registered, buyers).select(
        "total_customers", "active_customers", "repeat_customers",
        pct("repeat_customers", "active_customers").alias("repeat_purchase_rate_pct"),
        pct("active_customers", "total_customers").alias("active_share_pct"),
        round_out(safe_ratio("_orders", "active_customers")).alias("avg_orders_per_active_customer"),
        round_out(safe_ratio("_rev", "active_customers")).alias("avg_revenue_per_active_customer"))


def customer_revenue_stats(valid: DataFrame) -> DataFrame:
    per = customer_revenue(valid)
    return per.agg(round_out(safe_ratio(F.sum("_rev"), F.count("_rev"))).alias("avg_revenue_per_customer"),
                   money_out(F.min("_rev")).alias("min_revenue"),
                   money_out(F.max("_rev")).alias("max_revenue"))


def top_customers(valid: DataFrame, customers: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by revenue with rank, dense rank and row number.

    The distributed top-k picks the rows first; every customer ranked above
    one of them is among them, so ranking those rows alone is exact.
    """
    leaders = customer_revenue(valid).orderBy(F.col("_rev").desc(), "customer_id").limit(top)
    by_rev = Window.orderBy(F.col("_rev").desc())
    ranked = leaders.select(
        "*", F.rank().over(by_rev).alias("revenue_rank"),
        F.dense_rank().over(by_rev).alias("revenue_dense_rank"),
        F.row_number().over(Window.orderBy(F.col("_rev").desc(), "customer_id")).alias("revenue_row_number"))
    return (ranked.join(customer_dimension(customers), "customer_id", "left")
            .select("customer_id", "customer_name", "city", "state",
                    money_out("_rev").alias("lifetime_revenue"), "order_count",
                    round_out(safe_ratio("_rev", "order_count")).alias("average_order_value"),
                    *[F.col(c).cast("int") for c in ("revenue_rank", "revenue_dense_rank", "revenue_row_number")])
            .orderBy("revenue_row_number"))


def customer_revenue_buckets(valid: DataFrame) -> DataFrame:
    per = customer_revenue(valid)
    band = F.lit(TOP_BAND)
    for bound, label in reversed(REVENUE_BANDS):
        band = F.when(F.col("_rev") < bound, label).otherwise(band)
    return (per.withColumn("revenue_bucket", band).groupBy("revenue_bucket")
            .agg(F.count("*").alias("customer_count"), F.sum("_rev").alias("_total"))
            .select("revenue_bucket", "customer_count", money_out("_total").alias("bucket_total_revenue"))
            .orderBy("revenue_bucket"))


def new_vs_returning_by_month(valid: DataFrame) -> DataFrame:
    """New revenue: orders in the customer's first valid month; the rest is returning."""
    dated = valid.where(F.col("order_date").isNotNull())
    first = dated.groupBy("customer_id").agg(F.min("year_month").alias("_first_month"))
    tagged = dated.join(first, "customer_id")
    is_new = F.col("year_month") == F.col("_first_month")
    zero = F.lit(0)
    return (tagged.groupBy("year_month")
            .agg(F.sum(F.when(is_new, F.col("revenue")).otherwise(zero)).alias("_new"),
                 F.sum(F.when(~is_new, F.col("revenue")).otherwise(zero)).alias("_ret"))
            .select("year_month", money_out("_new").alias("new_customer_revenue"),
                    money_out("_ret").alias("returning_customer_revenue"))
            .orderBy("year_month"))


def new_vs_returning_by_order(valid: DataFrame) -> DataFrame:
    """Revenue of customers' very first orders (cancelled ones count for the sequence) and of the rest."""
    first = F.coalesce(F.col("is_first_order"), F.lit(False))
    zero = F.lit(0)
    return (valid.where(F.col("order_date").isNotNull()).groupBy("year_month")
            .agg(F.sum(F.when(first, F.col("revenue")).otherwise(zero)).alias("_first"),
                 F.sum(F.when(~first, F.col("revenue")).otherwise(zero)).alias("_repeat"))
            .select("year_month", money_out("_first").alias("first_order_revenue"),
                    money_out("_repeat").alias("repeat_order_revenue"))
            .orderBy("year_month"))


def declining_customers(valid: DataFrame, top: int = 20) -> DataFrame:
    """Customers whose latest dated valid order is worth less than the one before."""
    latest_first = Window.partitionBy("customer_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    last_two = (valid.where(F.col("order_date").isNotNull())
                .select("customer_id", "order_id", "order_date", "revenue")
                .withColumn("_pos", F.row_number().over(latest_first))
                .where(F.col("_pos") <= 2))
    paired = last_two.groupBy("customer_id").agg(
        F.max(F.when(F.col("_pos") == 1, F.struct("order_id", "order_date", "revenue"))).alias("_last"),
        F.max(F.when(F.col("_pos") == 2, F.col("revenue"))).alias("_prev"))
    dropping = paired.where(F.col("_prev").isNotNull() & (F.col("_last.revenue") < F.col("_prev")))
    return (dropping.orderBy((F.col("_prev") - F.col("_last.revenue")).desc(), "customer_id").limit(top)
            .select("customer_id", F.col("_last.order_id").alias("order_id"),
                    F.col("_last.order_date").alias("order_date"),
                    F.col("_last.revenue").cast("double").alias("revenue"),
                    F.col("_prev").cast("double").alias("prev_order_revenue")))


def top_customers_per_state(valid: DataFrame, customers: DataFrame, top: int = 3) -> DataFrame:
    per = (valid.groupBy("customer_id").agg(F.sum("revenue").alias("_rev"), F.min("state").alias("state")))
    in_state = Window.partitionBy("state").orderBy(F.col("_rev").desc())
    ranked = per.withColumn("rank_within_state", F.rank().over(in_state)).where(F.col("rank_within_state") <= top)
    names = customer_dimension(customers).select("customer_id", "customer_name")
    return (ranked.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "state", money_out("_rev").alias("lifetime_revenue"),
                    F.col("rank_within_state").cast("int"))
            .orderBy(F.col("state").asc_nulls_first(), "rank_within_state", "customer_id"))


def order_count_distribution(features: DataFrame, top: int = 10) -> DataFrame:
    return (active_features(features).groupBy("order_count").agg(F.count("*").alias("customers"))
            .orderBy("order_count").limit(top))


def customer_revenue_histogram(features: DataFrame, bins: int = 50, display_quantile: float = 0.98) -> DataFrame:
    active = active_features(features)
    limits = active.agg(F.min("total_revenue").alias("_lo"), F.max("total_revenue").alias("_hi"))
    p98 = ranked_quantiles(active, "total_revenue", {"p98": display_quantile}, tiebreak=["customer_id"])
    hist = equal_width_histogram(with_scalars(active, limits), "total_revenue", bins, "_lo", "_hi")
    return with_scalars(hist, p98).select("bin", "lower", "upper", F.col("rows").alias("customers"),
                                          F.col("p98").cast("double").alias("p98")).orderBy("bin")


def repeat_vs_onetime(features: DataFrame) -> DataFrame:
    typed = active_features(features).withColumn(
        "buyer_type", F.when(F.col("order_count") == 1, "One-time").otherwise("Repeat"))
    stats = typed.groupBy("buyer_type").agg(
        safe_ratio(F.sum("total_revenue"), F.count("*")).alias("_mean"), F.count("*").alias("customer_count"))
    medians = ranked_quantiles(typed, "total_revenue", {"_median": 0.5}, tiebreak=["customer_id"],
                               group_by=["buyer_type"])
    return (stats.join(medians, "buyer_type", "left")
            .select("buyer_type", round_out("_mean").alias("avg_revenue"),
                    round_out("_median").alias("median_revenue"), "customer_count")
            .orderBy("buyer_type"))


def state_revenue(valid: DataFrame) -> DataFrame:
    per = (valid.where(F.col("state").isNotNull()).groupBy("state")
           .agg(F.count_distinct("customer_id").alias("customers"), F.count("*").alias("orders"),
                F.sum("revenue").alias("_rev")))
    rank = F.row_number().over(Window.orderBy(F.col("_rev").desc(), "state"))
    return per.select("state", "customers", "orders", money_out("_rev").alias("revenue"),
                      round_out(safe_ratio("_rev", "orders")).alias("avg_order_value"),
                      rank.cast("int").alias("revenue_rank")).orderBy("revenue_rank")


def customers_by_state(features: DataFrame, top: int = 15) -> DataFrame:
    per = (active_features(features).where(F.col("state").isNotNull()).groupBy("state")
           .agg(F.count("*").alias("customers"),
                safe_ratio(F.sum("total_revenue"), F.count("*")).alias("_mean")))
    return (per.orderBy(F.col("customers").desc(), "state").limit(top)
            .select("state", "customers", round_out("_mean").alias("avg_revenue")))


def cohort_retention(orders: DataFrame, customers: DataFrame, months_after: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """By signup month, who orders again in a later month, and who has ordered twice or more by its end.

    Orders are counted per customer and month first, so an account with very many orders is a few
    rows when it meets its signup date. Later months that the orders don't reach yet give no row.
    """
    month = lambda c: F.year(c) * 12 + F.month(c) - 1
    dated = valid_orders(orders).where(F.col("order_date").isNotNull())
    cohorts = (customers.groupBy("customer_id").agg(F.min("signup_date").alias("_signup"))
               .where(F.col("_signup").isNotNull()).select("customer_id", month("_signup").alias("_cohort")))
    monthly = dated.groupBy("customer_id", month("order_date").alias("_month")).agg(F.count("*").alias("_orders"))
    after = F.col("_month") - F.col("_cohort")
    ordered = cohorts.join(monthly, "customer_id").where(after.between(0, max(months_after))).groupBy("_cohort", "customer_id").agg(
        *[F.max(after == m).alias(f"_kept_{m}") for m in months_after],
        *[F.sum(F.when(after <= m, F.col("_orders"))).alias(f"_orders_{m}") for m in months_after])
    found = ordered.groupBy("_cohort").agg(
        *[F.struct(F.lit(m).alias("months_after"), F.count_if(f"_kept_{m}").alias("_kept"),
                   F.count_if(F.col(f"_orders_{m}") > 1).alias("_repeat")).alias(f"_after_{m}") for m in months_after])
    none = lambda m: F.struct(F.lit(m).alias("months_after"), F.lit(0).cast("bigint").alias("_kept"), F.lit(0).cast("bigint").alias("_repeat"))
    sizes = cohorts.groupBy("_cohort").agg(F.count("*").alias("customers")).join(found, "_cohort", "left")
    rows = with_scalars(sizes, dated.agg(F.max(month("order_date")).alias("_last"))).select(
        "_cohort", "_last", "customers", F.inline(F.array(*[F.coalesce(f"_after_{m}", none(m)) for m in months_after])))
    first_day = F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), F.col("_cohort") % 12 + 1, F.lit(1))
    return (rows.where(F.col("_cohort") + F.col("months_after") <= F.col("_last"))
            .select(F.date_format(first_day, "yyyy-MM").alias("cohort_month"), "months_after", "customers",
                    F.col("_kept").alias("retained_customers"), F.col("_repeat").alias("repeat_customers"),
                    pct("_kept", "customers").alias("retention_pct"), pct("_repeat", "customers").alias("repeat_rate_pct"))
            .orderBy("cohort_month", "months_after"))
