"""Historical customer lifetime value (CLV) and its reports.

clv = average order value x (orders / T) x min(1.5 T, 36) with
T = max(tenure_days / 30, 1) months. The formula is evaluated exactly: while
1.5 T <= 36 the lifespan terms cancel to 1.5 x orders, and beyond 720 days it
is AOV x orders x 36 x 30 / tenure. Tiers are rank quartiles of the rounded
value (ties by customer id), from the distributed exact rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.functions import MONEY, money, money_out, round_out, safe_ratio
from shoplens.operators import (
    equal_width_histogram,
    rank_bin,
    ranked_quantiles,
    sequence_numbers,
    with_scalars,
)

TIERS = ("Low", "Medium", "High", "Top")
MONTH_DAYS = 30
LIFESPAN_FACTOR = "1.5"
LIFESPAN_CAP_MONTHS = 36

CLV_COLUMNS = ("customer_id", "customer_name", "city", "state", "order_count", "total_revenue",
               "average_order_value", "customer_tenure_days", "clv", "clv_tier")


def _clv_value(aov, orders, tenure):
    tenure = F.coalesce(tenure, F.lit(0))
    cap_days = LIFESPAN_CAP_MONTHS / float(LIFESPAN_FACTOR) * MONTH_DAYS  # 720 days
    short = aov * orders.cast("decimal(20,0)") * F.lit(LIFESPAN_FACTOR).cast("decimal(2,1)")
    scaled = (aov * orders.cast("decimal(20,0)") * F.lit(LIFESPAN_CAP_MONTHS * MONTH_DAYS)).cast(DecimalType(30, 2))
    long_ = scaled / F.greatest(tenure, F.lit(1)).cast("decimal(10,0)")
    # Round each branch on its own: a common decimal type for both would round the
    # long-tenure quotient once more before it reaches cents.
    return F.when(tenure <= cap_days, money(short)).otherwise(money(long_))


def customer_ltv(features: DataFrame) -> DataFrame:
    """One row per active customer id with its CLV and value tier."""
    active = (features.where(F.col("order_count") > 0)
              .groupBy("customer_id").agg(
                  F.min("customer_name").alias("customer_name"), F.min("city").alias("city"),
                  F.min("state").alias("state"), F.max("order_count").alias("order_count"),
                  F.max("total_revenue").alias("total_revenue"),
                  F.max("average_order_value").alias("average_order_value"),
                  F.max("customer_tenure_days").alias("customer_tenure_days")))
    valued = active.withColumn("clv", _clv_value(F.col("average_order_value"), F.col("order_count"),
                                                 F.col("customer_tenure_days")))
    ranked = sequence_numbers(valued, ["clv", "customer_id"], name="_clv_rank")
    tiers = F.array(*[F.lit(t) for t in TIERS])
    return ranked.df.select(
        "customer_id", "customer_name", "city", "state",
        F.col("order_count").cast("bigint"),
        F.col("total_revenue").cast("double"),
        F.col("average_order_value").cast("double"),
        F.col("customer_tenure_days").cast("int"),
        F.col("clv").cast("double"),
        F.element_at(tiers, rank_bin("_clv_rank", ranked.count, len(TIERS))).alias("clv_tier"))


def tier_order(tier):
    return F.array_position(F.array(*[F.lit(t) for t in TIERS]), tier).cast("int")


def clv_summary(ltv: DataFrame) -> DataFrame:
    money_clv = ltv.withColumn("clv", F.col("clv").cast(MONEY))
    mean = money_clv.agg(safe_ratio(F.sum("clv"), F.count("clv")).alias("_mean"))
    median = ranked_quantiles(money_clv, "clv", {"_median": 0.5}, tiebreak=["customer_id"])
    return with_scalars(mean, median).select(round_out("_mean").alias("avg_clv"),
                                         round_out("_median").alias("median_clv"))


def clv_by_tier(ltv: DataFrame) -> DataFrame:
    money_clv = ltv.withColumn("clv", F.col("clv").cast(MONEY))
    return (money_clv.groupBy("clv_tier").agg(
                F.count("*").alias("customers"), F.sum("clv").alias("_total"))
            .select("clv_tier", tier_order(F.col("clv_tier")).alias("tier_order"), "customers",
                    round_out(safe_ratio("_total", "customers")).alias("avg_clv"),
                    money_out("_total").alias("total_clv"))
            .orderBy("tier_order"))


def clv_histogram(ltv: DataFrame, bins: int = 50, cap_quantile: float = 0.95) -> DataFrame:
    """CLV capped at its percentile, in equal-width bins between the smallest capped value and the cap."""
    money_clv = ltv.withColumn("clv", F.col("clv").cast(MONEY))
    cap = ranked_quantiles(money_clv, "clv", {"_cap": cap_quantile}, tiebreak=["customer_id"])
    capped = (with_scalars(money_clv, cap)
              .withColumn("_x", F.least(F.col("clv").cast("double"), F.col("_cap").cast("double"))))
    low = capped.agg(F.min("_x").alias("_lo"))
    framed = with_scalars(capped, low).withColumn("_hi", F.col("_cap").cast("double"))
    hist = equal_width_histogram(framed, "_x", bins, "_lo", "_hi")
    return hist.select("bin", "lower", "upper", F.col("rows").alias("customers"))


def top_clv_customers(ltv: DataFrame, top: int = 20) -> DataFrame:
    return ltv.orderBy(F.col("clv").desc(), "customer_id").limit(top).select(*CLV_COLUMNS)
