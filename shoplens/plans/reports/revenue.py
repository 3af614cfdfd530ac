"""Revenue reports over valid orders (every status but Cancelled).

Month-grain windows run over one row per month; the number of months is
bounded by the calendar span, not by the data volume, so an unpartitioned
window there is a small single-task step after a fully parallel aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money_out, pct, round_out, safe_ratio
from shoplens.operators import with_scalars


def _month() -> Window:
    """Months in calendar order (one row per month)."""
    return Window.orderBy("year_month")


def _growth_pct(current: Column, prior: Column) -> Column:
    """100 x (current - prior) / prior at 2 places; null on a missing or zero base."""
    return pct(current - prior, prior)


def headline_kpis(valid: DataFrame) -> DataFrame:
    agg = valid.agg(F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit"),
                    F.count("*").alias("total_orders"))
    return agg.select(
        money_out(F.coalesce("_rev", F.lit(0))).alias("total_revenue"),
        money_out(F.coalesce("_profit", F.lit(0))).alias("total_profit"),
        "total_orders",
        round_out(safe_ratio("_rev", "total_orders")).alias("average_order_value"),
        pct("_profit", "_rev").alias("profit_margin_pct"))


def monthly_totals(valid: DataFrame) -> DataFrame:
    """Exact monthly sums of dated valid orders: year_month, _rev, _profit, orders."""
    return (valid.where(F.col("order_date").isNotNull())
            .groupBy("year_month")
            .agg(F.sum("revenue").alias("_rev"), F.sum("profit").alias("_profit"),
                 F.count("*").alias("orders")))


def monthly_revenue(valid: DataFrame) -> DataFrame:
    return (monthly_totals(valid)
            .select("year_month", money_out("_rev").alias("monthly_revenue"),
                    money_out("_profit").alias("monthly_profit"),
                    F.col("orders").alias("monthly_orders"))
            .orderBy("year_month"))


def revenue_mom(valid: DataFrame) -> DataFrame:
    m = monthly_totals(valid).withColumn("_prior", F.lag("_rev").over(_month()))
    return m.select("year_month", money_out("_rev").alias("monthly_revenue"),
                    money_out("_prior").alias("prior_month_revenue"),
                    _growth_pct(F.col("_rev"), F.col("_prior")).alias("mom_growth_pct")) \
            .orderBy("year_month")


def best_months(valid: DataFrame) -> DataFrame:
    m = monthly_totals(valid)
    best_rev = m.orderBy(F.col("_rev").desc(), "year_month").limit(1).select(
        F.lit("revenue").alias("metric"), "year_month", money_out("_rev").alias("value"))
    best_profit = m.orderBy(F.col("_profit").desc(), "year_month").limit(1).select(
        F.lit("profit").alias("metric"), "year_month", money_out("_profit").alias("value"))
    return best_rev.unionByName(best_profit)


def running_revenue(valid: DataFrame) -> DataFrame:
    m = monthly_totals(valid)
    running = F.sum("_rev").over(_month().rowsBetween(Window.unboundedPreceding, 0))
    trailing = _month().rowsBetween(-2, 0)
    rolling = safe_ratio(F.sum("_rev").over(trailing), F.count("_rev").over(trailing))
    return m.select("year_month", money_out("_rev").alias("monthly_revenue"),
                    money_out(running).alias("running_revenue"),
                    round_out(rolling).alias("rolling_3mo_avg_revenue")).orderBy("year_month")


def order_growth_mom(valid: DataFrame) -> DataFrame:
    m = monthly_totals(valid).withColumn("_prior", F.lag("orders").over(_month()))
    return m.select("year_month", F.col("orders").alias("order_count"),
                    F.col("_prior").alias("prior_month_orders"),
                    _growth_pct(F.col("orders"), F.col("_prior")).alias("order_growth_pct")) \
            .orderBy("year_month")


def weekday_pattern(valid: DataFrame) -> DataFrame:
    per_day = (valid.where(F.col("order_date").isNotNull())
               .groupBy("day_of_week")
               .agg(F.count("*").alias("orders"), F.sum("revenue").alias("_rev")))
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), "day_of_week"))
    return per_day.select("day_of_week", "orders", money_out("_rev").alias("revenue"),
                          round_out(safe_ratio("_rev", "orders")).alias("avg_order_value"),
                          rank.cast("int").alias("rank_by_orders")).orderBy("rank_by_orders")


def order_status_mix(orders: DataFrame) -> DataFrame:
    per = orders.groupBy("order_status").agg(F.count("*").alias("orders"))
    total = orders.agg(F.count("*").alias("_all"))
    return with_scalars(per, total).select("order_status", "orders", pct("orders", "_all").alias("pct")) \
        .orderBy(F.col("orders").desc(), "order_status")


def monthly_trends(valid: DataFrame) -> DataFrame:
    m = (monthly_totals(valid)
         .withColumn("_prev_rev", F.lag("_rev").over(_month()))
         .withColumn("_prev_profit", F.lag("_profit").over(_month())))
    return m.select("year_month", money_out("_rev").alias("revenue"),
                    money_out("_profit").alias("profit"), "orders",
                    _growth_pct(F.col("_rev"), F.col("_prev_rev")).alias("revenue_mom_pct"),
                    _growth_pct(F.col("_profit"), F.col("_prev_profit")).alias("profit_mom_pct")) \
            .orderBy("year_month")


def _calendar_growth(trends: DataFrame, months_back: int, prior_name: str) -> DataFrame:
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    keyed = trends.select("year_month", "revenue",
                          F.date_format(F.add_months(month_start, -months_back), "yyyy-MM").alias("_prior_month"))
    prior = trends.select(F.col("year_month").alias("_prior_month"), F.col("revenue").alias(prior_name))
    joined = keyed.join(prior, "_prior_month", "left")
    growth = F.when(F.col(prior_name) != 0, (F.col("revenue") - F.col(prior_name)) / F.col(prior_name))
    return joined.select("year_month", "revenue", prior_name, growth.alias("growth")).orderBy("year_month")


def revenue_mom_calendar(trends: DataFrame) -> DataFrame:
    """Growth over the previous calendar month (null when that month has no row)."""
    return _calendar_growth(trends, 1, "prior_month_revenue")


def revenue_yoy(trends: DataFrame) -> DataFrame:
    """Growth over the same calendar month a year earlier."""
    return _calendar_growth(trends, 12, "prior_year_revenue")
