"""Recency, frequency and monetary (RFM) scoring and segmentation.

R scores bin recency by value against its interpolated quintile edges, so
equal recencies share a score; F and M scores bin by exact rank (ties broken
by customer id), so every score holds a fifth of the customers. Ranks come
from the distributed exact row number, not from a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, money_out, pct, round_out, safe_ratio
from shoplens.operators import (
    bounded_quantiles,
    ntile_from_rank,
    rank_bin,
    rank_by_value_buckets,
    sequence_numbers,
    with_scalars,
)
from shoplens.plans.features import customer_dimension, valid_orders
from shoplens.sources.sinks import materialize

SCORE_BINS = 5
RECENCY_EDGES = {"p20": 0.2, "p40": 0.4, "p60": 0.6, "p80": 0.8}

# Segment names in business order (the order reports sort by).
SEGMENT_ORDER = (
    "Champions", "Loyal Customers", "Potential Loyalists", "New Customers",
    "At Risk", "Can't Lose Them", "Hibernating", "Lost",
)

SEGMENT_DESCRIPTIONS = {
    "Champions": "Scores of 4 or 5 on recency, frequency and monetary value",
    "Loyal Customers": "Frequency of 4 or 5, monetary value of 3 or more, recency of 2 or more",
    "Potential Loyalists": "Recency of 4 or 5 with a frequency of 2 or 3",
    "New Customers": "Recency of 4 or 5 with the lowest frequency",
    "At Risk": "Recency of 1 or 2 with frequency and monetary value of 3 or more",
    "Can't Lose Them": "Recency of 1 with frequency and monetary value of 4 or 5",
    "Hibernating": "No other rule fits, mostly scores of 1 and 2",
    "Lost": "A score of 1 three times",
}

RFM_SEGMENT_COLUMNS = (
    "customer_id", "customer_name", "city", "state", "recency", "frequency", "monetary",
    "R_score", "F_score", "M_score", "RFM_score", "RFM_sum", "segment", "segment_description")


def assign_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching rule wins; unmatched combinations are Hibernating."""
    total = r + f + m
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
             .when((f >= 4) & (m >= 3) & (r >= 2), "Loyal Customers")
             .when((r >= 4) & f.between(2, 3), "Potential Loyalists")
             .when((r >= 4) & (f <= 2), "New Customers")
             .when((r == 1) & (f >= 4) & (m >= 4), "Can't Lose Them")
             .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
             .when((r <= 2) & (f <= 2) & (m <= 2) & (total > 3), "Hibernating")
             .when((r == 1) & (f == 1) & (m == 1), "Lost")
             .otherwise("Hibernating"))


def segment_sort_order(segment: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), segment).cast("int")


def rfm_base(orders_enriched_df: DataFrame, extra_day: bool = True) -> DataFrame:
    """Per customer with a dated valid order: recency, frequency, monetary.

    The reference date is the latest valid order date, plus one day when
    ``extra_day`` (the scoring job) and without it (the tile variant).
    """
    v = valid_orders(orders_enriched_df)
    per_customer = v.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count("*").alias("frequency"),
        F.sum("revenue").alias("monetary")).where(F.col("_last").isNotNull())
    ref = v.agg(F.max("order_date").alias("_ref"))
    shift = 1 if extra_day else 0
    return (with_scalars(per_customer, ref)
            .select("customer_id",
                    F.datediff(F.date_add("_ref", shift), "_last").cast("int").alias("recency"),
                    F.col("frequency").cast("bigint"),
                    F.col("monetary").cast(MONEY)))


def rfm_scores(base: DataFrame) -> DataFrame:
    """Add R_score, F_score, M_score, RFM_score and RFM_sum."""
    base = materialize(base, "rfm-base")
    edges = bounded_quantiles(base, "recency", RECENCY_EDGES)
    below = sum(F.when(F.col(e) < F.col("recency"), 1).otherwise(0) for e in RECENCY_EDGES)
    scored = with_scalars(base, edges).withColumn("R_score", (F.lit(5) - below).cast("int")) \
                 .drop(*RECENCY_EDGES)
    # Order counts have few distinct values: rank them by value buckets. Revenue is
    # nearly unique per customer: rank it with the range-partitioned row number.
    by_f = rank_by_value_buckets(scored, "frequency", "customer_id", name="_f_rank")
    by_m = sequence_numbers(by_f, ["monetary", "customer_id"], name="_m_rank")
    n = by_m.count
    r, f, m = F.col("R_score"), F.col("F_score"), F.col("M_score")
    return (by_m.df
            .withColumn("F_score", rank_bin("_f_rank", n, SCORE_BINS))
            .withColumn("M_score", rank_bin("_m_rank", n, SCORE_BINS))
            .drop("_f_rank", "_m_rank")
            .withColumn("RFM_score", F.concat(r.cast("string"), f.cast("string"), m.cast("string")))
            .withColumn("RFM_sum", (r + f + m).cast("int")))


def rfm_segments(orders_enriched_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Scored and segmented active customers with their name and location."""
    scored = rfm_scores(rfm_base(orders_enriched_df))
    describe = F.create_map(*[x for k, v in SEGMENT_DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    seg = assign_segment(F.col("R_score"), F.col("F_score"), F.col("M_score"))
    return (scored.join(customer_dimension(customers), "customer_id", "left")
            .withColumn("segment", seg)
            .withColumn("segment_description", describe[F.col("segment")])
            .select(*RFM_SEGMENT_COLUMNS))


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: size, revenue, means and shares, in business order."""
    per = rfm.groupBy("segment").agg(
        F.count("*").alias("customer_count"), F.sum("monetary").alias("_rev"),
        F.sum("frequency").alias("_freq"), F.sum("recency").alias("_rec"))
    totals = rfm.agg(F.count("*").alias("_all_n"), F.sum("monetary").alias("_all_rev"))
    return (with_scalars(per, totals)
            .select("segment", segment_sort_order(F.col("segment")).alias("sort_order"),
                    "customer_count",
                    money_out("_rev").alias("total_revenue"),
                    round_out(safe_ratio("_rev", "customer_count")).alias("avg_revenue"),
                    round_out(safe_ratio("_freq", "customer_count")).alias("avg_frequency"),
                    round_out(safe_ratio("_rec", "customer_count"), 1).alias("avg_recency"),
                    pct("customer_count", "_all_n").alias("pct_of_customers"),
                    pct("_rev", "_all_rev").alias("pct_of_revenue"))
            .orderBy("sort_order"))


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """The segment summary without the revenue share, largest revenue first."""
    return (rfm_segment_summary(rfm)
            .select("segment", "customer_count", "total_revenue", "avg_revenue", "avg_frequency", "avg_recency",
                    "pct_of_customers")
            .orderBy(F.col("total_revenue").desc(), "segment"))


def rfm_ntile(orders_enriched_df: DataFrame, top: int = 20) -> DataFrame:
    """Equal-count tile scoring (SQL NTILE semantics); the ``top`` customers by score sum."""
    base = materialize(rfm_base(orders_enriched_df, extra_day=False), "rfm-tile-base")
    by_r = rank_by_value_buckets(base, "recency", "customer_id", name="_r_rank")
    by_f = rank_by_value_buckets(by_r, "frequency", "customer_id", name="_f_rank")
    by_m = sequence_numbers(by_f, ["monetary", "customer_id"], name="_m_rank")
    n = by_m.count
    scored = (by_m.df
              .withColumn("r_score", (F.lit(6) - ntile_from_rank("_r_rank", n, SCORE_BINS)).cast("int"))
              .withColumn("f_score", ntile_from_rank("_f_rank", n, SCORE_BINS))
              .withColumn("m_score", ntile_from_rank("_m_rank", n, SCORE_BINS))
              .withColumn("rfm_sum", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")))
    return (scored.orderBy(F.col("rfm_sum").desc(), F.col("customer_id")).limit(top)
            .select("customer_id", "recency", "frequency", money_out("monetary").alias("monetary"),
                    "r_score", "f_score", "m_score", "rfm_sum"))


def _segment_filter(rfm: DataFrame, segments: tuple[str, ...]) -> DataFrame:
    return rfm.where(F.col("segment").isin(*segments))


HIGH_VALUE = ("Champions", "Loyal Customers")
WINBACK = ("At Risk", "Can't Lose Them")


def high_value_by_state(rfm: DataFrame, top: int = 15) -> DataFrame:
    agg = _segment_filter(rfm, HIGH_VALUE).groupBy("segment", "state").agg(
        F.count("*").alias("customer_count"), F.sum("monetary").alias("_rev"))
    return (agg.orderBy(F.col("_rev").desc(), "segment", F.col("state").asc_nulls_first()).limit(top)
            .select("segment", "state", F.col("customer_count").cast("bigint"),
                    money_out("_rev").alias("segment_state_revenue")))


def high_value_top_states(rfm: DataFrame, top: int = 10) -> DataFrame:
    agg = (_segment_filter(rfm, HIGH_VALUE).where(F.col("state").isNotNull())
           .groupBy("state").agg(F.count("*").alias("customers")))
    return agg.orderBy(F.col("customers").desc(), "state").limit(top)


def winback_targets(rfm: DataFrame, top: int = 20) -> DataFrame:
    rows = _segment_filter(rfm, WINBACK).orderBy(F.col("monetary").desc(), "customer_id").limit(top)
    return rows.select("customer_id", "customer_name", "city", "state", "recency", "frequency",
                       money_out("monetary").alias("monetary"), "segment")


def winback_exposure(rfm: DataFrame) -> DataFrame:
    return _segment_filter(rfm, WINBACK).agg(
        F.count("*").alias("customers"),
        money_out(F.coalesce(F.sum("monetary"), F.lit(0))).alias("revenue"))


def segment_concentration(rfm: DataFrame) -> DataFrame:
    champ = F.col("segment") == "Champions"
    top_two = F.col("segment").isin(*HIGH_VALUE)
    agg = rfm.agg(
        F.count("*").alias("_n"), F.sum("monetary").alias("_rev"),
        F.count_if(champ).alias("_cn"), F.sum(F.when(champ, F.col("monetary"))).alias("_crev"),
        F.count_if(top_two).alias("_tn"), F.sum(F.when(top_two, F.col("monetary"))).alias("_trev"))
    zero = F.lit(0).cast(MONEY)
    return agg.select(
        pct("_cn", "_n").alias("champions_customer_pct"),
        pct(F.coalesce("_crev", zero), "_rev").alias("champions_revenue_pct"),
        pct("_tn", "_n").alias("top_two_customer_pct"),
        pct(F.coalesce("_trev", zero), "_rev").alias("top_two_revenue_pct"),
        F.when(F.col("_rev") != 0, F.coalesce("_crev", zero).cast("double") / F.col("_rev").cast("double"))
         .alias("champions_revenue_share"))


def rfm_heatmap(rfm: DataFrame) -> DataFrame:
    """Mean monetary by F score (rows, 5 first) and R score (columns r1..r5)."""
    grid = (rfm.groupBy("F_score").pivot("R_score", list(range(1, 6)))
               .agg(safe_ratio(F.sum("monetary"), F.count("monetary"))))
    return grid.select(F.col("F_score").cast("int"),
                       *[F.col(str(i)).cast("double").alias(f"r{i}") for i in range(1, 6)]) \
               .orderBy(F.col("F_score").desc())
