"""Mailing lists for the customer segments that call for a campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY
from shoplens.plans.cleaning import UNKNOWN_EMAIL
from shoplens.plans.features import valid_orders
from shoplens.sources.layers import LayerStore

#: Campaign of each segment; other segments get no mail.
CAMPAIGNS = {
    "Champions": "Retention", "Loyal Customers": "Retention",
    "At Risk": "Win-back", "Can't Lose Them": "Win-back",
    "Hibernating": "Re-engagement",
}


def last_categories(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The category with the most revenue in each customer's last dated valid order."""
    dated = valid_orders(orders).where(F.col("order_date").isNotNull())
    last = dated.groupBy("customer_id").agg(F.max(F.struct("order_date", "order_id")).alias("_last"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))
    spent = (lines.where(F.col("category").isNotNull())
             .join(last.select("customer_id", F.col("_last.order_id").alias("order_id")), "order_id")
             .groupBy("customer_id", "category").agg(F.sum(revenue).alias("_spent")))
    best = F.min(F.struct((-F.col("_spent")).alias("_least"), "category"))
    return spent.groupBy("customer_id").agg(best["category"].alias("last_category"))


def campaign_lists(segments: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers to write to, with an address if one is known and the category they bought last."""
    campaign = F.create_map(*[F.lit(x) for pair in CAMPAIGNS.items() for x in pair])
    chosen = (segments.where(F.col("segment").isin(*CAMPAIGNS))
              .select("customer_id", "segment", campaign[F.col("segment")].alias("campaign"), "monetary"))
    emails = customers.where(F.col("email") != UNKNOWN_EMAIL).groupBy("customer_id").agg(F.min("email").alias("email"))
    return (chosen.join(emails, "customer_id", "left").join(last_categories(orders, lines), "customer_id", "left")
            .select("customer_id", "email", "segment", "campaign", "monetary", "last_category"))


def publish_campaigns(lists: DataFrame, store: LayerStore, run_id: str) -> DataFrame:
    """Write one headed CSV list per campaign, which then replace those of the last run together."""
    paths = {"campaign_lists": store.write("campaign_lists", lists)}
    written = store.spark.read.parquet(paths["campaign_lists"])
    for campaign in sorted(set(CAMPAIGNS.values())):
        name = f"campaign_{campaign.lower()}"
        paths[name] = store.new_path(name)
        written.where(F.col("campaign") == campaign).write.option("header", True).csv(paths[name])
    store.finish(run_id, "campaigns", paths)
    return written
