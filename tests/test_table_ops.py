"""Dirty copies, review sampling, required columns and clustering on planted data.

Rows built here are made up for the tests.
"""

import math
import os

import pytest
from pyspark.sql import functions as F

from shoplens.functions import title_case
from shoplens.plans import clustering, cleaning, quality, table_ops
from shoplens.plans.tables import ShopTables
from shoplens.sources import MissingColumnsError, read_raw_table


def test_defects_are_found_in_dirty_copy_and_gone_after_cleaning(spark, sf001):
    shop = ShopTables.from_dir(spark, sf001)
    base = shop.customers.dropDuplicates(["customer_id"]).withColumn("age", F.col("age").cast("double")) \
        .withColumn("signup_date", F.col("signup_date").cast("string"))
    dirty = table_ops.inject_defects(base, "customer_id")
    not_title = F.col("city") != title_case("city")
    assert dirty.where(not_title).count() > 0
    assert dirty.count() > dirty.dropDuplicates().count()
    assert dirty.where(~F.col("age").between(13, 100)).count() > 0
    clean = cleaning.clean_customers(dirty).table
    assert clean.where(not_title).count() == 0
    assert clean.count() == clean.dropDuplicates().count()
    assert clean.where(~F.col("age").between(13, 100) | F.col("age").isNull()).count() == 0
    assert clean.where(F.col("email").isNull()).count() == 0
    assert dirty.select("customer_id").distinct().count() == clean.select("customer_id").distinct().count()


def test_inject_defects_is_repeatable(spark, sf001):
    raw = ShopTables.from_dir(spark, sf001).raw["customers"]
    a = table_ops.inject_defects(raw, "customer_id")
    b = table_ops.inject_defects(raw.repartition(5), "customer_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_review_sample_share_and_stability(spark, sf001):
    shop = ShopTables.from_dir(spark, sf001)
    sample = table_ops.review_sample(shop.orders, shop.order_items)
    candidates = shop.orders.where(F.col("order_status") == "Delivered") \
        .join(shop.order_items.select("order_id").distinct(), "order_id", "left_semi").count()
    share = sample.count() / candidates
    assert abs(share - 0.55) <= 4 / math.sqrt(candidates)
    again = table_ops.review_sample(shop.orders.repartition(3), shop.order_items.repartition(7))
    assert sample.exceptAll(again).count() == 0
    first = shop.order_items.groupBy("order_id").agg(F.min_by("product_id", "order_item_id").alias("p"))
    assert sample.join(first, "order_id").where(F.col("p") != F.col("product_id")).count() == 0


def test_missing_required_column_is_rejected(spark, sf0001, out_dir):
    broken = os.path.join(out_dir, "raw")
    for name in ("customers", "products", "shop_orders", "order_items", "payments", "shipping", "reviews"):
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "payments":
            df = df.drop("payment_status")
        df.write.parquet(os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(MissingColumnsError):
        read_raw_table(spark, broken, "payments")
    missing = [tuple(r) for r in quality.dq_required_columns(spark, broken).collect()]
    assert missing == [("payments", "payment_status")]


def test_kmeans_recovers_planted_clusters(spark):
    centres = [(10, 1, 100.0), (300, 1, 150.0), (20, 12, 9000.0), (200, 6, 3000.0)]
    rows = []
    for c, (r, f, m) in enumerate(centres):
        for i in range(40):
            rows.append((c * 1000 + i, r + (i % 5), f + (i % 2), m + 10.0 * (i % 7), c))
    rfm = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double, planted int")
    out = clustering.rfm_kmeans(rfm.drop("planted"))
    joined = out.join(rfm, "customer_id")
    pairs = {(r.planted, r.kmeans_cluster) for r in joined.select("planted", "kmeans_cluster").distinct().collect()}
    assert len(pairs) == 4 and len({p for p, _ in pairs}) == 4 and len({k for _, k in pairs}) == 4
    # Cluster ids follow ascending mean monetary value.
    profile = clustering.cluster_profile(out, rfm).orderBy("kmeans_cluster").collect()
    monetary = [r.avg_monetary for r in profile]
    assert monetary == sorted(monetary)
    # Every point sits with its nearest centre.
    z = out.groupBy("kmeans_cluster").agg(*[F.avg(c).alias(c) for c in clustering.Z]).collect()
    cent = {r.kmeans_cluster: [r[c] for c in clustering.Z] for r in z}
    for r in out.collect():
        d = {k: sum((r[c] - v[j]) ** 2 for j, c in enumerate(clustering.Z)) for k, v in cent.items()}
        assert d[r.kmeans_cluster] <= min(d.values()) + 1e-9


def test_kmeans_settles_and_handles_few_points(spark, sf001):
    rfm = ShopTables.from_dir(spark, sf001).rfm_segments
    out = clustering.rfm_kmeans(rfm).cache()
    centres = {r.kmeans_cluster: [r[z] for z in clustering.Z] for r in
               out.groupBy("kmeans_cluster").agg(*[F.avg(z).alias(z) for z in clustering.Z]).collect()}
    assert sorted(centres) == [0, 1, 2, 3]
    for row in out.collect():
        away = {k: math.dist([row[z] for z in clustering.Z], c) for k, c in centres.items()}
        assert away[row.kmeans_cluster] <= min(away.values()) + 1e-9
    few = spark.createDataFrame([(i, i % 2, 1, 10.0 * (i % 2)) for i in range(9)], "customer_id long, recency int, frequency long, monetary double")
    assert {(r.customer_id % 2, r.kmeans_cluster) for r in clustering.rfm_kmeans(few).collect()} == {(0, 0), (1, 1)}
    assert clustering.rfm_kmeans(few.where("false")).count() == 0
