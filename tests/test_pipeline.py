"""The staged pipeline, its restart behaviour and the incremental order refresh."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.plans import pipeline
from shoplens.plans.tables import ShopTables
from shoplens.sources import LayerStore, load_raw, store_tables, stored_tables
from shoplens.streaming import OrderRefresh


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_refresh_counts_and_rerun(spark, sf0001, out_dir):
    counts = {r.table_name: r.row_count for r in pipeline.full_refresh(spark, sf0001, out_dir).collect()}
    shop = ShopTables.from_dir(spark, sf0001)
    assert counts["orders_clean"] == shop.orders.count()
    assert counts["order_items_enriched"] == shop.order_items_enriched.count()
    assert counts["customer_lifetime_value"] == shop.customer_ltv.count()
    assert len(counts) == 24
    first = _rows(LayerStore(spark, out_dir).read("rfm_segments"))
    pipeline.full_refresh(spark, sf0001, out_dir)
    assert _rows(LayerStore(spark, out_dir).read("rfm_segments")) == first
    assert spark.sql("select count(*) from orders").first()[0] == counts["orders_enriched"]


def test_restart_resumes_after_failed_stage(spark, sf0001, out_dir, monkeypatch):
    p = pipeline.Pipeline(spark, load_raw(spark, sf0001), out_dir)
    calls = []
    original = pipeline.Pipeline.segments

    def failing(self):
        calls.append("segments")
        raise RuntimeError("stage failed")

    monkeypatch.setattr(pipeline.Pipeline, "segments", failing)
    with pytest.raises(RuntimeError):
        p.run()
    store = LayerStore(spark, out_dir)
    assert store.finished(store.open_run()) == {"clean", "features"}
    assert store.read("orders_enriched").count() > 0

    ran = []
    for stage in pipeline.STAGES:
        monkeypatch.setattr(pipeline.Pipeline, stage,
                            (lambda orig, name: lambda self: (ran.append(name), orig(self))[1])(
                                original if stage == "segments" else getattr(pipeline.Pipeline, stage), stage))
    p.run()
    assert ran == ["segments", "lifetime_value", "publish"]
    assert store.open_run() is None


def test_failed_writes_leave_the_last_tables(spark, out_dir):
    store = LayerStore(spark, out_dir)
    numbers = lambda n: spark.range(n).toDF("n")
    store.finish("a", "first", {name: store.write(name, numbers(3)) for name in ("x", "y")})
    store.write("x", numbers(5))  # its stage never finishes
    with pytest.raises(Exception, match="made to fail"):
        store.write("y", numbers(5).select(F.raise_error(F.lit("made to fail"))))
    assert (store.read("x").count(), store.read("y").count(), store.replaced()) == (3, 3, [])
    old = store.current()["x"]
    store.finish("b", "first", {"x": store.write("x", numbers(7))})
    assert (store.read("x").count(), store.read("y").count(), store.replaced()) == (7, 3, [old])


def test_stored_tables_are_replaced_and_found_by_new_sessions(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_tables")
    store_tables(spark, {"other": spark.range(1)}, "kept_tables")
    for n in (4, 2):
        store_tables(spark, {"numbers": spark.range(n).withColumn("twice", F.col("id") * 2)}, "kept_tables")
        assert [tuple(r) for r in stored_tables(spark, ["numbers", "other"], "kept_tables").collect()] == [("numbers", n, 2), ("other", 1, 1)]


def test_incremental_refresh_equals_full_clean(spark, sf0001, out_dir):
    shop = ShopTables.from_dir(spark, sf0001)
    raw_orders, customers = shop.raw["shop_orders"], shop.customers
    refresh = OrderRefresh(spark, f"{out_dir}/orders-state")
    merged = refresh.run(raw_orders, stop_after=5)
    assert len(merged) == 5
    assert refresh.committed() == merged
    refresh.run(raw_orders)
    full = _rows(shop.orders)
    assert _rows(refresh.table(customers)) == full
    # Rerunning a committed batch changes nothing.
    batch = refresh.committed()[3]
    refresh.merge_batch(batch, raw_orders.where(F.date_format("loaded_at", "yyyy-MM") == batch))
    assert _rows(refresh.table(customers)) == full


def test_rows_loaded_later_in_a_merged_month_are_merged(spark, out_dir):
    law = ("order_id bigint, customer_id bigint, order_date string, order_status string, shipping_date string, "
           "delivery_date string, payment_id bigint, ingest_seq bigint, loaded_at timestamp")
    row = lambda i, day: (i, 1, "2024-01-02", "Delivered", None, None, i, i, day and datetime(2024, 1, day))
    refresh = OrderRefresh(spark, f"{out_dir}/late-rows")
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    first, later = [row(1, 10)], [row(1, 10), row(2, 25)]
    assert refresh.run(spark.createDataFrame(first, law)) == ["2024-01"]
    assert refresh.run(spark.createDataFrame(later, law)) == ["2024-01"]
    assert refresh.run(spark.createDataFrame(later, law)) == []
    assert sorted(r.order_id for r in refresh.table(customers).collect()) == [1, 2]
    assert refresh.run(spark.createDataFrame([*later, row(3, None)], law)) == ["0000-00"]
    assert sorted(r.order_id for r in refresh.table(customers).collect()) == [1, 2, 3]
