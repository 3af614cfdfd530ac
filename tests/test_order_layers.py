"""Reports join and write no more than they need, and slices count only their own lines."""

import os

import pytest

from shoplens import jobs
from shoplens.plans.features import ORDERS_ENRICHED_COLUMNS
from shoplens.plans.reports import revenue
from shoplens.plans.tables import ShopTables


def tables_read(df):
    return {os.path.basename(path).removesuffix(".parquet") for path in df.inputFiles()}


@pytest.mark.parametrize("job, unread", [
    ("monthly_trends", {"payments", "shipping", "reviews"}), ("order_status_mix", {"payments", "shipping", "order_items", "products"}),
    ("payment_mix", {"shipping", "order_items"}), ("shipping_performance", {"payments", "order_items"})])
def test_reports_read_only_what_they_need(spark, sf0001, job, unread):
    assert not tables_read(getattr(jobs, job)(spark, sf0001)) & unread


def test_order_reports_write_nothing(spark, sf0001, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a report wrote a table")

    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", refuse)
    for job in ("monthly_trends", "kpi_summary", "top_customers", "state_revenue", "geographic_performance", "declining_customers"):
        assert getattr(jobs, job)(spark, sf0001).count()


def test_narrow_orders_agree_with_wide_ones(spark, sf0001):
    shop = ShopTables.from_dir(spark, sf0001)
    wide = shop.orders_enriched.cache()
    assert tuple(wide.columns) == ORDERS_ENRICHED_COLUMNS
    for columns in (("revenue", "city"), ("payment_method", "profit_margin"), ("is_first_order",), ("shipping_cost", "delivery_days")):
        narrow = shop.orders_with(*columns)
        assert not narrow.exceptAll(wide.select(*narrow.columns)).count() and narrow.count() == wide.count()
    with pytest.raises(ValueError, match="colour"):
        shop.orders_with("colour")
