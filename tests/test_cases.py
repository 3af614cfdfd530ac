"""Small hand-built cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import cleaning, features, rfm
from shoplens.plans.clv import customer_ltv
from shoplens.plans.reports import operations, products, revenue
from shoplens.sources.schemas import RAW_SCHEMAS

D = Decimal


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_quantity_filter_keeps_nulls(spark):
    items = raw(spark, "order_items", [(i, 1, 10, q, 5.0, 0.1) for i, q in enumerate([-2, 0, 1, 50, 51, None])])
    orders = spark.createDataFrame([(1,)], "order_id long")
    prods = spark.createDataFrame([(10,)], "product_id long")
    got = sorted((r.quantity is None, r.quantity) for r in cleaning.clean_order_items(items, orders, prods).table.collect())
    assert got == [(False, 1), (False, 50), (True, None)]


def test_age_repair_uses_floor_of_median(spark):
    rows = [(i, f"n{i}", None, "male", a, "x", "y", "2023-01-01") for i, a in enumerate([20.0, 31.0, 200.0, None])]
    got = sorted(r.age for r in cleaning.clean_customers(raw(spark, "customers", rows)).table.collect())
    assert got == [20, 25, 25, 31]


def test_discount_is_bounded_and_price_filled_by_product_median(spark):
    items = raw(spark, "order_items", [(1, 1, 10, 1, 10.0, None), (2, 1, 10, 1, 20.0, 0.95), (3, 1, 10, 1, None, -0.1),
                                       (4, 1, 11, 1, None, 0.1)])
    orders = spark.createDataFrame([(1,)], "order_id long")
    prods = spark.createDataFrame([(10,), (11,)], "product_id long")
    got = {r.order_item_id: (r.unit_price, r.discount)
           for r in cleaning.clean_order_items(items, orders, prods).table.collect()}
    assert got == {1: (D("10.00"), D("0.0000")), 2: (D("20.00"), D("0.9000")), 3: (D("15.00"), D("0.0000"))}


def test_rating_rounds_half_to_even_and_is_bounded(spark):
    rows = [(i, i, 1, 10, r, "2024-01-01", i) for i, r in enumerate([2.5, 4.5, 10.0, 0.0, None], start=1)]
    orders = spark.createDataFrame([(i,) for i in range(1, 6)], "order_id long")
    customers = spark.createDataFrame([(1,)], "customer_id long")
    prods = spark.createDataFrame([(10,)], "product_id long")
    got = {r.review_id: r.rating for r in
           cleaning.clean_reviews(raw(spark, "reviews", rows), orders, customers, prods).table.collect()}
    # the null takes the median of 2.5, 4.5, 10, 0 = 3.5, which rounds to 4
    assert got == {1: 2, 2: 4, 3: 5, 4: 1, 5: 4}


def test_line_money_and_margin(spark):
    items = spark.createDataFrame([(1, 1, 10, 2, D("100.00"), D("0.1000")), (2, 1, 11, 1, D("0.25"), D("0.5000"))],
                                  "order_item_id long, order_id long, product_id long, quantity int, "
                                  "unit_price decimal(18,2), discount decimal(5,4)")
    prods = spark.createDataFrame([(10, "a", "c", "s", "b", D("60.00"), D("100.00")),
                                   (11, "b", "c", "s", "b", D("0.10"), D("0.25"))],
                                  "product_id long, product_name string, category string, sub_category string, "
                                  "brand string, cost_price decimal(18,2), selling_price decimal(18,2)")
    got = {r.order_item_id: r for r in features.order_items_enriched(items, prods).collect()}
    a = got[1]
    assert (a.revenue, a.discount_amount, a.cost, a.profit, a.profit_margin) == (
        D("180.00"), D("20.00"), D("120.00"), D("60.00"), 0.3333)
    assert got[2].revenue == D("0.13")


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_status string, "
                                       "shipping_date date, delivery_date date, payment_id long")


def _empty_lines(spark):
    return spark.createDataFrame([], "order_item_id long, order_id long, product_id long, quantity int, "
                                     "unit_price decimal(18,2), discount decimal(5,4), category string, "
                                     "sub_category string, brand string, cost_price decimal(18,2), "
                                     "selling_price decimal(18,2), revenue decimal(18,2), discount_amount decimal(18,2), "
                                     "cost decimal(18,2), profit decimal(18,2), profit_margin double")


def test_cancelled_first_order_and_empty_parents(spark):
    orders = _orders(spark, [(1, 7, date(2024, 1, 1), "Cancelled", None, None, 11),
                             (2, 7, date(2024, 2, 1), "Delivered", date(2024, 2, 2), date(2024, 2, 5), 12)])
    customers = spark.createDataFrame([(7, "Ann", "a@x", "Female", 30, "C", "S", None),
                                       (8, "Bob", "b@x", "Male", 40, "C", "S", None)],
                                      "customer_id long, customer_name string, email string, gender string, age int, "
                                      "city string, state string, signup_date date")
    pay = spark.createDataFrame([], "payment_id long, order_id long, payment_method string, payment_status string, "
                                    "payment_amount decimal(18,2)")
    ship = spark.createDataFrame([], "shipping_id long, order_id long, shipping_date date, delivery_date date, "
                                     "shipping_method string, shipping_cost decimal(18,2)")
    oe = features.orders_enriched(orders, _empty_lines(spark), customers, pay, ship)
    rows = {r.order_id: r for r in oe.collect()}
    assert rows[1].is_first_order and not rows[2].is_first_order
    assert rows[2].is_repeat_customer and rows[2].customer_order_seq == 2
    assert rows[2].revenue == D("0.00") and rows[2].item_count == 0 and rows[2].delivery_days == 4
    cf = {r.customer_id: r for r in features.customer_features(oe, customers).collect()}
    assert cf[7].order_count == 1 and not cf[7].is_repeat_customer
    assert cf[8].order_count == 0 and cf[8].total_revenue == D("0.00") and cf[8].first_order_date is None
    by_order = revenue.monthly_trends(features.valid_orders(oe)).collect()
    assert [r.year_month for r in by_order] == ["2024-02"]
    segs = rfm.rfm_segments(oe, customers).collect()
    assert [r.customer_id for r in segs] == [7]


def test_all_125_score_triples_segment_counts(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = {r.segment: r["count"] for r in
              df.select(rfm.assign_segment(F.col("r"), F.col("f"), F.col("m")).alias("segment"))
                .groupBy("segment").count().collect()}
    assert counts == {"Champions": 8, "Loyal Customers": 16, "Potential Loyalists": 20, "New Customers": 10,
                      "At Risk": 8, "Can't Lose Them": 4, "Hibernating": 58, "Lost": 1}


def test_clv_floor_and_cap(spark):
    rows = [(1, "a", "c", "s", 1, D("100.00"), D("100.00"), 0), (2, "b", "c", "s", 4, D("400.00"), D("100.00"), 900),
            (3, "c", "c", "s", 0, D("0.00"), D("0.00"), 0)]
    cf = spark.createDataFrame(rows, "customer_id long, customer_name string, city string, state string, "
                                     "order_count bigint, total_revenue decimal(18,2), average_order_value decimal(18,2), "
                                     "customer_tenure_days int")
    got = {r.customer_id: (r.clv, r.clv_tier) for r in customer_ltv(cf).collect()}
    assert got == {1: (150.0, "Low"), 2: (480.0, "Top")}


def test_late_rate_definitions_differ(spark):
    ship = spark.createDataFrame([(1, 1, date(2024, 1, 1), date(2024, 1, 10), "Ground", D("5.00")),
                                  (2, 2, date(2024, 1, 1), None, "Ground", D("5.00"))],
                                 "shipping_id long, order_id long, shipping_date date, delivery_date date, "
                                 "shipping_method string, shipping_cost decimal(18,2)")
    orders = spark.createDataFrame([(1, 9), (2, None)], "order_id long, delivery_days int")
    assert operations.late_delivery_rate(ship).first().late_delivery_rate_pct == 100.0
    assert operations.shipping_performance(ship, orders).first().late_delivery_rate_pct == 50.0


def test_cancellation_rate_counts_lines(spark):
    lines = spark.createDataFrame([(1, "Toys"), (1, "Toys")], "order_id long, category string")
    orders = spark.createDataFrame([(1, "Cancelled")], "order_id long, order_status string")
    assert products.category_cancellation_rate(lines, orders).first().cancellation_rate_pct == 200.0
    assert products.category_cancellation_rate(lines, orders, distinct_orders=True).first().cancellation_rate_pct == 100.0


def test_missing_month_growth(spark):
    trends = spark.createDataFrame([("2024-01", 100.0), ("2024-03", 150.0)], "year_month string, revenue double")
    cal = {r.year_month: r.growth for r in revenue.revenue_mom_calendar(trends).collect()}
    assert cal == {"2024-01": None, "2024-03": None}
    v = spark.createDataFrame([(1, date(2024, 1, 5), "2024-01", D("100.00"), D("1.00")),
                               (2, date(2024, 3, 5), "2024-03", D("150.00"), D("1.00"))],
                              "order_id long, order_date date, year_month string, revenue decimal(18,2), "
                              "profit decimal(18,2)")
    rows = revenue.revenue_mom(v).collect()
    assert [r.mom_growth_pct for r in rows] == [None, 50.0]


@pytest.mark.parametrize("status", [None, "  delivered", "SHIPPED "])
def test_order_status_normalised(spark, status):
    rows = [(1, 7, "2024-01-02", status, None, "2023-12-28", 11, 1, None)]
    customers = spark.createDataFrame([(7,)], "customer_id long")
    got = cleaning.clean_orders(raw(spark, "shop_orders", rows), customers).table.first()
    assert got.order_status == {None: "Unknown", "  delivered": "Delivered", "SHIPPED ": "Shipped"}[status]
    assert got.delivery_date is None


def test_orders_are_cleaned_in_many_tasks_without_broadcasting_customers(spark, capsys):
    rows = [(1, 5, "2024-01-02", "Delivered", None, None, 9, 1, None), (1, 6, "2024-01-03", "Delivered", None, None, 9, 2, None),
            (2, 6, "2024-01-04", "Delivered", None, None, 8, 3, None), (2, 5, "2024-01-05", "Delivered", None, None, 8, 4, None)]
    customers = spark.createDataFrame([(5,), (5,)], "customer_id long")
    table = cleaning.clean_orders(raw(spark, "shop_orders", rows), customers).table
    assert [(r.order_id, r.customer_id) for r in table.collect()] == [(1, 5)]  # the first row of order 2 has no customer
    assert table.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.explain()
    assert "Broadcast" not in capsys.readouterr().out
