"""Mailing lists and reports on made-up orders, with results worked out by hand."""

from datetime import date
from decimal import Decimal as D

import pytest

from shoplens.plans import campaigns
from shoplens.plans.reports import baskets, customers, operations, products
from shoplens.sources import LayerStore


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, 1, date(2024, 1, 5), "Delivered", D("100.00")), (2, 1, date(2024, 2, 5), "Delivered", D("40.00")),
            (3, 1, None, "Delivered", D("10.00")), (4, 2, date(2024, 3, 1), "Cancelled", D("100.00")),
            (5, 2, date(2024, 4, 9), "Shipped", D("30.00")), (6, 3, date(2024, 5, 9), "Returned", D("5.00"))]
    return spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_status string, revenue decimal(18,2)")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(1, 10, "Toys", 1, "0.0", "100.00"), (2, 10, "Toys", 1, "0.1", "20.00"), (2, 11, "Books", 2, "0.2", "20.00"),
            (2, 11, "Books", 1, "0.0", None), (4, 12, "Games", 1, "0.3", "50.00"), (4, 12, "Games", 1, "0.3", "50.00"),
            (5, 12, None, 3, "0.0", "30.00"), (3, 11, "Books", 1, "0.0", "10.00")]
    return spark.createDataFrame([(o, p, c, q, D(d), r and D(r)) for o, p, c, q, d, r in rows],
                                 "order_id long, product_id long, category string, quantity int, discount decimal(5,4), revenue decimal(18,2)")


def test_lists_name_the_last_category_and_replace_the_last_run(spark, orders, lines, out_dir):
    segments = spark.createDataFrame([(1, "Champions", D("150.00")), (2, "At Risk", D("30.00")), (3, "Lost", D("5.00"))],
                                     "customer_id long, segment string, monetary decimal(18,2)")
    people = spark.createDataFrame([(1, "b@x.test"), (1, "a@x.test"), (2, "unknown@unknown.com")], "customer_id long, email string")
    store = LayerStore(spark, out_dir)
    lists = campaigns.campaign_lists(segments, people, orders, lines)
    campaigns.publish_campaigns(lists.where("customer_id = 2"), store, "first")
    found = {tuple(r) for r in campaigns.publish_campaigns(lists, store, "second").collect()}
    # Both categories of order 2 brought 20.00, and the first by name counts; the only line of order 5 has none.
    assert found == {(1, "a@x.test", "Champions", "Retention", D("150.00"), "Books"), (2, None, "At Risk", "Win-back", D("30.00"), None)}
    current = store.current()
    sizes = {n: spark.read.option("header", True).csv(current[f"campaign_{n}"]).count() for n in ("retention", "win-back")}
    assert sizes == {"retention": 1, "win-back": 1} and len(store.replaced()) == 4


def test_retention_counts_orders_from_the_signup_month_on(spark, orders):
    people = spark.createDataFrame([(1, date(2024, 1, 9)), (1, date(2024, 3, 9)), (2, date(2024, 1, 31)), (3, None), (4, date(2024, 4, 1))],
                                   "customer_id long, signup_date date")
    found = [tuple(r) for r in customers.cohort_retention(orders, people).collect()]
    assert found == [("2024-01", 1, 2, 1, 1, 50.0, 50.0), ("2024-01", 3, 2, 1, 1, 50.0, 50.0), ("2024-04", 1, 1, 0, 0, 0.0, 0.0)]


def test_reconciliation_counts_only_money_kept(spark, orders):
    paid = spark.createDataFrame([(1, "Failed", D("100.00")), (2, "Success", D("30.00")), (2, "Success", D("10.05")),
                                  (4, "Success", D("100.00")), (5, None, D("29.94"))],
                                 "order_id long, payment_status string, payment_amount decimal(18,2)")
    found = {r[0]: tuple(r)[3:] for r in operations.payment_reconciliation(orders, paid).collect()}
    assert found == {1: (D("100.00"), D("0.00"), True, D("100.00")), 2: (D("40.05"), D("40.05"), True, D("-0.05")),
                     3: (D("0.00"), D("0.00"), False, D("10.00")), 4: (D("100.00"), D("100.00"), True, D("-100.00")),
                     5: (D("29.94"), D("0.00"), False, D("30.00")), 6: (D("0.00"), D("0.00"), False, D("5.00"))}


def test_cancelled_orders_count_once(orders, lines):
    found = {r[0]: tuple(r)[1:] for r in products.category_cancellation_rate_true(lines, orders).collect()}
    assert found["Games"] == (1, 1, 100.0, 200.0) and found["Toys"] == (2, 0, 0.0, 0.0) and found[None] == (1, 0, 0.0, 0.0)


def test_lift_compares_with_chance(spark):
    held = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 3)], "order_id long, product_id long")
    assert [tuple(r) for r in baskets.product_affinity(held).collect()] == [(1, 2, 1, 1, 1, 2.0)]


def test_deeper_discounts_that_sell_more_give_a_rising_slope(spark):
    days = spark.createDataFrame([(1, date(2024, 1, 1), "Delivered"), (2, date(2024, 2, 1), "Delivered")], "order_id long, order_date date, order_status string")
    sold = spark.createDataFrame([(1, 1, 10, D("0")), (1, 2, 990, D("0")), (2, 1, 15, D("0.1")), (2, 2, 985, D("0"))],
                                 "order_id long, product_id long, quantity int, discount decimal(5,4)")
    found = {r.product_id: r for r in products.discount_response(sold, days).collect()}
    assert found[1].volume_effect == pytest.approx(5) and found[1].months == 2 and found[2].volume_effect is None
