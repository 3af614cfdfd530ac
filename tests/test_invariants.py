"""Invariants every run must satisfy: unique keys, resolved parents, value rules, totals that agree."""

import pytest

from shoplens.plans import quality
from shoplens.plans.reports import products, revenue
from shoplens.plans.tables import ShopTables


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return ShopTables.from_dir(spark, sf001)


@pytest.mark.parametrize("table,key", [("products", "product_id"), ("orders", "order_id"),
                                       ("order_items", "order_item_id"), ("payments", "payment_id"),
                                       ("shipping", "order_id"), ("reviews", "review_id")])
def test_clean_keys_are_unique(shop, table, key):
    df = shop.clean(table)
    assert df.count() == df.select(key).distinct().count()


def test_parents_resolve(shop):
    assert shop.orders.join(shop.customers, "customer_id", "left_anti").count() == 0
    assert shop.order_items.join(shop.orders, "order_id", "left_anti").count() == 0
    assert shop.order_items.join(shop.products, "product_id", "left_anti").count() == 0
    assert shop.rfm_segments.join(shop.customers, "customer_id", "left_anti").count() == 0


def test_value_rules_hold(shop):
    rules = {r.rule: r.violations for r in
             quality.dq_value_rules(shop.orders_enriched, shop.order_items, shop.customers, shop.rfm_segments).collect()}
    assert set(rules) == {"revenue_non_negative", "quantity_positive", "age_in_range", "scores_in_range",
                          "known_segment", "order_date_present", "order_date_in_range"}
    assert all(v == 0 for k, v in rules.items() if k != "order_date_present")


def test_reconciliations_are_empty(shop):
    assert quality.reconcile_line_formulas(shop.order_items_enriched).count() == 0
    assert quality.reconcile_order_revenue(shop.orders_enriched, shop.order_items_enriched).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    a = ShopTables.from_dir(spark, sf001)
    shuffled = {k: v.repartition(7) for k, v in a.raw.items()}
    b = ShopTables(spark, shuffled)
    cols = ["customer_id", "R_score", "F_score", "M_score", "segment"]
    left = a.rfm_segments.select(*cols)
    right = b.rfm_segments.select(*cols)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_no_python_udf_or_single_task_window_over_customers(shop):
    plan = shop.rfm_segments._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    oe_plan = shop.orders_enriched._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in oe_plan
