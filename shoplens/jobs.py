"""Entry points: one function per job, each taking (spark, raw_dir).

``raw_dir`` is the folder holding the seven raw exports as Parquet
(``customers``, ``products``, ``shop_orders``, ``order_items``, ``payments``,
``shipping``, ``reviews``). Every job cleans and enriches what it needs from
those tables; jobs that write layers put them under the session's shared
work folder (see ``shoplens.session``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from shoplens.plans import campaigns, clustering, pipeline, quality, table_ops
from shoplens.plans import clv as clv_plans
from shoplens.plans import rfm as rfm_plans
from shoplens.plans.features import feature_summary, valid_lines
from shoplens.plans.rejected import cleaning_audit as count_rules
from shoplens.plans.rejected import judge_all, quarantine
from shoplens.plans.reports import customers as cust
from shoplens.plans.reports import dashboard as dash
from shoplens.plans.reports import operations as ops
from shoplens.plans.reports import products as prod
from shoplens.plans.reports import revenue as rev
from shoplens.plans.reports.baskets import product_affinity as product_pairs
from shoplens.plans.tables import ShopTables
from shoplens.session import stable_path
from shoplens.sources import LayerStore, load_raw, store_tables, stored_tables
from shoplens.streaming import refresh_orders


def _t(spark: SparkSession, raw_dir: str) -> ShopTables:
    return ShopTables.from_dir(spark, raw_dir)


def _out(spark: SparkSession, raw_dir: str, job: str) -> str:
    """A stable output folder per job and input, so reruns overwrite the last run."""
    digest = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return stable_path(spark, job, digest)


# -- pipeline stages -----------------------------------------------------------------------
def full_refresh(spark, raw_dir):
    return pipeline.full_refresh(spark, raw_dir, _out(spark, raw_dir, "full_refresh"))


def clean_raw_tables(spark, raw_dir):
    return pipeline.clean_raw_tables(spark, raw_dir, _out(spark, raw_dir, "clean_raw_tables"))


def build_features(spark, raw_dir):
    return pipeline.build_features(spark, raw_dir, _out(spark, raw_dir, "build_features"))


def publish_dashboard(spark, raw_dir):
    return pipeline.publish_dashboard(spark, raw_dir, _out(spark, raw_dir, "publish_dashboard"))


def persistent_catalog(spark, raw_dir):
    """Store the eight analysis tables in the catalog's ``shoplens`` database, for any later session."""
    t = _t(spark, raw_dir)
    tables = {"customers": t.customers, "products": t.products, "orders": t.orders_enriched, "order_items": t.order_items_enriched,
              "payments": t.payments, "shipping": t.shipping, "reviews": t.reviews, "rfm_segments": t.rfm_segments}
    store_tables(spark, tables, "shoplens")
    return stored_tables(spark, list(tables), "shoplens")


def incremental_order_refresh(spark, raw_dir):
    raw = load_raw(spark, raw_dir)
    from shoplens.plans.cleaning import clean_customers
    customers = clean_customers(raw["customers"]).table
    return refresh_orders(spark, raw["shop_orders"], customers, _out(spark, raw_dir, "order-refresh"))


# -- cleaning ------------------------------------------------------------------------------
def clean_customers(spark, raw_dir):
    return _t(spark, raw_dir).customers


def clean_products(spark, raw_dir):
    return _t(spark, raw_dir).products


def clean_orders(spark, raw_dir):
    return _t(spark, raw_dir).orders


def clean_order_items(spark, raw_dir):
    return _t(spark, raw_dir).order_items


def clean_payments(spark, raw_dir):
    return _t(spark, raw_dir).payments


def clean_shipping(spark, raw_dir):
    return _t(spark, raw_dir).shipping


def clean_reviews(spark, raw_dir):
    return _t(spark, raw_dir).reviews


def cleaning_audit(spark, raw_dir):
    t = _t(spark, raw_dir)
    return count_rules(judge_all(t.raw, t.customers, t.products, t.orders), t.cleaned.products)


# -- table operations ----------------------------------------------------------------------
def payment_amount_due(spark, raw_dir):
    t = _t(spark, raw_dir)
    return table_ops.payment_amount_due(t.orders, t.order_items)


def review_sample(spark, raw_dir):
    t = _t(spark, raw_dir)
    return table_ops.review_sample(t.orders, t.order_items)


def inject_defects(spark, raw_dir):
    t = _t(spark, raw_dir)
    return table_ops.inject_defects(t.raw["customers"], "customer_id")


# -- data quality --------------------------------------------------------------------------
def dq_row_counts(spark, raw_dir):
    return quality.dq_row_counts(_t(spark, raw_dir).raw)


def dq_required_columns(spark, raw_dir):
    return quality.dq_required_columns(spark, raw_dir)


def dq_duplicate_keys(spark, raw_dir):
    t = _t(spark, raw_dir)
    return quality.dq_duplicate_keys(t.raw, t.customers)


def dq_orphan_items(spark, raw_dir):
    t = _t(spark, raw_dir)
    return quality.dq_orphan_items(t.raw["order_items"], t.raw["shop_orders"], t.raw["products"])


def dq_orphan_orders(spark, raw_dir):
    t = _t(spark, raw_dir)
    return quality.dq_orphan_orders(t.raw["shop_orders"], t.raw["customers"])


def dq_bad_lines(spark, raw_dir):
    return quality.dq_bad_lines(_t(spark, raw_dir).raw["order_items"])


def dq_delivery_before_order(spark, raw_dir):
    return quality.dq_delivery_before_order(_t(spark, raw_dir).raw["shop_orders"])


def dq_null_counts(spark, raw_dir):
    return quality.dq_null_counts(_t(spark, raw_dir).raw["customers"])


def dq_rating_range(spark, raw_dir):
    return quality.dq_rating_range(_t(spark, raw_dir).raw["reviews"])


def dq_price_below_cost(spark, raw_dir):
    return quality.dq_price_below_cost(_t(spark, raw_dir).raw["products"])


def dq_distinct_values(spark, raw_dir):
    return quality.dq_distinct_values(_t(spark, raw_dir).raw)


def dq_profile(spark, raw_dir):
    return quality.dq_profile(_t(spark, raw_dir).raw)


def dq_value_rules(spark, raw_dir):
    t = _t(spark, raw_dir)
    return quality.dq_value_rules(t.orders_with("revenue"), t.order_items, t.customers, t.rfm_segments)


def reconcile_line_formulas(spark, raw_dir):
    return quality.reconcile_line_formulas(_t(spark, raw_dir).order_items_enriched)


def reconcile_order_revenue(spark, raw_dir):
    t = _t(spark, raw_dir)
    return quality.reconcile_order_revenue(t.orders_with("revenue"), t.order_items_enriched)


def dataset_statistics(spark, raw_dir):
    t = _t(spark, raw_dir)
    return quality.dataset_statistics(t.orders, t.order_items, t.products)


def rejected_rows(spark, raw_dir):
    """Store the raw rows that cleaning drops, with the reason, and count them."""
    t = _t(spark, raw_dir)
    judged = judge_all(t.raw, t.customers, t.products, t.orders)
    return quarantine(judged, LayerStore(spark, _out(spark, raw_dir, "quarantine")), uuid.uuid4().hex)


# -- features ------------------------------------------------------------------------------
def order_items_enriched(spark, raw_dir):
    return _t(spark, raw_dir).order_items_enriched


def orders_enriched(spark, raw_dir):
    return _t(spark, raw_dir).orders_enriched


def customer_features(spark, raw_dir):
    return _t(spark, raw_dir).customer_features


def feature_headlines(spark, raw_dir):
    t = _t(spark, raw_dir)
    return feature_summary(t.orders_with("revenue", "profit"), t.customer_features)


def cohort_retention(spark, raw_dir):
    t = _t(spark, raw_dir)
    return cust.cohort_retention(t.orders, t.customers)


def campaign_lists(spark, raw_dir):
    """Write one mailing list per campaign and return them all."""
    t = _t(spark, raw_dir)
    lists = campaigns.campaign_lists(t.rfm_segments, t.customers, t.orders, t.order_items_enriched)
    return campaigns.publish_campaigns(lists, LayerStore(spark, _out(spark, raw_dir, "campaigns")), uuid.uuid4().hex)


# -- RFM, lifetime value, clustering -------------------------------------------------------
def rfm_segments(spark, raw_dir):
    return _t(spark, raw_dir).rfm_segments


def rfm_segment_summary(spark, raw_dir):
    return rfm_plans.rfm_segment_summary(_t(spark, raw_dir).rfm_segments)


def segment_distribution(spark, raw_dir):
    return rfm_plans.segment_distribution(_t(spark, raw_dir).rfm_segments)


def rfm_standardize(spark, raw_dir):
    return clustering.rfm_standardize(_t(spark, raw_dir).rfm_segments)


def rfm_ntile(spark, raw_dir):
    return rfm_plans.rfm_ntile(_t(spark, raw_dir).orders_with("revenue"))


def high_value_by_state(spark, raw_dir):
    return rfm_plans.high_value_by_state(_t(spark, raw_dir).rfm_segments)


def high_value_top_states(spark, raw_dir):
    return rfm_plans.high_value_top_states(_t(spark, raw_dir).rfm_segments)


def winback_targets(spark, raw_dir):
    return rfm_plans.winback_targets(_t(spark, raw_dir).rfm_segments)


def winback_exposure(spark, raw_dir):
    return rfm_plans.winback_exposure(_t(spark, raw_dir).rfm_segments)


def segment_concentration(spark, raw_dir):
    return rfm_plans.segment_concentration(_t(spark, raw_dir).rfm_segments)


def rfm_heatmap(spark, raw_dir):
    return rfm_plans.rfm_heatmap(_t(spark, raw_dir).rfm_segments)


def customer_ltv(spark, raw_dir):
    return _t(spark, raw_dir).customer_ltv


def clv_summary(spark, raw_dir):
    return clv_plans.clv_summary(_t(spark, raw_dir).customer_ltv)


def clv_by_tier(spark, raw_dir):
    return clv_plans.clv_by_tier(_t(spark, raw_dir).customer_ltv)


def clv_histogram(spark, raw_dir):
    return clv_plans.clv_histogram(_t(spark, raw_dir).customer_ltv)


def top_clv_customers(spark, raw_dir):
    return clv_plans.top_clv_customers(_t(spark, raw_dir).customer_ltv)


def rfm_kmeans(spark, raw_dir):
    return clustering.rfm_kmeans(_t(spark, raw_dir).rfm_segments)


def cluster_profile(spark, raw_dir):
    t = _t(spark, raw_dir)
    return clustering.cluster_profile(clustering.rfm_kmeans(t.rfm_segments), t.rfm_segments)


def cluster_segment_crosstab(spark, raw_dir):
    t = _t(spark, raw_dir)
    return clustering.cluster_segment_crosstab(clustering.rfm_kmeans(t.rfm_segments), t.rfm_segments)


# -- revenue -------------------------------------------------------------------------------
def headline_kpis(spark, raw_dir):
    return rev.headline_kpis(_t(spark, raw_dir).sales())


def monthly_revenue(spark, raw_dir):
    return rev.monthly_revenue(_t(spark, raw_dir).sales())


def revenue_mom(spark, raw_dir):
    return rev.revenue_mom(_t(spark, raw_dir).sales())


def best_months(spark, raw_dir):
    return rev.best_months(_t(spark, raw_dir).sales())


def running_revenue(spark, raw_dir):
    return rev.running_revenue(_t(spark, raw_dir).sales())


def order_growth_mom(spark, raw_dir):
    return rev.order_growth_mom(_t(spark, raw_dir).sales())


def weekday_pattern(spark, raw_dir):
    return rev.weekday_pattern(_t(spark, raw_dir).sales("day_of_week"))


def order_status_mix(spark, raw_dir):
    return rev.order_status_mix(_t(spark, raw_dir).orders_with())


def monthly_trends(spark, raw_dir):
    return rev.monthly_trends(_t(spark, raw_dir).sales())


def revenue_mom_calendar(spark, raw_dir):
    return rev.revenue_mom_calendar(rev.monthly_trends(_t(spark, raw_dir).sales()))


def revenue_yoy(spark, raw_dir):
    return rev.revenue_yoy(rev.monthly_trends(_t(spark, raw_dir).sales()))


# -- customers -----------------------------------------------------------------------------
def repeat_purchase_rate(spark, raw_dir):
    t = _t(spark, raw_dir)
    return cust.repeat_purchase_rate(t.sales(), t.customers)


def customer_revenue_stats(spark, raw_dir):
    return cust.customer_revenue_stats(_t(spark, raw_dir).sales())


def top_customers(spark, raw_dir):
    t = _t(spark, raw_dir)
    return cust.top_customers(t.sales(), t.customers)


def customer_revenue_buckets(spark, raw_dir):
    return cust.customer_revenue_buckets(_t(spark, raw_dir).sales())


def new_vs_returning_by_month(spark, raw_dir):
    return cust.new_vs_returning_by_month(_t(spark, raw_dir).sales())


def new_vs_returning_by_order(spark, raw_dir):
    return cust.new_vs_returning_by_order(_t(spark, raw_dir).sales("is_first_order"))


def declining_customers(spark, raw_dir):
    return cust.declining_customers(_t(spark, raw_dir).sales())


def top_customers_per_state(spark, raw_dir):
    t = _t(spark, raw_dir)
    return cust.top_customers_per_state(t.sales("state"), t.customers)


def order_count_distribution(spark, raw_dir):
    return cust.order_count_distribution(_t(spark, raw_dir).customer_features)


def customer_revenue_histogram(spark, raw_dir):
    return cust.customer_revenue_histogram(_t(spark, raw_dir).customer_features)


def repeat_vs_onetime(spark, raw_dir):
    return cust.repeat_vs_onetime(_t(spark, raw_dir).customer_features)


def state_revenue(spark, raw_dir):
    return cust.state_revenue(_t(spark, raw_dir).sales("state"))


def customers_by_state(spark, raw_dir):
    return cust.customers_by_state(_t(spark, raw_dir).customer_features)


# -- products ------------------------------------------------------------------------------
def category_profit(spark, raw_dir):
    return prod.category_profit(_t(spark, raw_dir).valid_lines)


def top_products_by_revenue(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.top_products_by_revenue(t.valid_lines, t.products)


def highest_margin_products(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.highest_margin_products(t.valid_lines, t.products)


def lowest_margin_products(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.lowest_margin_products(t.valid_lines, t.products)


def top_products_by_units(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.top_products_by_units(t.valid_lines, t.products)


def category_share(spark, raw_dir):
    return prod.category_share(_t(spark, raw_dir).valid_lines)


def top_subcategories(spark, raw_dir):
    return prod.top_subcategories(_t(spark, raw_dir).valid_lines)


def discount_bands(spark, raw_dir):
    return prod.discount_bands(_t(spark, raw_dir).valid_lines)


def high_revenue_low_margin(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.high_revenue_low_margin(t.valid_lines, t.products)


def top_product_per_category(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.top_product_per_category(t.valid_lines, t.products)


def category_cancellation_rate(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.category_cancellation_rate(t.order_items_enriched, t.orders_with())


def category_cancellation_rate_true(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.category_cancellation_rate_true(t.order_items_enriched, t.orders)


def discount_response(spark, raw_dir):
    t = _t(spark, raw_dir)
    return prod.discount_response(t.order_items, t.orders)


def product_affinity(spark, raw_dir):
    t = _t(spark, raw_dir)
    return product_pairs(valid_lines(t.order_items, t.orders))


# -- payments, shipping, reviews -----------------------------------------------------------
def payment_reconciliation(spark, raw_dir):
    t = _t(spark, raw_dir)
    return ops.payment_reconciliation(t.orders_with("revenue"), t.payments)


def payment_revenue_share(spark, raw_dir):
    return ops.payment_revenue_share(_t(spark, raw_dir).payments)


def payment_failure_rate(spark, raw_dir):
    return ops.payment_failure_rate(_t(spark, raw_dir).payments)


def transit_time(spark, raw_dir):
    return ops.transit_time(_t(spark, raw_dir).shipping)


def late_delivery_rate(spark, raw_dir):
    return ops.late_delivery_rate(_t(spark, raw_dir).shipping)


def delivery_days_spread(spark, raw_dir):
    t = _t(spark, raw_dir)
    return ops.delivery_days_spread(t.shipping, t.orders_with("delivery_days"))


def rating_by_category(spark, raw_dir):
    t = _t(spark, raw_dir)
    return ops.rating_by_category(t.reviews, t.products)


def rating_by_delivery_time(spark, raw_dir):
    t = _t(spark, raw_dir)
    return ops.rating_by_delivery_time(t.reviews, t.orders_with("delivery_days"))


def rating_distribution(spark, raw_dir):
    return ops.rating_distribution(_t(spark, raw_dir).reviews)


def shipping_performance(spark, raw_dir):
    t = _t(spark, raw_dir)
    return ops.shipping_performance(t.shipping, t.orders_with("delivery_days"))


def payment_method_performance(spark, raw_dir):
    return ops.payment_method_performance(_t(spark, raw_dir).orders_with("payment_method", "revenue"))


def payment_status_breakdown(spark, raw_dir):
    return ops.payment_status_breakdown(_t(spark, raw_dir).orders_with("payment_method", "payment_status"))


def payment_mix(spark, raw_dir):
    return ops.payment_mix(_t(spark, raw_dir).orders_with("payment_method"))


# -- dashboard -----------------------------------------------------------------------------
def kpi_summary(spark, raw_dir):
    return dash.kpi_summary(_t(spark, raw_dir).sales())


def category_performance(spark, raw_dir):
    return dash.category_performance(_t(spark, raw_dir).valid_lines)


def product_performance(spark, raw_dir):
    t = _t(spark, raw_dir)
    return dash.product_performance(t.valid_lines, t.products)


def geographic_performance(spark, raw_dir):
    return dash.geographic_performance(_t(spark, raw_dir).sales("city", "state"))


def kpi_measures(spark, raw_dir):
    t = _t(spark, raw_dir)
    return dash.kpi_measures(t.sales(), t.rfm_segments)


def pricing_review_flag(spark, raw_dir):
    return dash.pricing_review_flag(dash.category_performance(_t(spark, raw_dir).valid_lines))


def average_delivery_days(spark, raw_dir):
    t = _t(spark, raw_dir)
    return dash.average_delivery_days(ops.shipping_performance(t.shipping, t.orders_with("delivery_days")))


def sliced_report(spark, raw_dir):
    """Example slice: the category performance extract for the Champions segment in 2024."""
    t = _t(spark, raw_dir)
    s = dash.Slice(month_from="2024-01", month_to="2024-12", segment="Champions")
    return dash.sliced_report(t, lambda st: dash.category_performance(st.valid_lines), s)
