"""The layered tables of one shop, built lazily from its raw exports.

``ShopTables`` is what report jobs start from: it cleans and enriches on
demand. Layers are plans, not tables: a report names the order columns it needs
(``orders_with``, ``sales``), and only their tables are read and joined. The
exact ranks behind segments and value tiers are all that a report writes.
Layers that a run has already written can be handed in via ``stored`` so
later stages read them instead of recomputing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import cleaning, features
from shoplens.sources import load_raw


class ShopTables:
    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = raw
        self.stored = dict(stored or {})
        #: Orders that a customer's order sequence counts, if not just those of ``orders``.
        self.history: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> ShopTables:
        return cls(spark, load_raw(spark, raw_dir, fmt))

    def _get(self, name: str, build):
        if name in self.stored:
            return self.stored[name]
        return build()

    @cached_property
    def cleaned(self) -> cleaning.CleanTables:
        parents = {k: self.stored[f"{k}_clean"] for k in ("customers", "products", "orders")
                   if f"{k}_clean" in self.stored}
        return cleaning.clean_all(self.raw, parents)

    def clean(self, name: str) -> DataFrame:
        return self._get(f"{name}_clean", lambda: getattr(self.cleaned, name).table)

    @property
    def customers(self) -> DataFrame:
        return self.clean("customers")

    @property
    def products(self) -> DataFrame:
        return self.clean("products")

    @property
    def orders(self) -> DataFrame:
        return self.clean("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.clean("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.clean("payments")

    @property
    def shipping(self) -> DataFrame:
        return self.clean("shipping")

    @property
    def reviews(self) -> DataFrame:
        return self.clean("reviews")

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return self._get("order_items_enriched", lambda: features.order_items_enriched(
            self.order_items, self.products))

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return self.orders_with(*features.ORDERS_ENRICHED_COLUMNS)

    def orders_with(self, *columns: str) -> DataFrame:
        """Ids, date and status of all orders with further ``columns`` of the enriched orders."""
        columns = ("order_id", "customer_id", "order_date", "order_status", *columns)
        return self._get("orders_enriched", lambda: features.orders_enriched(
            self.orders, self.order_items_enriched, self.customers, self.payments, self.shipping, columns, self.history))

    @cached_property
    def customer_features(self) -> DataFrame:
        return self._get("customer_features", lambda: features.customer_features(
            self.orders_with("revenue", "profit", "delivery_days"), self.customers))

    def sales(self, *columns: str) -> DataFrame:
        """Valid orders with revenue, profit and month, and further ``columns`` of the enriched orders."""
        return features.valid_orders(self.orders_with("revenue", "profit", "year_month", *columns))

    @property
    def valid_orders(self) -> DataFrame:
        return features.valid_orders(self.orders_enriched)

    @property
    def valid_lines(self) -> DataFrame:
        # The status is all that counts here, so cleaned orders do unless enriched ones are at hand.
        orders = self.stored["orders_enriched"] if "orders_enriched" in self.stored else self.orders
        return features.valid_lines(self.order_items_enriched, orders)

    @cached_property
    def rfm_segments(self) -> DataFrame:
        from shoplens.plans import rfm
        return self._get("rfm_segments", lambda: rfm.rfm_segments(self.orders_with("revenue"), self.customers))

    @cached_property
    def customer_ltv(self) -> DataFrame:
        from shoplens.plans import clv
        return self._get("customer_ltv", lambda: clv.customer_ltv(self.customer_features))


class SlicedTables(ShopTables):
    """Tables cut to a slice, given as cleaned ``stored`` layers.

    Order totals follow from the lines left. Customers keep the segment, the lifetime
    value and the order sequence that they have in ``whole``.
    """

    def __init__(self, whole: ShopTables, stored: dict[str, DataFrame]):
        super().__init__(whole.spark, whole.raw, stored)
        self.whole = whole
        self.history = whole.orders

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return self.whole.rfm_segments.join(self.customers.select("customer_id"), "customer_id", "left_semi")

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return self.whole.customer_ltv.join(self.customers.select("customer_id"), "customer_id", "left_semi")
