"""The batch pipeline: clean, enrich, segment, value and publish.

Each stage reads the layers the previous stage wrote and writes its own to new
folders; one entry in the store's log then switches to all of them at once. A run
stops at the first failing stage and leaves every earlier layer readable. The next
run takes up a stopped one at its first unfinished stage; after a finished one it
refreshes everything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import with_scalars
from shoplens.plans import cleaning, features, rejected
from shoplens.plans.clv import customer_ltv
from shoplens.plans.reports import dashboard, operations, revenue
from shoplens.plans.rfm import rfm_segment_summary, rfm_segments
from shoplens.plans.tables import ShopTables
from shoplens.sources import LayerStore, export_csv, load_raw, register_catalog
from shoplens.sources.layers import DONE

# Independent writes run as concurrent jobs; small stages then overlap.
WRITE_CONCURRENCY = 4
STAGES = ("clean", "features", "segments", "lifetime_value", "publish")
CLEAN_LAYERS = {name: f"{name}_clean" for name in cleaning.CLEAN_ORDER}
FEATURE_LAYERS = ("order_items_enriched", "orders_enriched", "customer_features")

# Export name -> how the extract is computed from the layers; whether it fits one file.
EXTRACTS: dict[str, tuple[Callable[[ShopTables], DataFrame], bool]] = {
    "kpi_summary": (lambda t: dashboard.kpi_summary(t.valid_orders), True),
    "monthly_trends": (lambda t: revenue.monthly_trends(t.valid_orders), True),
    "category_performance": (lambda t: dashboard.category_performance(t.valid_lines), True),
    "product_performance": (lambda t: dashboard.product_performance(t.valid_lines, t.products), True),
    "geographic_performance": (lambda t: dashboard.geographic_performance(t.valid_orders), True),
    "payment_method_performance": (lambda t: operations.payment_method_performance(t.orders_enriched), True),
    "payment_status_breakdown": (lambda t: operations.payment_status_breakdown(t.orders_enriched), True),
    "shipping_performance": (lambda t: operations.shipping_performance(t.shipping, t.orders_enriched), True),
    "rating_by_category": (lambda t: operations.rating_by_category(t.reviews, t.products), True),
    "rating_vs_delivery_time": (lambda t: operations.rating_by_delivery_time(t.reviews, t.orders_enriched), True),
    "rfm_customer_segments": (lambda t: t.rfm_segments, False),
    "rfm_segment_summary": (lambda t: rfm_segment_summary(t.rfm_segments), True),
    "customer_lifetime_value": (lambda t: t.customer_ltv, False),
}

CATALOG = {
    "customers": "customers_clean", "products": "products_clean", "orders": "orders_enriched",
    "order_items": "order_items_enriched", "payments": "payments_clean", "shipping": "shipping_clean",
    "reviews": "reviews_clean", "rfm_segments": "rfm_segments",
}


class Pipeline:
    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], out_dir: str):
        self.spark = spark
        self.raw = raw
        self.store = LayerStore(spark, out_dir)
        #: Folders of the stage under way; later steps of the stage read them already.
        self.staged: dict[str, str] = {}

    # -- layer helpers -------------------------------------------------------------------
    def _write(self, name: str, df: DataFrame, partition_by=()) -> DataFrame:
        self.staged[name] = self.store.write(name, df, partition_by)
        return self.spark.read.parquet(self.staged[name])

    def _write_many(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent layers as concurrent Spark jobs, so small stages overlap."""
        with ThreadPoolExecutor(max_workers=min(len(frames), WRITE_CONCURRENCY)) as pool:
            done = {name: pool.submit(self._write, name, df) for name, df in frames.items()}
            return {name: f.result() for name, f in done.items()}

    def stored(self, names) -> dict[str, DataFrame]:
        paths = self.store.current() | self.staged
        return {n: self.spark.read.parquet(paths[n]) for n in names}

    def tables(self, names) -> ShopTables:
        return ShopTables(self.spark, self.raw, self.stored(names))

    # -- stages --------------------------------------------------------------------------
    def clean(self) -> None:
        """Clean the seven tables, parents first, and write the audit.

        Each parent is written before its children are planned, so children
        test keys against stored tables rather than recomputing the parents.
        """
        raw = self.raw
        parents = self._write_many({"customers_clean": cleaning.clean_customers(raw["customers"]).table,
                                    "products_clean": cleaning.clean_products(raw["products"]).table})
        customers, products = parents["customers_clean"], parents["products_clean"]
        orders = self._write("orders_clean", cleaning.clean_orders(raw["shop_orders"], customers).table)
        stored = {"customers": customers, "products": products, "orders": orders}
        children = cleaning.clean_all(raw, stored)
        self._write_many({
            **{CLEAN_LAYERS[n]: getattr(children, n).table for n in ("order_items", "payments", "shipping", "reviews")},
            "cleaning_audit": rejected.cleaning_audit(rejected.judge_all(raw, customers, products, orders), children.products),
        })

    def features(self) -> None:
        t = self.tables(CLEAN_LAYERS.values())
        lines = self._write("order_items_enriched", features.order_items_enriched(t.order_items, t.products))
        orders = self._write("orders_enriched", features.orders_enriched(
            t.orders, lines, t.customers, t.payments, t.shipping), partition_by=["year_month"])
        self._write("customer_features", features.customer_features(orders, t.customers))

    def segments(self) -> None:
        t = self.tables([*CLEAN_LAYERS.values(), *FEATURE_LAYERS])
        segs = self._write("rfm_segments", rfm_segments(t.orders_enriched, t.customers))
        self._write("rfm_segment_summary", rfm_segment_summary(segs))

    def lifetime_value(self) -> None:
        t = self.tables(["customer_features"])
        self._write("customer_ltv", customer_ltv(t.customer_features))

    def publish(self) -> None:
        t = self.tables([*CLEAN_LAYERS.values(), *FEATURE_LAYERS, "rfm_segments", "customer_ltv"])
        with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
            paths = {extract_name(name): self.store.new_path(extract_name(name)) for name in EXTRACTS}
            jobs = [pool.submit(export_csv, build(t), paths[extract_name(name)], single_file)
                    for name, (build, single_file) in EXTRACTS.items()]
            for job in jobs:
                job.result()
        self.staged |= paths
        self.register()

    def register(self) -> list[str]:
        """Expose the eight catalog tables to ``spark.sql``."""
        layers = self.stored(CATALOG.values())
        return register_catalog(self.spark, {view: layers[layer] for view, layer in CATALOG.items()})

    # -- runs ----------------------------------------------------------------------------
    def run(self, run_id: str | None = None, until: str = STAGES[-1]) -> str:
        """Run the stages in order up to ``until``; skip those the run has already finished.

        Without a ``run_id`` a run that stopped before its end is taken up again.
        """
        run_id = run_id or self.store.open_run() or uuid.uuid4().hex
        finished = self.store.finished(run_id)
        for stage in STAGES[: STAGES.index(until) + 1]:
            if stage not in finished:
                self.staged = {}
                getattr(self, stage)()
                self.store.finish(run_id, stage, self.staged)
        if DONE not in finished:
            self.store.finish(run_id, DONE, {})
        return run_id

    # -- reports on what was written ----------------------------------------------------
    def cleaning_summary(self) -> DataFrame:
        frames, layers = [], self.stored(CLEAN_LAYERS.values())
        for name in cleaning.CLEAN_ORDER:
            raw = self.raw[cleaning.RAW_NAME.get(name, name)].agg(F.count("*").alias("raw_rows"))
            clean = layers[CLEAN_LAYERS[name]].agg(F.count("*").alias("clean_rows"))
            frames.append(with_scalars(raw, clean).select(
                F.lit(name).alias("table_name"), "raw_rows", "clean_rows",
                (F.col("raw_rows") - F.col("clean_rows")).alias("rows_removed")))
        return _union(frames)

    def feature_summary(self) -> DataFrame:
        t = self.tables([*CLEAN_LAYERS.values(), *FEATURE_LAYERS])
        return features.feature_summary(t.orders_enriched, t.customer_features)

    def _counts(self, named_paths: dict[str, tuple[str, str]]) -> dict[str, int]:
        """Row counts of written tables, counted as concurrent jobs (Parquet counts read only footers)."""
        def count(fmt_path):
            fmt, path = fmt_path
            reader = self.spark.read.option("header", True)
            return (reader.csv(path) if fmt == "csv" else reader.parquet(path)).count()
        with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
            futures = {name: pool.submit(count, fp) for name, fp in named_paths.items()}
            return {name: f.result() for name, f in futures.items()}

    def extract_counts(self) -> DataFrame:
        paths = self.store.current()
        counts = self._counts({name: ("csv", paths[extract_name(name)]) for name in EXTRACTS})
        return self.spark.createDataFrame(list(counts.items()), "extract_name string, rows bigint")

    def table_counts(self) -> DataFrame:
        paths = self.store.current()
        found = {n: ("parquet", paths[n]) for n in [*CLEAN_LAYERS.values(), *FEATURE_LAYERS, "rfm_segments", "rfm_segment_summary"]}
        found |= {n: ("csv", paths[extract_name(n)]) for n in EXTRACTS if n not in found}
        return self.spark.createDataFrame(list(self._counts(found).items()), "table_name string, row_count bigint")


def extract_name(name: str) -> str:
    """An extract's name in the store, where a layer may have the same one."""
    return f"dashboard_{name}"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def clean_raw_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Cleaning stage; returns rows before and after per table."""
    p = Pipeline(spark, load_raw(spark, raw_dir), out_dir)
    p.run(until="clean")
    return p.cleaning_summary()


def build_features(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Cleaning and enrichment stages; returns the headline figures."""
    p = Pipeline(spark, load_raw(spark, raw_dir), out_dir)
    p.run(until="features")
    return p.feature_summary()


def publish_dashboard(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """All stages through publishing; returns each extract's row count."""
    p = Pipeline(spark, load_raw(spark, raw_dir), out_dir)
    p.run()
    return p.extract_counts()


def full_refresh(spark: SparkSession, raw_dir: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Raw tables to every layer and extract; returns each written table's row count."""
    p = Pipeline(spark, load_raw(spark, raw_dir), out_dir)
    p.run(run_id)
    return p.table_counts()
