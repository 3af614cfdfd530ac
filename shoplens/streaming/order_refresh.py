"""Monthly refresh of the cleaned orders table from newly loaded raw rows.

Raw order rows arrive in batches by ``loaded_at`` month. Each batch is
merged into the cleaned table by ``order_id``: the row with the smallest
``ingest_seq`` wins, so a later re-sent or late row never replaces an earlier
one, and an order first seen in a later batch is inserted.

The table is kept as an append-only set of batch segments plus a commit log,
both under the state folder:

* a batch writes only the rows that beat every earlier segment for their
  order id (a ``left_anti`` join on the earlier segments' keys, which reads
  two columns), so the work per batch grows with the batch, not the table;
* a batch is committed after its segment is written, so a stop leaves the
  last committed batch intact and the next run resumes after it;
* a batch's segment folder is named after the batch and overwritten on
  rerun, and its anti-join only sees earlier batches, so rerunning a batch
  changes nothing.

Reading the table takes, per order id, the smallest ``ingest_seq`` across
segments (one aggregate) and then applies the customer key test, which
makes the result equal to a full clean over all rows loaded so far.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import first_per_key
from shoplens.plans.cleaning import normalise_orders

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "shipping_date",
                 "delivery_date", "payment_id")


#: Batch of rows without a load time; it comes before all months.
UNDATED = "0000-00"


def batch_key(loaded_at) -> F.Column:
    """The refresh batch of a raw row: the month it was loaded in."""
    return F.coalesce(F.date_format(loaded_at, "yyyy-MM"), F.lit(UNDATED))


def fingerprint(rows: DataFrame) -> F.Column:
    """A checksum of a batch that changes with its rows but not with their order."""
    return F.sum(F.pmod(F.xxhash64(*sorted(rows.columns)), F.lit(1 << 20)) + 1)


class OrderRefresh:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    def _segment(self, batch: str) -> str:
        return f"{self.root}/segments/batch={batch}"

    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def committed(self) -> list[str]:
        try:
            rows = self.spark.read.json(self._commits_path()).select("batch").distinct().collect()
        except AnalysisException:
            return []
        return sorted(r["batch"] for r in rows)

    def _segments(self, before: str | None = None) -> DataFrame | None:
        done = [b for b in self.committed() if before is None or b < before]
        if not done:
            return None
        paths = [self._segment(b) for b in done]
        return self.spark.read.option("basePath", f"{self.root}/segments").parquet(*paths)

    def merged_rows(self) -> dict[str, int]:
        """Fingerprint of each committed batch when it was last merged."""
        try:
            log = self.spark.read.schema("batch string, committed_at string, rows_sum bigint").json(self._commits_path())
            return {r["batch"]: r["n"] for r in log.groupBy("batch").agg(F.max_by("rows_sum", "committed_at").alias("n")).collect()}
        except AnalysisException:
            return {}

    def merge_batch(self, batch: str, rows: DataFrame) -> None:
        """Merge one batch of raw order rows (idempotent for a given batch)."""
        firsts = first_per_key(rows, ["order_id"], "ingest_seq")
        cleaned = normalise_orders(firsts).join(firsts.select("order_id", "ingest_seq"), "order_id")
        earlier = self._segments(before=batch)
        if earlier is not None:
            keys = earlier.select(F.col("order_id").alias("_oid"), F.col("ingest_seq").alias("_seq"))
            beaten = cleaned.join(keys, (F.col("order_id") == F.col("_oid")) & (F.col("_seq") <= F.col("ingest_seq")),
                                  "left_semi")
            cleaned = cleaned.join(beaten.select("order_id"), "order_id", "left_anti")
        cleaned.write.mode("overwrite").parquet(self._segment(batch))
        stamp = datetime.now(timezone.utc).isoformat()
        (self.spark.createDataFrame([(batch, stamp, rows.agg(fingerprint(rows)).first()[0])], "batch string, committed_at string, rows_sum bigint")
         .write.mode("append").json(self._commits_path()))

    def run(self, raw_orders: DataFrame, stop_after: int | None = None) -> list[str]:
        """Merge every batch with rows not yet merged, oldest first; returns the batches merged.

        A month whose rows have changed since it was committed is merged anew.

        Only the list of load months is collected (bounded by the calendar).
        """
        loaded = raw_orders.groupBy(batch_key(F.col("loaded_at")).alias("b")).agg(fingerprint(raw_orders).alias("n")).collect()
        done = self.merged_rows()
        merged = []
        for b, n in sorted((r["b"], r["n"]) for r in loaded):
            if done.get(b) == n:
                continue
            if stop_after is not None and len(merged) >= stop_after:
                break
            self.merge_batch(b, raw_orders.where(batch_key(F.col("loaded_at")) == b))
            merged.append(b)
        return merged

    def table(self, clean_customers: DataFrame) -> DataFrame:
        """The cleaned orders table as of the last committed batch."""
        segments = self._segments()
        if segments is None:
            schema = ", ".join(["order_id bigint", "customer_id bigint", "order_date date", "order_status string",
                                "shipping_date date", "delivery_date date", "payment_id bigint"])
            return self.spark.createDataFrame([], schema)
        winners = first_per_key(segments.drop("batch"), ["order_id"], "ingest_seq")
        known = clean_customers.select("customer_id").where(F.col("customer_id").isNotNull())
        return winners.join(known, "customer_id", "left_semi").select(*ORDER_COLUMNS)


def refresh_orders(spark: SparkSession, raw_orders: DataFrame, clean_customers: DataFrame,
                   state_dir: str) -> DataFrame:
    """Merge all pending batches and return the cleaned orders table."""
    refresh = OrderRefresh(spark, state_dir)
    refresh.run(raw_orders)
    return refresh.table(clean_customers)
