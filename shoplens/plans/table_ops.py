"""Table operations on existing shop tables: amounts due, review request
sampling and dirty copies for exercising the cleaning job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, money

_UNIT = float(1 << 53)


def key_uniform(key: Column, seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) from a key and a seed alone.

    It depends on no partitioning or row order, so a sample or a defect mask
    is the same on every run.
    """
    h = F.xxhash64(key, F.lit(seed), F.lit(salt))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def payment_amount_due(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Amount due per order: unrounded line totals summed, rounded once; 0 without lines."""
    line_total = F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))
    due = items.groupBy("order_id").agg(F.sum(line_total).alias("_due"))
    return (orders.select("order_id", "payment_id").join(due, "order_id", "left")
            .select("order_id", "payment_id",
                    F.coalesce(money("_due"), F.lit(0).cast(MONEY)).cast(MONEY).alias("payment_amount")))


def review_sample(orders: DataFrame, items: DataFrame, fraction: float = 0.55, seed: int = 42,
                  status: str = "Delivered") -> DataFrame:
    """Repeatable sample of delivered orders with lines, each with the product of its first line."""
    first_line = items.groupBy("order_id").agg(F.min(F.struct("order_item_id", "product_id")).alias("_first"))
    candidates = orders.where(F.col("order_status") == status).select("order_id", "customer_id")
    kept = candidates.where(key_uniform(F.col("order_id"), seed, "review") < fraction)
    return kept.join(first_line, "order_id").select("order_id", "customer_id",
                                                    F.col("_first.product_id").alias("product_id"))


@dataclass(frozen=True)
class DefectRules:
    """What to spoil in a dirty copy; every rate is a share of rows chosen by key hash."""

    null_rates: Mapping[str, float] = field(default_factory=dict)
    upper_rates: Mapping[str, float] = field(default_factory=dict)
    lower_pad_rates: Mapping[str, float] = field(default_factory=dict)
    bad_values: Mapping[str, tuple[float, Sequence[object]]] = field(default_factory=dict)
    bad_date_rates: Mapping[str, float] = field(default_factory=dict)
    duplicate_rate: float = 0.0


# Unparseable date texts used for spoiled date columns.
BAD_DATE_TEXTS = ("2023-02-30", "31/12/2023", "N/A", "")

CUSTOMER_DEFECTS = DefectRules(
    null_rates={"email": 0.01, "age": 0.015},
    upper_rates={"city": 0.05},
    lower_pad_rates={"state": 0.03, "gender": 0.01},
    bad_values={"age": (0.002, (-5.0, 0.0, 130.0, 200.0))},
    bad_date_rates={"signup_date": 0.002},
    duplicate_rate=0.004,
)


def inject_defects(df: DataFrame, key: str, rules: DefectRules = CUSTOMER_DEFECTS, seed: int = 42,
                   order_col: str = "ingest_seq") -> DataFrame:
    """A dirty copy of ``df``: nulls, case and padding noise, bad values and dates, repeated rows.

    Masks come from hashes of the key, the column and the seed, so the copy
    is the same on every run. ``order_col`` numbers the rows so that cleaning can keep
    the first row per key; a repeated row has the number of the row it repeats.
    """
    u = lambda col_name: key_uniform(F.col(key), seed, col_name)
    cols = {c: F.col(c) for c in df.columns}
    for c, rate in rules.upper_rates.items():
        cols[c] = F.when(u(f"upper:{c}") < rate, F.upper(cols[c])).otherwise(cols[c])
    for c, rate in rules.lower_pad_rates.items():
        cols[c] = F.when(u(f"lower:{c}") < rate, F.concat(F.lit("  "), F.lower(cols[c]), F.lit(" "))).otherwise(cols[c])
    for c, (rate, values) in rules.bad_values.items():
        pick = F.element_at(F.array(*[F.lit(v) for v in values]),
                            (F.floor(u(f"pick:{c}") * len(values)) + 1).cast("int"))
        cols[c] = F.when(u(f"bad:{c}") < rate, pick.cast(df.schema[c].dataType)).otherwise(cols[c])
    for c, rate in rules.bad_date_rates.items():
        pick = F.element_at(F.array(*[F.lit(v) for v in BAD_DATE_TEXTS]),
                            (F.floor(u(f"pick-date:{c}") * len(BAD_DATE_TEXTS)) + 1).cast("int"))
        cols[c] = F.when(u(f"date:{c}") < rate, pick).otherwise(cols[c])
    for c, rate in rules.null_rates.items():
        cols[c] = F.when(u(f"null:{c}") < rate, F.lit(None).cast(df.schema[c].dataType)).otherwise(cols[c])
    dirty = df.select(*[cols[c].alias(c) for c in df.columns])
    repeats = dirty.where(u("duplicate") < rules.duplicate_rate)
    both = dirty.unionByName(repeats)
    if order_col in df.columns:
        return both
    return both.withColumn(order_col, F.xxhash64(*df.columns).bitwiseAND(F.lit((1 << 53) - 1)))
