"""Keep one row per key, chosen by an explicit ordering column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_col``.

    Written as ``min(struct(order_col, ...))`` so it is a plain aggregate: map
    side partial aggregation collapses a hot key before the shuffle, and ties
    (exact copies) resolve the same way on every run and partitioning.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others])
    return (df.groupBy(*keys)
              .agg(F.min(packed).alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *others]])
              .select(*df.columns))
