"""Attach one-row aggregates to every row as an uncorrelated scalar subquery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate ``one_row`` to every row of ``df``.

    The aggregate runs once as a scalar subquery and reaches the tasks as a
    value, so no join (and no cross product) is planned.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*[F.col(c) for c in names]).alias("_scalars")).scalar()
    out = df.withColumn("_scalars", packed)
    return out.select(*[F.col(c) for c in df.columns],
                      *[F.col(f"_scalars.{c}").alias(c) for c in names])
