"""Exact percentiles with linear interpolation (numpy's default method).

For position h = (n - 1)·q the result is x[floor(h)] + (h - floor(h))·(x[floor(h)+1] - x[floor(h)]),
computed in decimal arithmetic, so a median halfway between 12.34 and 12.37
is exactly 12.355.

Three strategies:

* ``exact_median`` uses Spark's ``percentile`` aggregate on the value scaled
  to an integer (cents for money). That aggregate keeps one count per
  distinct value with map-side partial aggregation, so it suits bounded
  value domains, and the interpolated middle of two integers is exact in
  floating point; the result is scaled back as a decimal.
* ``bounded_quantiles`` counts rows per (group, value) first. Partial
  aggregation collapses hot groups before the shuffle and the window then
  runs over distinct values only; use it when the value domain is bounded
  (ages, ratings, day counts, catalogue prices, shipping costs).
* ``ranked_quantiles`` numbers the rows with the distributed exact rank and
  picks the two rows around each position; use it for values that are
  mostly distinct (customer revenue, lifetime value).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.operators.ranking import sequence_numbers

_EXACT = DecimalType(28, 8)


def _interpolate(lo, hi, frac):
    return lo + (hi - lo) * frac


def exact_median(df: DataFrame, value: str, group_by: Sequence[str] = (), digits: int = 2,
                 name: str = "_median") -> DataFrame:
    """Median (halfway between the two middle values) per group, as DECIMAL(28,8).

    ``digits`` is the number of decimal places the values carry.
    """
    factor = 10 ** digits
    scaled = F.round(F.col(value).cast(_EXACT) * factor, 0).cast("bigint")
    med = F.percentile(scaled, F.lit(0.5))
    agg = df.groupBy(*group_by).agg(med.alias("_scaled")) if group_by else df.agg(med.alias("_scaled"))
    back = (F.col("_scaled").cast(_EXACT) / F.lit(factor)).cast(_EXACT)
    return agg.select(*group_by, back.alias(name))


def bounded_quantiles(df: DataFrame, value: str, quantiles: Mapping[str, float | Decimal],
                      group_by: Sequence[str] = ()) -> DataFrame:
    """One row per group (or one row) with a column per named quantile, as DECIMAL(28,8)."""
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*group_by, value).agg(F.count("*").alias("_n")))
    w = Window.partitionBy(*group_by).orderBy(value)
    counts = (counts
              .withColumn("_end", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("_n").over(Window.partitionBy(*group_by)))
              .withColumn("_start", F.col("_end") - F.col("_n")))
    aggs = []
    for name, q in quantiles.items():
        h = (F.col("_total") - 1).cast(_EXACT) * F.lit(Decimal(str(q)))
        lo = F.floor(h)
        hi = F.ceil(h)
        at = lambda pos: F.max(F.when((F.col("_start") <= pos) & (pos < F.col("_end")),
                                      F.col(value).cast(_EXACT)))
        aggs += [at(lo).alias(f"_{name}_lo"), at(hi).alias(f"_{name}_hi"),
                 F.max(h - lo).alias(f"_{name}_frac")]
    out = counts.groupBy(*group_by).agg(*aggs)
    return out.select(*group_by, *[
        _interpolate(F.col(f"_{n}_lo"), F.col(f"_{n}_hi"), F.col(f"_{n}_frac")).cast(_EXACT).alias(n)
        for n in quantiles])


def ranked_quantiles(df: DataFrame, value: str, quantiles: Mapping[str, float | Decimal],
                     tiebreak: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of a mostly-distinct value via the distributed rank.

    ``tiebreak`` must make (group, value, tiebreak) unique so that hot values
    still split across partitions.
    """
    rows = df.where(F.col(value).isNotNull()).select(*group_by, value, *tiebreak)
    seq = sequence_numbers(rows, [value, *tiebreak], name="_pos", group_by=group_by)
    numbered = seq.df
    sizes = numbered.groupBy(*group_by).agg(F.count("*").alias("_total"))
    if group_by:
        numbered = numbered.join(sizes, [numbered[g].eqNullSafe(sizes[g]) for g in group_by]) \
                           .select(numbered["*"], sizes["_total"])
    else:
        numbered = numbered.withColumn("_total", F.lit(seq.count).cast("bigint"))
    aggs = []
    for name, q in quantiles.items():
        h = (F.col("_total") - 1).cast(_EXACT) * F.lit(Decimal(str(q)))
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        aggs += [F.max(F.when(F.col("_pos") == lo, F.col(value).cast(_EXACT))).alias(f"_{name}_lo"),
                 F.max(F.when(F.col("_pos") == hi, F.col(value).cast(_EXACT))).alias(f"_{name}_hi"),
                 F.max(h - F.floor(h)).alias(f"_{name}_frac")]
    wanted = None
    for q in quantiles.values():
        h = (F.col("_total") - 1).cast(_EXACT) * F.lit(Decimal(str(q)))
        cond = (F.col("_pos") == F.floor(h) + 1) | (F.col("_pos") == F.ceil(h) + 1)
        wanted = cond if wanted is None else (wanted | cond)
    picked = numbered.where(wanted)
    out = picked.groupBy(*group_by).agg(*aggs) if group_by else picked.agg(*aggs)
    return out.select(*group_by, *[
        _interpolate(F.col(f"_{n}_lo"), F.col(f"_{n}_hi"), F.col(f"_{n}_frac")).cast(_EXACT).alias(n)
        for n in quantiles])
