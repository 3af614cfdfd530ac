"""Equal-width histograms with every bin present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.scalars import with_scalars


def _edge(lo: Column, hi: Column, bins: int, i: Column) -> Column:
    """Lower edge of bin i (1-based); the edge after the last bin is ``hi`` itself."""
    return F.when(i > bins, hi).otherwise(lo + (hi - lo) / bins * (i - 1))


def equal_width_histogram(df: DataFrame, value: str, bins: int, low: str, high: str) -> DataFrame:
    """Count rows of ``df`` into ``bins`` equal-width bins over [low, high].

    ``df`` carries per-row ``low`` and ``high`` columns (the same on every
    row, joined from a one-row aggregate). Bin i covers [lower, upper); the
    top value falls in the last bin; if low = high every row is in bin 1.
    Empty bins are kept with 0 rows. Returns bin, lower, upper, rows.
    """
    x, lo, hi = (F.col(value).cast("double"), F.col(low).cast("double"), F.col(high).cast("double"))
    guess = F.least(F.greatest(F.floor((x - lo) * bins / (hi - lo)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Correct the arithmetic guess against the published edges, so that a
    # value equal to an edge always lands in the bin that edge opens.
    fixed = (F.when(x < _edge(lo, hi, bins, guess), guess - 1)
              .when((guess < bins) & (x >= _edge(lo, hi, bins, guess + 1)), guess + 1)
              .otherwise(guess))
    binned = df.where(F.col(value).isNotNull()).select(
        F.when(hi > lo, fixed).otherwise(F.lit(1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("rows"))
    bounds = df.where(F.col(value).isNotNull()).agg(F.max(lo).alias("_lo"), F.max(hi).alias("_hi"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b_lo, b_hi, b = F.col("_lo"), F.col("_hi"), F.col("bin")
    grid = with_scalars(grid, bounds).where(F.col("_lo").isNotNull()).select(
        "bin", _edge(b_lo, b_hi, bins, b).alias("lower"), _edge(b_lo, b_hi, bins, b + 1).alias("upper"))
    return (grid.join(counts, "bin", "left")
                .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
