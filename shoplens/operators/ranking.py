"""Exact ranks and row numbers over data of any size.

A window without a partition key runs in a single task, and a window over a
hot key (one customer with a third of all orders) puts that key in one task
too. ``sequence_numbers`` instead range-partitions on the full sort key, so
hot keys spread over many partitions, numbers rows inside each sorted
partition and adds per-partition offsets. The offsets come from one count per
partition, so what reaches Spark's driver is bounded by the partition count.

Range boundaries are sampled, so the numbered data is written once to the
shared work folder and read back; every later use sees the same numbering,
and a lost executor recomputes from that table rather than resampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import scratch_path, shuffle_partitions

_PART = "_seq_part"
_POS = "_seq_pos"


@dataclass(frozen=True)
class Sequenced:
    """Rows with a 1-based ``name`` column, and the number of rows."""

    df: DataFrame
    count: int


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sequence_numbers(df: DataFrame, order_by: Sequence[str | Column],
                     name: str = "seq", group_by: Sequence[str] = (),
                     group_size: str | None = None,
                     num_partitions: int | None = None) -> Sequenced:
    """Number rows 1, 2, ... by ``order_by``, restarting in each ``group_by`` group.

    ``order_by`` must make the order total (end it with a unique key) for the
    numbers to be repeatable. Sort directions and null placement in
    ``order_by`` are honoured. With ``group_by``, ``group_size`` optionally
    names a column that receives the number of rows in the row's group.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    keys = [F.col(g).asc_nulls_first() for g in group_by] + _as_cols(order_by)
    staged = (df.repartitionByRange(parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id()))
    path = scratch_path(spark, "sequence")
    staged.write.parquet(path)
    staged = spark.read.parquet(path)

    counts = {r[_PART]: r["n"] for r in staged.groupBy(_PART).agg(F.count("*").alias("n")).collect()}
    top = max(counts) if counts else 0
    offsets, running = [], 0
    for p in range(top + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"),
                          F.col(_PART) + 1) if offsets else F.lit(0)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    numbered = staged.withColumn("_seq_global", offset + local + 1)

    if group_by:
        starts = numbered.groupBy(*group_by).agg(F.min("_seq_global").alias("_seq_start"),
                                                 F.count("*").alias("_seq_size"))
        cond = [numbered[g].eqNullSafe(starts[g]) for g in group_by]
        extra = [starts["_seq_size"].alias(group_size)] if group_size else []
        numbered = (numbered.join(starts, cond, "inner")
                            .select(numbered["*"], starts["_seq_start"], *extra)
                            .withColumn(name, (F.col("_seq_global") - F.col("_seq_start") + 1).cast("bigint"))
                            .drop("_seq_start"))
    else:
        numbered = numbered.withColumn(name, F.col("_seq_global").cast("bigint"))
    return Sequenced(numbered.drop(_PART, _POS, "_seq_global"), running)


def _idiv(a: Column, b: Column | int) -> Column:
    """Exact integer division of non-negative integers."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - a % b) / b).cast("bigint")


def rank_bin(rank: str | Column, n: str | Column | int, bins: int) -> Column:
    """Bin of rank r of n into ``bins`` equal-rank bins: max(1, ceil((r-1)·k/(n-1))), 1 when n = 1.

    Integer arithmetic only, so it is exact for any n.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    total = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    r, total = r.cast("bigint"), total.cast("bigint")
    ceil_div = _idiv((r - 1) * bins + total - 2, F.greatest(total - 1, F.lit(1).cast("bigint")))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div.cast("int"))).cast("int")


def ntile_from_rank(rank: str | Column, n: int, tiles: int) -> Column:
    """SQL NTILE from an exact rank: sizes differ by at most one, larger tiles first."""
    r = (F.col(rank) if isinstance(rank, str) else rank).cast("bigint")
    q, rem = divmod(n, tiles)
    big = rem * (q + 1)
    if q == 0:
        return r.cast("int")
    return F.when(r <= big, _idiv(r - 1, q + 1) + 1) \
            .otherwise(_idiv(r - big - 1, q) + rem + 1).cast("int")


def rank_by_value_buckets(df: DataFrame, value: str, key: str, name: str = "rank",
                          buckets: int = 1024) -> DataFrame:
    """Exact 1-based rank by (``value``, ``key``) for a value with few distinct levels.

    Rows are grouped by (value, key range), where key ranges split the key
    span into ``buckets`` equal intervals, so a value shared by a third of
    all rows is still spread over many groups. A count table over the groups
    (at most distinct values x ``buckets`` rows) gives each group's offset,
    and rows are numbered inside their group. Nothing is sampled or
    materialised, so the numbering is the same on every evaluation. ``key``
    must be unique and non-null.
    """
    span = df.agg(F.min(key).alias("_kmin"), F.max(key).alias("_kmax"))
    packed = span.select(F.struct("_kmin", "_kmax").alias("_s")).scalar()
    width = (packed["_kmax"] - packed["_kmin"] + 1).cast("decimal(38,0)")
    bucket = F.floor((F.col(key) - packed["_kmin"]).cast("decimal(38,0)") * buckets / width).cast("int")
    tagged = df.withColumn("_vb", bucket)
    counts = tagged.groupBy(value, "_vb").agg(F.count("*").alias("_n"))
    ordered = Window.orderBy(F.col(value).asc_nulls_first(), "_vb")
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    inside = Window.partitionBy(value, "_vb").orderBy(key)
    numbered = tagged.withColumn("_in", F.row_number().over(inside))
    cond = [numbered[value].eqNullSafe(offsets[value]), numbered["_vb"] == offsets["_vb"]]
    return (numbered.join(offsets, cond, "inner")
            .select(numbered["*"], offsets["_before"])
            .withColumn(name, (F.col("_before") + F.col("_in")).cast("bigint"))
            .drop("_vb", "_in", "_before"))
