import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import (
    bounded_quantiles,
    equal_width_histogram,
    exact_median,
    first_per_key,
    ntile_from_rank,
    rank_bin,
    rank_by_value_buckets,
    ranked_quantiles,
    sequence_numbers,
    with_scalars,
)


@pytest.fixture(scope="module")
def skewed(spark):
    # A third of the rows share one value, like a hot customer or a common order count.
    return spark.range(0, 30000, 7).select(
        (F.col("id") * 1000003 % 1000000007).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 23).alias("v"),
        (F.col("id") % 5).alias("g"))


def test_sequence_numbers_match_a_window(skewed):
    expected = skewed.withColumn("r", F.row_number().over(Window.orderBy("v", "k")))
    seq = sequence_numbers(skewed, ["v", "k"], "r2")
    assert seq.count == skewed.count()
    assert expected.join(seq.df, "k").where(F.col("r") != F.col("r2")).count() == 0


def test_sequence_numbers_per_group_with_directions(skewed):
    expected = skewed.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "k")))
    seq = sequence_numbers(skewed, [F.col("v").desc(), "k"], "r2", group_by=["g"], group_size="n")
    joined = expected.join(seq.df, "k")
    assert joined.where(F.col("r") != F.col("r2")).count() == 0
    sizes = {r.g: r["count"] for r in skewed.groupBy("g").count().collect()}
    assert all(r.n == sizes[r.g] for r in seq.df.select("g", "n").distinct().collect())


def test_bucketed_rank_matches_a_window(skewed):
    expected = skewed.withColumn("r", F.row_number().over(Window.orderBy("v", "k")))
    got = rank_by_value_buckets(skewed, "v", "k", "r2")
    assert expected.join(got, "k").where(F.col("r") != F.col("r2")).count() == 0


def test_rank_bins_follow_quantile_cut_not_ntile(spark):
    df = spark.range(1, 8).withColumn("n", F.lit(7))
    bins = [r[0] for r in df.orderBy("id").select(rank_bin("id", 7, 5)).collect()]
    tiles = [r[0] for r in df.orderBy("id").select(ntile_from_rank("id", 7, 5)).collect()]
    assert bins == [1, 1, 2, 3, 4, 5, 5]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]
    assert df.select(rank_bin(F.lit(1), 1, 5)).first()[0] == 1


def test_ntile_matches_spark_ntile(spark):
    for n in (1, 4, 5, 13, 101):
        df = spark.range(1, n + 1)
        mine = [r[0] for r in df.orderBy("id").select(ntile_from_rank("id", n, 5)).collect()]
        theirs = [r[0] for r in df.select(F.ntile(5).over(Window.orderBy("id"))).collect()]
        assert mine == theirs


def test_quantiles_match_numpy(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    qs = {"p20": 0.2, "p50": 0.5, "p95": 0.95}
    b = bounded_quantiles(df, "v", qs).first()
    r = ranked_quantiles(df, "v", qs, tiebreak=["id"]).first()
    for name, q in qs.items():
        assert float(b[name]) == pytest.approx(np.percentile(values, q * 100))
        assert float(r[name]) == pytest.approx(np.percentile(values, q * 100))
    assert float(exact_median(df, "v").first()[0]) == np.median(values)


def test_grouped_median_is_exact_for_money(spark):
    df = spark.createDataFrame([("a", "12.34"), ("a", "12.37"), ("b", "5.00"), ("b", None)], "g string, v string") \
        .withColumn("v", F.col("v").cast("decimal(18,2)"))
    got = {r.g: r._median for r in exact_median(df, "v", ["g"]).collect()}
    assert str(got["a"]).startswith("12.355") and float(got["b"]) == 5.0


def test_histogram_bins_cover_range(spark):
    vals = list(np.linspace(0, 10, 37)) + [10.0, 0.0]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    framed = with_scalars(df, df.agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    hist = equal_width_histogram(framed, "x", 5, "lo", "hi").orderBy("bin").collect()
    counts, _ = np.histogram(vals, bins=5, range=(0, 10))
    assert [r.rows for r in hist] == list(counts)
    assert hist[0].lower == 0.0 and hist[-1].upper == 10.0


def test_first_per_key_keeps_smallest_sequence(spark):
    df = spark.createDataFrame([(1, 5, "late"), (1, 2, "first"), (2, 9, "only"), (1, 2, "first")],
                               "k long, seq long, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], "seq").collect()}
    assert got == {1: "first", 2: "only"}
