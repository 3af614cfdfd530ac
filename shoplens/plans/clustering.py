"""K-means clustering of active customers on standardised R, F and M.

Features are z-scores with the population standard deviation. Ten seeded starts are
refined together, in one aggregate per pass over the points, until no customer moves;
the start with the lowest within-cluster cost is kept. Clusters are numbered by
ascending mean monetary value so that their ids are stable across runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import round_out, safe_ratio
from shoplens.operators import with_scalars
from shoplens.sources.sinks import materialize

FEATURES = ("recency", "frequency", "monetary")
Z = tuple(f"z_{c}" for c in FEATURES)
#: Most points that starting centres are drawn from.
START_SAMPLE = 5000
#: Sums in this type are the same in any order.
EXACT = "decimal(24,12)"
Centres = tuple[tuple[float, ...], ...]


def rfm_standardize(rfm: DataFrame) -> DataFrame:
    """customer_id and z-scores (0 where a feature does not vary)."""
    x = rfm.select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    stats = x.agg(*[F.avg(c).alias(f"_mu_{c}") for c in FEATURES],
                  *[F.stddev_pop(c).alias(f"_sd_{c}") for c in FEATURES])
    z = [F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}"))
          .otherwise(F.lit(0.0)).alias(f"z_{c}") for c in FEATURES]
    return with_scalars(x, stats).select("customer_id", *z)


def starting_centres(sample: np.ndarray, k: int, seed: int) -> Centres:
    """``k`` different points, each drawn by its squared distance to those drawn before."""
    random = np.random.default_rng(seed)
    chosen = [sample[random.integers(len(sample))]]
    while len(chosen) < k:
        near = np.min([((sample - c) ** 2).sum(axis=1) for c in chosen], axis=0)
        chosen.append(sample[random.choice(len(sample), p=near / near.sum())])
    return in_order(tuple(map(float, c)) for c in chosen)


def settle(sample: np.ndarray, centres: Centres) -> Centres:
    """Move centres to the means of their nearest points in the sample until they stay."""
    seen = set()
    while centres not in seen:
        seen.add(centres)
        nearest = np.argmin([((sample - c) ** 2).sum(axis=1) for c in np.array(centres)], axis=0)
        groups = [sample[nearest == i] for i in range(len(centres))]
        centres = in_order(tuple(map(float, g.mean(axis=0))) if len(g) else c for g, c in zip(groups, centres))
    return centres


def in_order(centres: Iterable[tuple[float, ...]]) -> Centres:
    """Centres by ascending monetary value, which numbers the clusters."""
    return tuple(sorted(centres, key=lambda c: c[::-1]))


def _nearest(centres: Column, k: int) -> Column:
    """Squared distance and number of the nearest centre, the lowest number of equally near ones."""
    def away(i: int) -> Column:
        steps = [F.col(z) - centres[i][j] for j, z in enumerate(Z)]
        return sum(d * d for d in steps)
    found = [F.struct(away(i).alias("away"), F.lit(i).alias("cluster")) for i in range(k)]
    return F.least(*found) if k > 1 else found[0]


def _move(points: DataFrame, tried: Sequence[Centres]) -> list[tuple[float, Centres]]:
    """Cost of each of the centres ``tried``, and the means of the points nearest to them: one pass for all.

    At most a row per centre reaches Spark's driver. Sums are exact decimals, so the means don't
    depend on how the points are partitioned. A centre without points moves to the point that
    is farthest from its own.
    """
    k = len(tried[0])
    starts = F.array(*[F.struct(F.lit(i).alias("start"), F.lit([list(c) for c in centres]).alias("centres"))
                       for i, centres in enumerate(tried)])
    near = (points.select(*Z, F.explode(starts).alias("_try"))
            .select(*Z, F.col("_try.start").alias("start"), _nearest(F.col("_try.centres"), k).alias("_near")))
    sums = near.groupBy("start", F.col("_near.cluster").alias("cluster")).agg(
        F.count("*").alias("n"), F.sum(F.col("_near.away").cast(EXACT)).alias("cost"),
        *[F.sum(F.col(z).cast(EXACT)).alias(z) for z in Z],
        F.max(F.struct(F.col("_near.away").alias("away"), *Z)).alias("farthest")).collect()
    moved = []
    for start in range(len(tried)):
        found = [r for r in sums if r["start"] == start]
        means = [tuple(float(r[z] / r["n"]) for z in Z) for r in found]
        spare = sorted((r["farthest"] for r in found), reverse=True)[:k - len(found)]
        moved.append((sum(r["cost"] for r in found), in_order(means + [tuple(r[z] for z in Z) for r in spare])))
    return moved


def best_centres(points: DataFrame, k: int, starts: int, seed: int) -> Centres:
    """Centres with the least cost of several seeded starts, each refined until no point changes its cluster.

    Starts are drawn from at most ``START_SAMPLE`` different points, chosen by hash, and settle there
    first; refining reads all points. Starts that meet go on as one.
    """
    different = points.select(*Z).distinct().orderBy(F.xxhash64(*Z, F.lit(seed)), *Z).limit(START_SAMPLE)
    sample = np.array([tuple(r) for r in different.collect()])
    k = min(k, len(sample))
    if k == 0:
        return ()
    tried = sorted({settle(sample, starting_centres(sample, k, seed + i)) for i in range(starts)})
    seen, settled = set(tried), []
    while tried:
        moved = _move(points, tried)
        # Centres seen before have settled, or follow another start, which ends at a lower cost.
        settled += [found for found in moved if found[1] in seen]
        tried = sorted({centres for _, centres in moved} - seen)
        seen.update(tried)
    return min(settled)[1]


def rfm_kmeans(rfm: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """customer_id, z-scores and kmeans_cluster (0..k-1, by ascending mean monetary).

    With fewer than ``k`` different points there are as many clusters as points.
    """
    points = materialize(rfm_standardize(rfm), "standardised-rfm")
    centres = best_centres(points, k, starts, seed)
    if not centres:
        return points.withColumn("kmeans_cluster", F.lit(None).cast("int"))
    nearest = _nearest(F.lit([list(c) for c in centres]), len(centres))
    return points.select("customer_id", *Z, nearest["cluster"].alias("kmeans_cluster"))


def cluster_profile(clustered: DataFrame, rfm: DataFrame) -> DataFrame:
    joined = clustered.select("customer_id", "kmeans_cluster").join(
        rfm.select("customer_id", *FEATURES), "customer_id")
    return (joined.groupBy("kmeans_cluster").agg(
                F.count("*").alias("customers"),
                *[round_out(safe_ratio(F.sum(c), F.count(c))).alias(f"avg_{c}") for c in FEATURES])
            .orderBy("kmeans_cluster"))


def cluster_segment_crosstab(clustered: DataFrame, rfm: DataFrame) -> DataFrame:
    joined = clustered.select("customer_id", "kmeans_cluster").join(
        rfm.select("customer_id", "segment"), "customer_id")
    wide = joined.groupBy("kmeans_cluster").pivot("segment").count()
    segments = [c for c in wide.columns if c != "kmeans_cluster"]
    long = wide.unpivot(["kmeans_cluster"], segments, "segment", "customers")
    return long.select("kmeans_cluster", "segment",
                       F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
