"""Connected components of a large graph, by Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import checkpointed


def forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the links (a, b), as many as join the same nodes without a circle, as an array of two rows."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root.setdefault(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = find(x), find(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return np.array(kept, np.int64).reshape(-1, 2).T


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node of its component.

    Each round points every node to its smallest neighbour, follows the pointer
    once more, and contracts the links to what is still apart. The nodes of a
    component at least halve, so the rounds grow with the logarithm of its size.
    Pointers are merged with nodes and links, never broadcast, as there may be
    as many of them as nodes.
    """
    links = checkpointed(links.select("a", "b").where("a <> b").distinct())
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = both.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("next"))
        near = near.select("root", F.least("root", "next").alias("next"))
        jump = near.select(F.col("root").alias("next"), F.col("next").alias("far"))
        near = checkpointed(near.join(jump.hint("merge"), "next").select("root", F.col("far").alias("next")))
        names = checkpointed(names.join(near.hint("merge"), "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        for end in ("a", "b"):
            links = links.join(near.withColumnRenamed("root", end).hint("merge"), end).drop(end).withColumnRenamed("next", end)
        links = checkpointed(links.select("a", "b").where("a <> b").distinct())
    return names
