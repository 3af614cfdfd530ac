"""Find documents that contain test items, even if passages were reordered.

Documents and items meet in a join on shared runs of words. Each pair that
shares enough of them is tiled: the longest common run of words that are not yet
marked is marked on both sides, again and again, until no run of the least length
is left. The share of the item's words that end up marked is its coverage. Since
tiles may lie in any order, a shuffled passage is covered like a plain one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import checkpointed, small_side, text_of

MIN_RUN, MIN_COVERAGE = 5, 0.8
WORD = re.compile(r"\w+")
BASE = 0x9E3779B97F4A7C15


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for every word, upper and lower case alike."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in WORD.findall(text.lower())), np.uint64)


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(codes) - length + 1, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + codes[i:len(codes) - length + 1 + i]
    return total


def coverage(text: np.ndarray, item: np.ndarray, least: int = MIN_RUN) -> float:
    """Share of the item's words inside common runs of ``least`` words or more, longest runs first."""
    places = defaultdict(list)
    hashes = run_hashes(item, least)
    own = run_hashes(text, least)
    for j in np.flatnonzero(np.isin(own, hashes)).tolist():
        places[int(own[j])].append(j)
    a, b = text.tolist(), item.tolist()
    marked_a, marked_b = bytearray(len(a)), bytearray(len(b))
    while True:
        longest, found = least, []
        for i, h in enumerate(hashes.tolist()):
            for j in places.get(h, ()):
                n = 0
                while i + n < len(b) and j + n < len(a) and a[j + n] == b[i + n] and not marked_a[j + n] and not marked_b[i + n]:
                    n += 1
                if n > longest:
                    longest, found = n, [(i, j)]
                elif n == longest:
                    found.append((i, j))
        if not found:
            return sum(marked_b) / max(len(b), 1)
        for i, j in found:
            if not any(marked_b[i:i + longest]) and not any(marked_a[j:j + longest]):
                marked_b[i:i + longest] = marked_a[j:j + longest] = b"\1" * longest


def body_key(text: Column) -> list[Column]:
    """What identifies a text: its hash and length."""
    return [F.xxhash64(text).alias("body"), F.length(text).alias("size")]


def _runs(rows: DataFrame, least: int) -> DataFrame:
    """Replace ``text`` by ``runs``, the hashes of its runs of words."""
    others = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_hashes(word_codes(t.as_py()), least).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.list_(pa.int64()))], [*others, "runs"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in others]
    return rows.mapInArrow(run, ", ".join([*kinds, "runs array<bigint>"]))


def contaminated_texts(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       least: int = MIN_RUN, threshold: float = MIN_COVERAGE) -> DataFrame:
    """(body, size, item_id, coverage) of every text that covers ``threshold`` of an item; ``body_key`` gives the first two.

    Items of fewer than ``least`` words cannot be told from common phrases and match
    nothing, nor do null and empty texts. Equal texts are one row. Repeated items
    give one row with their highest coverage.
    """
    tests = items.select(F.col(item_id).alias("item_id"), text_of(item_text).alias("text"))
    tests = tests.withColumn("item", F.xxhash64("item_id", "text")).dropDuplicates(["item"])
    runs = _runs(tests.select("item", "text"), least).withColumn("n_words", F.size("runs") + least - 1)
    seeds = runs.select("item", "n_words", F.explode("runs").alias("run")).groupBy("item", "n_words", "run").agg(F.count("*").alias("places"))
    bodies = docs.select(text_of(text).alias("text")).select(*body_key(F.col("text")), "text")
    # A tile of n words holds n - least + 1 runs, at least n / least of them.
    enough = F.sum("places") * least >= threshold * F.col("n_words")
    pairs = (_runs(bodies, least).select("body", "size", F.explode(F.array_distinct("runs")).alias("run"))
             .join(small_side(seeds), "run").select("body", "size", "item", "n_words", "run", "places").distinct()
             .groupBy("body", "size", "item", "n_words").agg(enough.alias("enough")).where("enough").select("body", "size", "item"))
    pairs = checkpointed(pairs)
    texts = bodies.join(small_side(pairs.select("body", "size").distinct()), ["body", "size"], "left_semi").dropDuplicates(["body", "size"])
    both = texts.join(pairs, ["body", "size"]).join(tests.select("item", "item_id", F.col("text").alias("item_text")), "item")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [coverage(word_codes(a.as_py()), word_codes(b.as_py()), least) for a, b in zip(batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.float64())], ["body", "size", "item_id", "coverage"])

    kind = tests.schema["item_id"].dataType.simpleString()
    tiled = both.select("body", "size", "item_id", "text", "item_text").mapInArrow(
        tile, f"body bigint, size int, item_id {kind}, coverage double")
    return tiled.where(F.col("coverage") >= threshold).groupBy("body", "size", "item_id").agg(F.max("coverage").alias("coverage"))


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text covers no item; their columns and repeated rows stay as they are."""
    found = small_side(contaminated_texts(docs, items, text, **options).select("body", "size").distinct())
    body, size = body_key(text_of(text))
    return docs.join(found, (found["body"] == body) & (found["size"] == size), "left_anti")
