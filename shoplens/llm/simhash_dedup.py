"""Near-duplicate documents by SimHash, found through an inverted index on byte positions.

A fingerprint has eight bytes. Two that differ in at most three bits share at
least five bytes at their own positions, and so at least four of the first
seven. Every choice of four of these positions makes a posting list; only pairs
that meet in a list are compared. Their shared positional bytes are tallied,
pairs with five or more are kept, and their bits are counted.

Equal fingerprints are one entry of the index. A posting list is compared block
by block, and each pair of blocks gives no more than a spanning forest of its
links, so neither a task nor the result grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import text_of
from shoplens.llm.graph import components, forest
from shoplens.session import shuffle_partitions

SEED, SHINGLE, MAX_BITS = 42, 3, 3
BYTES, LISTED_BYTES = 8, 7
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Fingerprints of one posting list that one task compares with as many others.
BLOCK = 2048


def simhash(text: str, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingles' XXH64 values have it."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(key, fingerprint) of every document; null and blank texts have fingerprint 0."""
    rows = docs.select(F.col(key).alias("key"), text_of(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((simhash(t.as_py(), shingle) for t in batch.column(1)), pa.int64(), size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["key", "fingerprint"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def _links(own: np.ndarray, other: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of ``own`` and ``other`` that pass the count filter and the bit distance."""
    apart = own[:, None] ^ other[None, :]
    shared = (apart.view(np.uint8).reshape(*apart.shape, BYTES) == 0).sum(2)
    a, b = np.nonzero(shared >= BYTES - max_bits)
    near = np.bitwise_count(apart[a, b]) <= max_bits
    return a[near], b[near]


def near_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values within ``max_bits`` of each other, directly or in steps.

    ``distinct`` holds each fingerprint once. ``max_bits`` is at most 3, for which
    the posting lists are complete.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds pairs of at most three differing bits")
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(LISTED_BYTES), LISTED_BYTES - max_bits)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    # Spark merges tasks by what they read, too, which would leave few to make all entries. Dealing by the
    # fingerprint would be left out, as the rows were grouped by it.
    dealt = distinct.select("fingerprint").repartition(shuffle_partitions(distinct.sparkSession))
    entries = dealt.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("list", "bytes"))
    shared = entries.groupBy("list", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    # A long list is cut into blocks, and each entry goes to every pair of blocks that its own is in.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    # Spark estimates the lists by the fingerprints they come from, many times too small, and would broadcast them.
    entries = entries.join(shared.hint("merge"), ["list", "bytes"]).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    entries = entries.withColumn("other", other).select(
        "fingerprint", "block", F.xxhash64("list", "bytes", F.least("block", "other"), F.greatest("block", "other")).alias("task"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0  # its list may go on in the next batch
            yield from found(held[:, :last])
            held = held[:, last:]
        yield from found(held)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1)) if rows.shape[1] else []
        stops = np.append(starts[1:], rows.shape[1]) if len(starts) else []
        links = []
        pair = stops - starts == 2 if len(starts) else []
        if len(starts):  # most lists hold two: all of them at once
            a, b = rows[1, starts[pair]], rows[1, starts[pair] + 1]
            near = np.bitwise_count(a ^ b) <= max_bits
            links.append(np.stack([a[near], b[near]]))
            for start, stop in zip(starts[~pair], stops[~pair]):
                values = rows[1, start:stop]
                for at in range(0, len(values), 256):
                    x, y = _links(values[at:at + 256], values[at:], max_bits)
                    links.append(forest(values[at + x], values[at + y]))
        if links:
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    tasks = entries.select("task", "fingerprint").repartition("task").sortWithinPartitions("task")
    return tasks.mapInArrow(compare, "a bigint, b bigint").where("a <> b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component): the component is the smallest key that linked fingerprints reach."""
    from shoplens.llm.common import checkpointed

    found = checkpointed(fingerprints(docs, key, text, shingle))
    distinct = found.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = components(near_pairs(distinct.select("fingerprint"), max_bits))
    # The smallest key of every group, carried to its fingerprints and from there to the documents. All of these
    # tables grow with the documents, so they are merged: a broadcast would take them through the driver's memory.
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
    named = named.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    named = named.join(smallest.hint("merge"), "root").select("fingerprint", "component")
    return found.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component")
