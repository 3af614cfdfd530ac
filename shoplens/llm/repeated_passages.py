"""Remove passages that an earlier document already has, keeping the first copy.

A byte goes if a string of ``length`` bytes around it also starts in a document
with a smaller key. The suffixes of all texts are ordered by their first
``length`` bytes; in that order equal strings lie side by side, and the longest
previous factor of a suffix reaches ``length`` exactly if the nearest suffix with
a smaller key does. Longer factors need no telling apart.

To spread the order over many tasks, each text is cut into pieces at anchors: the
smallest hash among the short strings inside a window. Equal strings have equal
anchors, so they meet in one task, and a text gives only a few overlapping pieces.
A first pass counts in how many documents each anchor is, in a filter of fixed size that
every worker gets; only pieces whose anchor several documents have are shuffled. An
anchor of very many documents would gather all of them in one task. Its pieces are
dealt string by string instead, each by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import text_of
from shoplens.llm.language_model import HELD, MEETING, SEGMENT_BITS, collected_filter, mixed, runs_of

LENGTH, ANCHOR = 50, 16
#: Size of the filter. A full one lets lone pieces pass, which costs time but changes no result.
FILTER_BYTES = 16 << 20
#: Documents with an anchor from which on its pieces are dealt string by string.
CROWDED = 20_000
#: Pieces that a task orders at a time.
PIECES = 200_000
LOWEST = -(1 << 63)


def _words_at(data: bytes, offset: int, count: int, kind: str) -> np.ndarray:
    """The 8 bytes at each of ``count`` neighbouring positions, as numbers."""
    return np.ndarray((count,), kind, data, offset, (1,))


def pieces(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, starts and stops of pieces: every string of ``length`` bytes lies whole in one piece, with its anchor."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    n = len(data) - ANCHOR + 1
    with np.errstate(over="ignore"):
        h = _words_at(data, 0, n, "<u8") * np.uint64(0x9E3779B97F4A7C15)
        h = ((h ^ (h >> np.uint64(29))) + _words_at(data, 8, n, "<u8")) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    width, have = length - ANCHOR + 1, 1
    while have < width:  # smallest hash of a window, by doubling
        step = min(have, width - have)
        h, have = np.minimum(h[:-step], h[step:]), have + step
    starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    stops = np.append(starts[1:], len(h)) + length - 1
    return h[starts], starts, stops


def earlier_factors(texts: list[bytes], keys: np.ndarray, groups: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each text, whether the string at each position also starts in a text with a smaller key.

    Only texts of one group are compared.
    """
    counts = np.array([len(t) - length + 1 for t in texts])
    data = b"".join(texts) + bytes(8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    firsts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(begins - firsts, counts)
    owner = np.repeat(keys, counts)
    words = _words_at(data, 0, len(data) - 7, ">u8").astype(np.uint64)
    tail = length % 8
    columns = [words[at + i] for i in range(0, length - tail, 8)]
    if tail:
        columns.append(words[at + length - tail] >> np.uint64(64 - 8 * tail))
    columns.insert(0, np.repeat(groups, counts))
    order = np.lexsort([owner, *columns[::-1]])  # suffix order; equal strings by key
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for column in columns:
        sorted_column = column[order]
        fresh[1:] |= sorted_column[1:] != sorted_column[:-1]
    # The previous smaller key within equal strings exists exactly if the first one's key is smaller.
    lead = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    found = np.zeros(len(order), bool)
    found[order] = owner[order[lead]] < owner[order]
    return np.split(found, firsts[1:])


def _ranges(hit: np.ndarray, length: int) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [(a, b + length - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _repeated(table: pa.Table, known: int, length: int) -> tuple[list[tuple], pa.Table]:
    """Repeated ranges in the rows from ``known`` on, and the rows that later pieces of the last anchor must know."""
    anchors = table["anchor"].to_numpy()
    keys, bodies, starts = (table[c].to_numpy() for c in ("key", "body", "start"))
    coded = table["piece"].combine_chunks().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    _, first = np.unique(codes, return_index=True)  # rows come by anchor and key: the first has the smallest key
    lone = np.ones(len(first), bool)  # distinct pieces without another of the same anchor
    by_anchor = np.argsort(anchors[first], kind="stable")
    same = np.diff(anchors[first][by_anchor]) == 0
    lone[by_anchor[1:][same]] = lone[by_anchor[:-1][same]] = False
    several = np.flatnonzero(~lone)
    ranges: dict[int, list] = {}
    if len(several):
        hits = earlier_factors([distinct[int(i)].as_py() for i in several], keys[first[several]], anchors[first[several]], length)
        ranges = {int(i): _ranges(hit, length) for i, hit in zip(several, hits) if hit.any()}
    sizes = pa.compute.binary_length(distinct).to_numpy()
    copy = keys > keys[first[codes]]
    wanted = copy | np.isin(codes, np.fromiter(ranges, np.int64))
    wanted[:known] = False
    rows = []
    for i in np.flatnonzero(wanted).tolist():
        code = int(codes[i])
        spans = [(0, int(sizes[code]))] if copy[i] else ranges[code]
        rows.extend((int(keys[i]), int(bodies[i]), int(starts[i]) + a, int(starts[i]) + b) for a, b in spans)
    return rows, table.take(np.sort(first[anchors[first] == anchors[-1]]))


def repeated_ranges(texts: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(key, body, start, stop) of byte ranges that earlier keys have, from rows (key, body, text)."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for text in (text for batch in batches for text in batch.column(0)):
            held.append(np.unique(pieces(text.as_py(), length)[0]))
            size += len(held[-1])
            if size >= HELD:
                yield from runs_of(*np.unique(mixed(np.concatenate(held)), return_counts=True), spread)
                held, size = [], 0
        if size:
            yield from runs_of(*np.unique(mixed(np.concatenate(held)), return_counts=True), spread)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                keys, bodies, data = (c.to_pylist() for c in batch.slice(at, 200).columns)
                found = [pieces(text, length) for text in data]
                owners = np.repeat(np.arange(len(data)), [len(f[0]) for f in found])
                hashes, starts, stops = map(np.concatenate, zip(*found))
                least, most = counts.counts(mixed(hashes))  # what a full filter leaves out may be in several documents
                rows = []
                for i in np.flatnonzero(most >= 2).tolist():
                    n, start, stop = int(owners[i]), int(starts[i]), int(stops[i])
                    if least[i] < crowded:
                        rows.append((int(hashes[i].view(np.int64)), keys[n], bodies[n], start, data[n][start:stop]))
                        continue
                    for begin in range(start, stop - length + 1):
                        string = data[n][begin:begin + length]
                        rows.append((xxhash.xxh64_intdigest(string) - (1 << 63), keys[n], bodies[n], begin, string))
                for begin in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[begin:begin + 10_000]), types)],
                                                     ["anchor", "key", "body", "start", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, fresh, size = None, [], 0

        def done() -> Iterator[pa.RecordBatch]:
            nonlocal known, fresh, size
            table = pa.Table.from_batches(fresh)
            rows, known = _repeated(pa.concat_tables([known, table]) if known else table, known.num_rows if known else 0, length)
            fresh, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), [pa.int64(), pa.int32(), pa.int32(), pa.int32()])], ["key", "body", "start", "stop"])

        for batch in batches:
            if batch.num_rows:
                fresh, size = [*fresh, batch], size + batch.num_rows
            if size >= PIECES:
                yield from done()
        if fresh:
            yield from done()

    encoded = F.encode("text", "UTF-8").alias("text")
    size = texts.agg(F.sum(F.length(encoded))).first()[0] or 0
    starts = 2 * size // (length - ANCHOR + 2)  # pieces that random texts give
    spread = max(SEGMENT_BITS, (starts // MEETING).bit_length())
    runs = texts.select(encoded).mapInArrow(anchors, "bucket bigint, run binary")
    shared = collected_filter(runs, spread, FILTER_BYTES * 8 >> SEGMENT_BITS, first_step=2)
    sent = texts.sparkSession.sparkContext.broadcast(shared)
    cuts = texts.select("key", "body", encoded).mapInArrow(cut, "anchor bigint, key bigint, body int, start int, piece binary")
    tasks = cuts.repartition("anchor").sortWithinPartitions("anchor", "key")
    return tasks.mapInArrow(compare, "key bigint, body int, start int, stop int")


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                    crowded: int = CROWDED) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` holds the remaining bytes.

    A null text is empty. A null key counts as smaller than all others. Rows with
    equal keys do not repeat each other.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("key"), text_of(text).alias("text"))
    rows = rows.select("key", F.hash("text").alias("body"), "text")
    found = repeated_ranges(rows, length, crowded).groupBy("key", "body").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = pa.array([squeeze(text.as_py()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("body"), texts], ["key", "body", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for row_key, data, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, at, spans = spread(data), [], 0, 0
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    spans += r["start"] > at or not spans
                    if r["start"] > at:
                        kept.append(data[at:r["start"]])
                    at = max(at, r["stop"])
                rest = b"".join([*kept, data[at:]])
                out.append((row_key, len(data), len(data) - len(rest), spans, rest))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [
                    *[pa.int64()] * 4, pa.binary()])], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    # Whole texts are shuffled to meet their ranges.
    texts = rows.select("key", "body", F.encode("text", "UTF-8").alias("text")).mapInArrow(packed, "key bigint, body int, packed binary")
    cut = texts.join(found, ["key", "body"], "left").select("key", "packed", "ranges").mapInArrow(
        run, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cut.withColumn("key", F.when(F.col("key") != LOWEST, F.col("key"))).withColumnRenamed("key", key)
