"""Align the tokens of two tokenizers and count over the corpus which ids stand for each other.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, the text is cut
into groups, and within a group every token of one side is linked with every one of the
other. How many documents link a pair of ids is counted outside memory: each chunk of
documents gives sorted runs of (pair, document) records, packed with zstd and dealt into
parts by the first id. A merge over the runs' heads, smallest first id on top, adds up each
pair and sees all partners of an id together, so the most frequent partner is known at
once. The totals then go back to the runs, which add up what each document gets.

Only heads are shuffled: one entry for a pair and chunk, however many documents have it.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import checkpointed, text_of
from shoplens.llm.packing import LONG_BLANKS, SPLIT

#: Parts by first id; runs that one task merges at a time.
PARTS, FAN_IN = 16, 64
#: Characters of text in a chunk, unless one document has more, and documents in it.
CHUNK_CHARS, CHUNK_DOCS = 6_000_000, 1 << 16
#: A pair of ids is one number, the second id in its lower bits.
ID_BITS = 24
#: Strings whose alignment a worker remembers.
REMEMBERED = 250_000
#: Totals up to this size are broadcast to the runs.
BROADCAST_BYTES = 64 << 20
#: Neither tokenizer joins a character with a space behind it, so texts can be cut before
#: single spaces. Longer white space stays whole.
WIDE_BLANKS, CUT = re.compile(r"\s \s|  |\s\Z"), re.compile(r"(?<=\S) (?=\S)")


def segments(text: str) -> list[str]:
    """Strings that the tokenizers treat alike alone and within ``text``, each without the space before it."""
    return text.split(" ") if not WIDE_BLANKS.search(" " + text) else CUT.split(text)


def byte_level_tokens(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encoder and the bytes of each id for a file of base64 tokens and ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) <= 5000:
            return plain(text)
        cuts = [0, *(m.end() - 1 for m in LONG_BLANKS.finditer(text)), len(text)]
        return [i for a, b in zip(cuts, cuts[1:]) for i in plain(text[a:b])]

    return encode, [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]


def piece_tokens(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Encoder, which puts a space before each text, and the bytes of each id for a sentencepiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError("pieces that go on behind a space are not supported")
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return lambda texts: model.encode(texts, num_threads=1), tokens


class Aligner:
    """Aligned groups of strings, remembered by string, as most of a text's words are common ones."""

    def __init__(self, first: str, second: str):
        self.encode_a, self.bytes_a = byte_level_tokens(first)
        self.encode_b, self.bytes_b = piece_tokens(second)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.names = np.array([f"{i}{mark}".encode() for i in ids for mark in ",|;\n"])
        self.forget()

    def forget(self) -> None:
        """Drop all remembered strings; their numbers become invalid."""
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each string: tokens of both sides, groups, links; all -1 if its bytes do not come back.
        self.counts = np.zeros((0, 4), np.int64)
        self.ends, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def exact(self, word: str, a: list[int], b: list[int]) -> bool:
        data = f" {word}".encode()
        return b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))

    def learn(self, words: list[str]) -> None:
        a, b = [self.encode_a(" " + word) for word in words], self.encode_b(words)
        good = [self.exact(*row) for row in zip(words, a, b)]
        a, b = ([ids for ids, ok in zip(x, good) if ok] for x in (a, b))
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        lengths_a, lengths_b = (np.array([len(ids) for ids in x], np.int64) for x in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        stop_a, stop_b = np.cumsum(self.sizes_a[flat_a]), np.cumsum(self.sizes_b[flat_b])
        common = np.intersect1d(stop_a, stop_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, stop_a), np.searchsorted(common, stop_b)
        in_a, in_b = (np.bincount(g, minlength=len(common)) for g in (group_a, group_b))
        last_a, last_b = np.cumsum(in_a), np.cumsum(in_b)

        marks = np.zeros(len(flat_a) + len(flat_b), np.int64)
        mark_a, mark_b = np.zeros(len(flat_a), np.int64), np.zeros(len(flat_b), np.int64)
        mark_a[last_a - 1], mark_b[last_b - 1] = 1, 2
        mark_b[np.cumsum(lengths_b) - 1] = 3
        marks[np.arange(len(flat_a)) + (last_b - in_b)[group_a]] = flat_a * 4 + mark_a
        marks[np.arange(len(flat_b)) + last_a[group_b]] = flat_b * 4 + mark_b
        texts = iter(self.names[marks].tobytes().translate(None, b"\0").decode().split("\n"))
        self.groups += [next(texts) if ok else "" for ok in good]

        partners = in_b[group_a]  # of each token of the first side
        at = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        linked = flat_b[np.repeat((last_b - in_b)[group_a], partners) + at]
        pairs = np.repeat(flat_a, partners) << ID_BITS | linked
        of_word = np.repeat(np.arange(len(a)), lengths_a)
        links = np.bincount(of_word, partners, len(a)).astype(np.int64)
        cut = np.bincount(of_word[last_a - 1], minlength=len(a))
        counts = np.full((len(words), 4), -1, np.int64)
        counts[np.array(good, bool)] = np.stack([lengths_a, lengths_b, cut, links], 1)
        self.counts = np.concatenate([self.counts, counts])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.maximum(counts[:, 3], 0))])

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """(tokens of each side, groups, links, groups as text) per text, and sorted records of pair, text and number of links.

        A text that is empty or whose bytes do not come back has no tokens.
        """
        if len(self.groups) > REMEMBERED:
            self.forget()
        cut = [segments(text) if text else [] for text in texts]
        if fresh := sorted(set().union(*cut) - self.number.keys()):
            for at in range(0, len(fresh), 50_000):
                self.learn(fresh[at:at + 50_000])
        rows, owners, found = [], [], []
        for n, words in enumerate(cut):
            numbers = list(map(self.number.__getitem__, words))
            known = np.array(numbers, np.int64)
            counts = self.counts[known]
            if not words or counts.min() < 0:
                rows.append((0, 0, 0, 0, ""))
                continue
            rows.append((*counts.sum(0).tolist(), ";".join(map(self.groups.__getitem__, numbers))))
            owners.append(np.full(len(known), n))
            found.append(known)
        if not found:
            return rows, *[np.zeros(0, np.int64)] * 3
        keys, times = _added(np.concatenate(owners) << 32 | np.concatenate(found))
        owner, word = keys >> 32, keys & 0xFFFFFFFF
        sizes = self.ends[word + 1] - self.ends[word]
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - self.ends[word], sizes)
        pairs, owner, times = self.pairs[at], np.repeat(owner, sizes), np.repeat(times, sizes)
        keys, times = _added(pairs << 16 | owner, times)
        return rows, keys >> 16, keys & 0xFFFF, times


def _added(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their weights, or with their number."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one length as a zstd run; the first, sorted, is kept as differences."""
    first = np.diff(columns[0], prepend=0)
    return zstandard.compress(b"".join(np.ascontiguousarray(c, "<i8").tobytes() for c in (first, *columns[1:])), 1)


def unpacked(run: bytes, width: int) -> list[np.ndarray]:
    columns = np.frombuffer(zstandard.decompress(run), "<i8").reshape(width, -1)
    return [np.cumsum(columns[0]), *columns[1:]]


def merged(runs: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of all runs with the sum of their counts, from a heap of the runs' next first ids."""
    held, heap = [], []
    for pairs, counts in (unpacked(run, 2) for run in runs):
        stops = np.append(np.flatnonzero(np.diff(pairs >> ID_BITS)) + 1, len(pairs)).tolist()
        held.append((pairs, counts, stops, (pairs[np.array(stops) - 1] >> ID_BITS).tolist()))
        heap.append((held[-1][3][0], len(held) - 1, 0))
    heapq.heapify(heap)
    out = []
    while heap:
        side, parts = heap[0][0], []
        while heap and heap[0][0] == side:
            _, n, block = heap[0]
            pairs, counts, stops, ids = held[n]
            begin = stops[block - 1] if block else 0
            parts.append((pairs[begin:stops[block]], counts[begin:stops[block]]))
            if block + 1 < len(stops):
                heapq.heapreplace(heap, (ids[block + 1], n, block + 1))
            else:
                heapq.heappop(heap)
        out.append(_added(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0])
    return tuple(map(np.concatenate, zip(*out)))


@lru_cache(maxsize=2)
def _aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _totals(runs: DataFrame) -> DataFrame:
    """(part, totals): the documents of every pair in one run a part, merged over rounds of ``FAN_IN`` runs."""
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("head", pa.binary())])

    def merge(table: pa.Table) -> pa.Table:
        rows = table.select(["part", "chunk", "head"]).to_pydict()
        return pa.Table.from_batches([_batch([(rows["part"][0], min(rows["chunk"]), packed(*merged(rows["head"])))], schema)])

    heads, left = runs.select("part", "chunk", "head"), runs.select("chunk").distinct().count()
    while True:
        left = -(-left // FAN_IN)
        dealt = heads.withColumn("deal", F.pmod(F.xxhash64("chunk"), F.lit(max(left, 1))))
        heads = checkpointed(dealt.groupBy("part", "deal").applyInArrow(merge, "part int, chunk bigint, head binary"))
        if left <= 1:
            return heads.select("part", F.col("head").alias("totals"))


def align_tokens(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text",
                 summary: Callable[[str], str] = str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row.

    ``first`` is a rank file of a byte-level tokenizer and ``second`` a sentencepiece model,
    both readable on all executors. Both see a space before the text. ``groups`` lists the
    aligned ids, as in ``a1,a2|b1;a3|b2,b3``, or what ``summary`` makes of that. A pair's
    count is the number of rows that link it; ``count_sum`` adds it up over a text's links,
    and ``n_best`` are the links whose count no other partner of the first id exceeds.

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have
    no tokens: zeros and an empty string. Repeated keys are rows of their own.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["row", "key", "n_a", "n_b", "n_groups", "n_links", "groups", "chunk", "part", "head", "body"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task, chunk = _aligner(first, second), TaskContext.get().partitionId(), 0
        keys, texts, size, schema = [], [], 0, None

        def done() -> Iterator[pa.RecordBatch]:
            nonlocal keys, texts, size, chunk
            number = (task << 20) + chunk
            rows, pairs, owners, times = aligner.align(texts)
            yield _batch([((number << 16) + n, k, *row[:4], summary(row[4]) if row[4] else "", None, None, None, None)
                          for n, (k, row) in enumerate(zip(keys, rows))], schema)
            parts, out = (pairs >> ID_BITS) % PARTS, []
            for part in np.unique(parts).tolist():
                here = parts == part
                distinct, docs_of = np.unique(pairs[here], return_counts=True)
                body = zstandard.compress(owners[here].astype("<u2").tobytes() + times[here].astype("<u4").tobytes(), 1)
                out.append((*[None] * 7, number, part, packed(distinct, docs_of), body))
            if out:
                yield _batch(out, schema)
            keys, texts, size, chunk = [], [], 0, chunk + 1

        for batch in batches:
            schema = schema or pa.schema(list(zip(names, [pa.int64(), batch.schema.field(0).type, *[pa.int64()] * 4, pa.string(),
                                                          pa.int64(), pa.int32(), pa.binary(), pa.binary()])))
            for k, body in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(k)
                texts.append(body)
                size += len(body)
                if size >= chunk_chars or len(keys) == CHUNK_DOCS:
                    yield from done()
        if keys:
            yield from done()

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, known = pa.schema([(n, pa.int64()) for n in ("row", "best", "total")]), {}
        at, sums = None, None

        def done() -> Iterator[pa.RecordBatch]:
            rows = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in ((at << 16) + rows, sums[0][rows], sums[1][rows])], schema=schema)

        for batch in batches:
            for chunk, part, head, body, totals in zip(*(c.to_pylist() for c in batch.columns)):
                if part not in known:
                    pairs, counts = unpacked(totals, 2)
                    starts = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
                    most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs)))
                    known[part] = pairs, counts, counts == most
                if chunk != at:
                    if at is not None:
                        yield from done()
                    at, sums = chunk, np.zeros((2, CHUNK_DOCS), np.int64)
                pairs, docs_of = unpacked(head, 2)
                places = np.repeat(np.searchsorted(known[part][0], pairs), docs_of)
                data = zstandard.decompress(body)
                owners = np.frombuffer(data, "<u2", len(places))
                times = np.frombuffer(data, "<u4", len(places), 2 * len(places)).astype(np.int64)
                # Sums stay exact in doubles up to 2**53.
                sums[0] += np.bincount(owners, times * known[part][2][places], CHUNK_DOCS).astype(np.int64)
                sums[1] += np.bincount(owners, times * known[part][1][places], CHUNK_DOCS).astype(np.int64)
        if at is not None:
            yield from done()

    written = checkpointed(docs.select(F.col(key).alias("key"), text_of(text).alias("text")).mapInArrow(
        cut, f"row bigint, key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
             "chunk bigint, part int, head binary, body binary"))
    runs = written.where("chunk is not null").select("chunk", "part", "head", "body")
    totals = _totals(runs)
    if (totals.agg(F.sum(F.length("totals"))).first()[0] or 0) <= BROADCAST_BYTES:
        totals = F.broadcast(totals)
    sums = runs.join(totals, "part").select("chunk", "part", "head", "body", "totals").mapInArrow(
        give_back, "row bigint, best bigint, total bigint").groupBy("row").agg(F.sum("best").alias("best"), F.sum("total").alias("total"))
    found = written.where("chunk is null").join(sums, "row", "left")
    return found.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", F.coalesce("best", F.lit(0)).alias("n_best"),
                        F.coalesce("total", F.lit(0)).alias("count_sum"), "groups")
