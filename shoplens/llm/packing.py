"""Pack tokenised documents into training sequences of fixed length.

Packing is online and takes bounded space: each partition keeps a fixed number of
open windows, puts a document into the window it fits best, and sends off the
fullest window when it fits in none. What the partitions leave open is merged at
the end. Documents are cut only where a window would otherwise need much padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import checkpointed, text_of

LENGTH, WINDOWS, MAX_PADDING = 2048, 32, 16
#: Partitions whose open windows one task merges.
MERGED_PARTITIONS = 64
#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Runs of white space too long for the splitting pattern's stack, but for the last character, which starts the next piece.
LONG_BLANKS = re.compile("[ \\t-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{5000,}(?=[^ \\t-\\r])")


def added_tokens(path: str) -> dict[str, int]:
    """Tokens that a text is split at before anything else, from the tokenizer's JSON file beside the ranks, if it has one."""
    path = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file).get("added_tokens", [])
    if any(t.get(k) for t in tokens for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in tokens}


@lru_cache(maxsize=4)
def rank_encoder(path: str) -> Callable[[str], list[int]]:
    """Encoder for a vocabulary file of base64 tokens and ranks; added tokens in a text get their own ids."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    added = added_tokens(path)
    borders = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")

    def ordinary(text: str) -> list[int]:
        cuts = [0, *(m.end() - 1 for m in LONG_BLANKS.finditer(text)), len(text)] if len(text) > 5000 else [0, len(text)]
        return plain(text) if len(cuts) == 2 else [i for a, b in zip(cuts, cuts[1:]) for i in plain(text[a:b])]

    def encode(text: str) -> list[int]:
        parts = borders.split(text)
        return ordinary(text) if len(parts) == 1 else [
            i for n, part in enumerate(parts) for i in ([added[part]] if n % 2 else ordinary(part))]

    return encode


class Packer:
    """Open windows of one partition. A piece is (document, start, tokens of the document, ids)."""

    def __init__(self, sequence_ids: Iterator[int], length: int, windows: int, max_padding: int):
        self.ids, self.length, self.windows, self.max_padding = sequence_ids, length, windows, max_padding
        self.open: list[tuple[int, list]] = []  # tokens in it, pieces

    def add(self, doc, start: int, total: int, ids: np.ndarray) -> Iterator[tuple]:
        """Place a piece; yields the rows of windows that are full thereby."""
        while len(ids):
            if len(ids) >= self.length:
                yield from self.close([(doc, start, total, ids[:self.length])])
                start, ids = start + self.length, ids[self.length:]
                continue
            fits = [i for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.length]
            if fits:
                best = max(fits, key=lambda i: self.open[i][0])
                used, pieces = self.open.pop(best)
                pieces.append((doc, start, total, ids))
                if used + len(ids) == self.length:
                    yield from self.close(pieces)
                else:
                    self.open.append((used + len(ids), pieces))
                return
            if len(self.open) < self.windows:
                self.open.append((len(ids), [(doc, start, total, ids)]))
                return
            used, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            if (room := self.length - used) > self.max_padding:
                pieces.append((doc, start, total, ids[:room]))
                start, ids = start + room, ids[room:]
            yield from self.close(pieces)

    def close(self, pieces: list, is_open: bool = False) -> Iterator[tuple]:
        sequence, offset = next(self.ids), 0
        for doc, start, total, ids in pieces:
            yield doc, start, len(ids), total, sequence, offset, is_open, ids
            offset += len(ids)

    def leave(self) -> Iterator[tuple]:
        """The rows of the windows that are still open."""
        for _, pieces in self.open:
            yield from self.close(pieces, is_open=True)

    def merge(self) -> Iterator[tuple]:
        """Lay the open windows end to end, so that only the last is not full."""
        held, used = [], 0
        for doc, start, total, ids in (p for _, pieces in sorted(self.open, key=lambda w: -w[0]) for p in pieces):
            while len(ids):
                part = ids[:self.length - used]
                held.append((doc, start, total, part))
                start, ids, used = start + len(part), ids[len(part):], used + len(part)
                if used == self.length:
                    yield from self.close(held)
                    held, used = [], 0
        if held:
            yield from self.close(held)


def pack(docs: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text", length: int = LENGTH,
         windows: int = WINDOWS, max_padding: int = MAX_PADDING) -> DataFrame:
    """One row per piece of a document: key, start, length, doc_tokens, sequence_id, offset, ids.

    Every document is its text's ids and ``end_id``; a null or empty text is that id
    alone. ``ids`` are unsigned 16-bit little-endian numbers, so the vocabulary has
    65,536 ids at most. Pieces of a sequence lie at gapless offsets
    from 0; what a sequence lacks of ``length`` is padding. Repeated keys are
    packed as documents of their own. ``vocabulary`` must be readable on all executors.
    """
    narrow = np.dtype("<u2")
    kind = docs.schema[key].dataType.simpleString()
    schema = (f"key {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
              "is_open boolean, task int, ids binary")
    names = [part.split()[0] for part in schema.split(", ")]

    def batch_of(rows: list[tuple], task: int, key_type: pa.DataType) -> pa.RecordBatch:
        docs, *numbers, is_open, ids = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, key_type), *(pa.array(n, pa.int64()) for n in numbers), pa.array(is_open, pa.bool_()),
             pa.array([task] * len(rows), pa.int32()), pa.array([i.tobytes() for i in ids], pa.binary())], names)

    def numbered(merging: int) -> tuple[int, Iterator[int]]:
        """Sequence ids that no other task gives: partition, number, and one bit for the merging step."""
        task = TaskContext.get().partitionId()
        return task, iter(range((task << 34) + merging, (task + 1) << 34, 2))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoder(vocabulary)
        task, ids = numbered(0)
        packer, key_type = Packer(ids, length, windows, max_padding), None
        for batch in batches:
            key_type, rows = batch.schema.field(0).type, []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array([*encode(body.as_py()), end_id], np.int64)
                if tokens.max() >> 16:
                    raise ValueError("token ids over 65535 need wider pieces")
                rows.extend(packer.add(doc, 0, len(tokens), tokens.astype(narrow)))
                if len(rows) >= 2000:
                    yield batch_of(rows, task, key_type)
                    rows = []
            if rows:
                yield batch_of(rows, task, key_type)
        if rows := list(packer.leave()):
            yield batch_of(rows, task, key_type)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids = numbered(1)
        packer, key_type = Packer(ids, length, windows, max_padding), None
        for batch in batches:
            key_type, rows = batch.schema.field("key").type, []
            held = [batch.column(names.index(n)).to_pylist() for n in ("key", "start", "doc_tokens", "ids")]
            for doc, start, total, piece in zip(*held):
                rows.extend(packer.add(doc, start, total, np.frombuffer(piece, narrow)))
            if rows:
                yield batch_of(rows, task, key_type)
        if rows := list(packer.merge()):
            yield batch_of(rows, task, key_type)

    packed = checkpointed(docs.select(F.col(key).alias("key"), text_of(text).alias("text")).mapInArrow(first, schema))
    tasks = max(1, -(-packed.rdd.getNumPartitions() // MERGED_PARTITIONS))
    left = packed.where("is_open").repartition(tasks, F.floor(F.col("task") / MERGED_PARTITIONS)).mapInArrow(last, schema)
    return packed.where("not is_open").union(left).drop("is_open", "task").withColumnRenamed("key", key)
