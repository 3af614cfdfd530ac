"""Find the cheapest edits that make a conversation an orderly exchange of user and assistant.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Blank and repeated turns must go. The edits are found by iterative-deepening
A*: a depth-first search that tries edits in the order of their letters and gives up where the
cost would pass a bound; the bound rises to the least cost that was out of reach. What a place
in the conversation is proven to cost is kept between searches, so no place is searched again
with a budget that failed there. The first complete path is the cheapest, and of the cheapest
the first by letters.

A search needs one letter a turn, not the texts: those are shuffled only to write the repaired turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
#: Added where a turn that breaks off stays.
BROKEN_OFF = 5
BLANKS, STOPS = " \t\n\x0b\x0c\r", ".!?"
#: What the turns so far end with, and the state after each role that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
GONE = "bd"  # faults that only deleting mends: blank and duplicate


def _moves(role: str, fault: str, state: int) -> list[tuple[str, int, int, int]]:
    """(letter, cost, turns used, next state) of every edit, by letter; without a turn left, ``fault`` is empty."""
    spoken = "a" if state == USER else "u"
    moves = [("I", INSERT, 0, FOLLOWS[state][spoken])]
    if fault:
        moves.insert(0, ("D", DELETE, 1, state))
        stays = BROKEN_OFF if fault == "t" else 0
        if fault not in GONE:
            if role in FOLLOWS[state]:
                moves.append(("K", KEEP + stays, 1, FOLLOWS[state][role]))
            moves.append(("R", REROLE + stays, 1, FOLLOWS[state][spoken]))
    return moves


MOVES = {role + fault: [_moves(role, fault, state) for state in range(4)]
         for role in "suax" for fault in ("b", "d", "t", "-")} | {"": [_moves("", "", state) for state in range(4)]}


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; a turn is its role's letter (``x``: another one) and its fault's (``-``: none)."""
    n = len(turns)
    moves = [MOVES[t] for t in turns] + [MOVES[""]]
    least = [0] * (4 * n + 4)  # proven cost from each place and state on
    least[4 * n + SYSTEM], least[4 * n + USER] = 2 * INSERT, INSERT
    for place in range(n - 1, -1, -1):  # every fault costs a deletion at least
        least[4 * place:4 * place + 4] = [least[4 * place + 4] + DELETE * (turns[place][1] != "-")] * 4
    while True:
        path, stack = [], [(0, START, least[START], iter(moves[0][START]))]
        while stack:
            place, state, budget, edits = stack[-1]
            if place == n and state in (START, ASSISTANT):
                return least[START], "".join(path)
            for letter, cost, used, after in edits:
                if budget - cost >= least[4 * (place + used) + after]:
                    path.append(letter)
                    stack.append((place + used, after, budget - cost, iter(moves[place + used][after])))
                    break
            else:
                least[4 * place + state] = min(cost + least[4 * (place + used) + after]
                                               for _, cost, used, after in moves[place][state])
                stack.pop()
                if path:
                    path.pop()


def repaired_order(turns: list[str], edits: str) -> list[dict]:
    """The repaired turns: number of the turn that each is from (none: a new one), and its role where that is new."""
    out, at, state = [], 0, START
    for edit in edits:
        if edit != "D":
            spoken = turns[at][0] if edit == "K" else "a" if state == USER else "u"
            out.append({"source": None if edit == "I" else at, "role": None if edit == "K" else ROLES[spoken]})
            state = FOLLOWS[state][spoken]
        at += edit != "I"
    return out


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> tuple[DataFrame, list[Column]]:
    """Key, turn, role, text and the text's digest, and the order of a conversation's turns."""
    said = F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), said.alias("text"), F.md5(said).alias("digest"))
    return rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: key, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired.

    ``gaps`` are the numbers missing between the first and the last turn. Each turn counts for
    its first fault: blank, role and text as in an earlier turn, or broken off before a stop.
    ``illegal`` are neighbours whose roles do not follow each other. ``audit`` has a letter for
    each edit: (D)elete, (I)nsert, (K)eep, (R)erole. ``repaired`` lists the turns that
    ``repaired_turns`` writes out.

    Turns without a number come first; turns of one number are ordered by role and text. A null
    text is blank and a null role is none of the three. Rows with a null key are one conversation.
    """
    kind = turns.schema[key].dataType.simpleString()
    rows, order = _ordered(turns, key, turn, role, text)
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    narrow = rows.select("key", "turn", "role", "digest", F.when(end == "", "b").when(~end.isin(*STOPS), "t").otherwise("-").alias("fault"))
    earlier = Window.partitionBy("key", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    coded = narrow.repartition("key").withColumn("nth", F.row_number().over(earlier)).sortWithinPartitions("key", *order, "nth").select(
        "key", "turn", F.concat(F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x"),
                                F.when((F.col("nth") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))).alias("code"))
    names = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    repaired = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))

    def judged(found, numbers: list, codes: list[str]) -> tuple:
        known = [t for t in numbers if t is not None]
        gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
        faults = [c[1] for c in codes]
        cost, audit = cheapest_edits(codes)
        illegal = sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in zip(codes, codes[1:]))
        return found, gaps, *map(faults.count, "bdt"), illegal, cost, audit, repaired_order(codes, audit)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, numbers, codes, out, key_type = None, [], [], [], None

        def batch() -> pa.RecordBatch:
            types = [key_type, *[pa.int64()] * 6, pa.string(), repaired]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for part in batches:
            key_type = part.schema.field(0).type
            for found, number, code in zip(*(c.to_pylist() for c in part.columns)):
                if codes and found != at:
                    out.append(judged(at, numbers, codes))
                    numbers, codes = [], []
                at = found
                numbers.append(number)
                codes.append(code)
            if len(out) >= 1000:
                yield batch()
                out = []
        if codes:
            out.append(judged(at, numbers, codes))
        if out:
            yield batch()

    found = coded.mapInArrow(search, f"key {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                     "cost bigint, audit string, repaired array<struct<source:int,role:string>>")
    return found.withColumnRenamed("key", key)


def repaired_turns(turns: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """(key, turn, role, text) of the repaired conversations, with turns numbered from 0; new turns have an empty text."""
    rows, order = _ordered(turns, key, turn, role, text)
    numbered = rows.select("key", "role", "text", (F.row_number().over(Window.partitionBy("key").orderBy(*order)) - 1).alias("source"))
    wanted = repairs.select(F.col(key).alias("to"), F.posexplode("repaired").alias("turn", "edit"))
    same = F.col("key").eqNullSafe(F.col("to")) & (F.col("source") == F.col("edit.source"))
    return wanted.join(numbered, same, "left").select(
        F.col("to").alias(key), F.col("turn").alias(turn), F.coalesce("edit.role", "role").alias(role),
        F.coalesce("text", F.lit("")).alias(text))


def transcript_digests(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, sha256) of each conversation's ``role:text`` lines; a digest takes in a turn at a time, however long the conversation."""
    kind = turns.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest, key_type = None, None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([at], key_type), pa.array([digest.hexdigest()])], ["key", "sha256"])
        for batch in batches:
            key_type = batch.schema.field(0).type
            for found, line in zip(*(c.to_pylist() for c in batch.columns)):
                if digest and found == at:
                    digest.update(b"\n")
                else:
                    if digest:
                        yield row()
                    at, digest = found, hashlib.sha256()
                digest.update(line.encode())
        if digest:
            yield row()

    lines = turns.repartition(key).sortWithinPartitions(key, turn).select(key, F.concat(F.col(role), F.lit(":"), F.col(text)).alias("line"))
    return lines.mapInArrow(run, f"key {kind}, sha256 string").withColumnRenamed("key", key)
