"""Conversation repair against a search over all edits, in order of cost and letters."""

import hashlib
import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import conversation_repair as cr


def plain_edits(turns):
    """Cheapest edits, first by letters, from a queue of all partial ones."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if fault not in "bd":
                more = 5 * (fault == "t")
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, roles + role))
                for other in "ua":
                    heapq.heappush(queue, (cost + 1 + more, edits + "R", at + 1, roles + other))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("---tbd")).map("".join), max_size=7))
def test_first_cheapest_edits(turns):
    assert cr.cheapest_edits(turns) == plain_edits(turns)


def test_long_conversations_are_quick():
    cost, edits = cr.cheapest_edits(["u-", "u-", "at", "x-", "ub", "a-"] * 500)
    assert cost == sum({"D": 2, "I": 5, "K": 0, "R": 1}[e] for e in edits) + 5 * sum(
        e in "KR" and c == "at" for e, c in zip(edits.replace("I", ""), ["u-", "u-", "at", "x-", "ub", "a-"] * 500))


# Chat turns made up for the test.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
         (2, None, "user", "One."), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 7, "assistant", "so it"),
         (3, 5, "assistant", " \n"), (None, 1, None, None), (4, 1, "user", "Only a question?")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_conversations(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(4)
    repairs = cr.repair_conversations(turns)
    got = {r.conv_id: r[1:8] for r in repairs.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 2, 5, "KRDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                   None: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D")}
    written = cr.repaired_turns(turns, repairs)
    assert sorted(map(tuple, written.collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 1, "assistant", "Two.")]
    digests = dict(map(tuple, cr.transcript_digests(written).collect()))
    assert digests == {1: hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi.").hexdigest(),
                       2: hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = cr.repair_conversations(turns)
    assert repairs.count() == cr.repaired_turns(turns, repairs).count() == 0
