"""Token alignment against a plain version that encodes whole texts and counts pairs in memory."""

import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def tokenizers():
    return ta.byte_level_tokens(FIRST), ta.piece_tokens(SECOND)


def plain_groups(text, tokenizers):
    """Groups of (first ids, second ids) of a whole text, or none."""
    (encode_a, bytes_a), (encode_b, bytes_b) = tokenizers
    if not text:
        return []
    a, b = encode_a(" " + text), encode_b([text])[0]
    data = (" " + text).encode()
    if b"".join(bytes_a[i] for i in a) != data or b"".join(bytes_b[i] for i in b) != data:
        return []
    out, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            out[-1][0].append(a[i])
            at_a, i = at_a + len(bytes_a[a[i]]), i + 1
        else:
            out[-1][1].append(b[j])
            at_b, j = at_b + len(bytes_b[b[j]]), j + 1
        if at_a == at_b:
            out.append(([], []))
    return out[:-1]


def plain_result(texts, tokenizers):
    groups = [plain_groups(t, tokenizers) for t in texts]
    links = [Counter((a, b) for g in found for a in g[0] for b in g[1]) for found in groups]
    docs = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [(sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), sum(pairs.values()),
             sum(n for p, n in pairs.items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in pairs.items()),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)) for found, pairs in zip(groups, links)]


# Texts made up for the test: odd blanks, marks that one tokenizer does not give back, special tokens as plain text.
TEXTS = ["the cat sat on the mat", "", None, "  two  blanks \n\n  and\ttabs ", "naïve façade – 日本語 \U0001f600", "a▁b", "<s> </s> <|endoftext|>",
         " ", "\n", "the cat sat on the mat", "x" * 300 + " " * 40 + "y", "Unbelievableness' they'll say \x00 \x1c z", "the dog's the the"]


@pytest.mark.parametrize("chars, fan_in", [(ta.CHUNK_CHARS, ta.FAN_IN), (1, 2)])
def test_counts_and_groups_match_the_plain_version(spark, tokenizers, monkeypatch, chars, fan_in):
    monkeypatch.setattr(ta, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id long, text string, row string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in ta.align_tokens(docs, FIRST, SECOND, key="id", chunk_chars=chars).collect()}
    assert got == dict(enumerate(plain_result(TEXTS, tokenizers)))


def test_empty_table_and_repeated_keys(spark, tokenizers):
    docs = spark.createDataFrame([(None, "same text"), (1, "same text"), (1, "other")], "doc_id long, text string")
    got = sorted((tuple(r) for r in ta.align_tokens(docs, FIRST, SECOND).collect()), key=str)
    assert got == sorted(((k, *row) for k, row in zip((None, 1, 1), plain_result(["same text", "same text", "other"], tokenizers))), key=str)
    assert ta.align_tokens(docs.limit(0), FIRST, SECOND).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab .'\n\t\r é日▁9<>\x85\xa0 "), max_size=25))
def test_segments_align_like_whole_texts(text):
    aligner = ta._aligner(FIRST, SECOND)
    tokenizers = (aligner.encode_a, aligner.bytes_a), (aligner.encode_b, aligner.bytes_b)
    row = aligner.align([text])[0][0]
    want = plain_result([text], tokenizers)[0]
    assert row == (*want[:4], want[6])
