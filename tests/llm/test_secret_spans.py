"""Spans of random-looking strings against a plain sliding window. All keys here are made up for the test."""

import math
import random
import re
import string
import time
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm import secret_scan as ss


def plain_part(token):
    """First and last character in windows over the limit of the token's alphabet."""
    if not (re.search("[0-9]", token) and re.search("[A-Za-z]", token)):
        return None
    limit = next((bits for alphabet, bits in ss.LIMITS.items() if re.search(alphabet, token)), ss.JOINED_LIMIT)
    high = []
    for at in range(len(token) - ss.WINDOW + 1):
        counts = Counter(token[at:at + ss.WINDOW]).values()
        entropy = -sum(c / ss.WINDOW * math.log2(c / ss.WINDOW) for c in counts)
        assert abs(entropy - limit) > 1e-9 or entropy == limit  # no window here hangs on rounding
        if entropy >= limit:
            high.append(at)
    return (high[0], high[-1] + ss.WINDOW) if high else None


def plain_spans(text, known):
    runs = [m.span() for m in re.finditer(ss.CANDIDATE, text) if len(m[0]) >= ss.WINDOW]
    others = known + [s for s in runs if re.search(ss.ALLOWED, text[slice(*s)])]
    every = runs + [m.span() for m in re.finditer(ss.PIECE, text)]
    found = set()
    for a, b in every:
        if not any(c < b and a < d for c, d in others) and (part := plain_part(text[a:b])):
            found.add((a + part[0], a + part[1]))
    return sorted(s for s in found if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in found))


def texts():
    rng = random.Random(3)
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    parts = [lambda: pick(string.ascii_letters + string.digits, rng.randint(10, 60)), lambda: pick("0123456789abcdef", rng.randint(20, 70)),
             lambda: "password = " + pick(string.ascii_letters, 12), lambda: "AKIA" + pick(string.ascii_uppercase, 16), lambda: "é" * 3,
             lambda: "sample-" + pick(string.ascii_lowercase + string.digits, 30), lambda: "words-joined-by_separators/and-more", lambda: "aaaa1" * 9,
             lambda: "-".join(pick("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)), lambda: "sha256-" + pick(string.ascii_letters + "12", 43)]
    return [rng.choice(["", " "]).join(rng.choice(parts)() + rng.choice([" ", "-", "/", "=", "\n"]) for _ in range(rng.randint(1, 12)))
            for _ in range(400)] + ["", " "]


def test_random_strings_match_a_plain_window(spark):
    rows = ss.find_secrets(spark.createDataFrame([(t,) for t in texts()], "text string")).collect()
    spans = lambda found, kinds: [(s.start, s.stop) for s in found if (s.kind == ss.KINDS.index("entropy")) == kinds]
    assert sum(len(spans(r.secrets, True)) for r in rows) > 200
    for r in rows:
        assert spans(r.secrets, True) == plain_spans(r.text, spans(r.known_secrets, False)), r.text
        assert spans(r.secrets, False) == spans(r.known_secrets, False)


def test_long_texts_full_of_digests(spark):
    rng = random.Random(4)
    text = " ".join(f"{rng.getrandbits(160):040x}" for _ in range(5000))
    frame = spark.createDataFrame([(text,)], "text string")
    began = time.time()
    assert ss.find_secrets(frame).select(F.size("secrets")).first()[0] == 5000
    assert time.time() - began < 60
    assert ss.find_secrets(frame).select(ss.redacted(F.col("text"), F.col("secrets"))).first()[0] == " ".join(["<SECRET>"] * 5000)
