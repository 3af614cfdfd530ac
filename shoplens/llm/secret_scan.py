"""Secrets in texts: known key formats, and strings too random to be words.

Known formats are found by pattern. Every other long run of key characters is a
candidate: a window slides over it, and the Shannon entropy of the window's
characters is kept up to date from the counts of the one character that enters
and the one that leaves. A small alphabet gives less entropy, so every alphabet has
a limit of its own; strings of letters and digits are also judged apart from what
separators join to them. An allow list suppresses strings that look random but are public, such as
UUIDs, digests of package files and placeholders.

All of it is column expressions, so a scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import let, text_of

#: kind: pattern, the group whose length counts, and its least length.
KNOWN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*KNOWN, "entropy")

WINDOW = 24
#: Strings between separators that stand for a secret. Four x can also come up in a long random string.
PLACEHOLDER = (r"(?i:[A-Z0-9]*(?:example|sample|dummy|placeholder|changeme|01234567|abcdefgh)|[A-Z0-9]{0,8}x{4,}[A-Z0-9]{0,8}(?![A-Z0-9]))")
#: Runs of strings and separators, up to the next placeholder.
CANDIDATE = rf"(?:[+/_=-]++|(?<![A-Za-z0-9])(?!{PLACEHOLDER})[A-Za-z0-9]++)++"
#: A string between separators.
PIECE = rf"(?<![A-Za-z0-9])(?!{PLACEHOLDER})[A-Za-z0-9]{{{WINDOW},}}"
#: Bits per character that a window must reach, by the alphabet of the whole string. But for
#: hexadecimal digits, 199 of 200 random windows reach it: of base36, base32 and base62.
LIMITS = {"^[0-9A-Fa-f]+$": 3.0, "^[a-z0-9]+$": 3.55, "^[A-Z0-9]+$": 3.49, "^[A-Za-z0-9]+$": 3.82}
#: The same for strings with separators, which words joined by them must not reach.
JOINED_LIMIT = 4.0
#: Random-looking strings that are no secrets.
ALLOWED = r"^[+/_=-]*([0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}[+/_=-]*$|sha(1|256|384|512)-)"

SPAN = "struct<start:int,kind:int,stop:int>"
TOKEN_SPAN = "struct<start:int,kind:int,stop:int,token:string>"


def scanned(items: Column, first: Column, advance: Callable[[Column, Column], Column],
            emit: Callable[[Column, Column], Column], portion: int = 256) -> Column:
    """What ``emit`` makes of each item, null for nothing, with a state that ``advance`` carries along.

    Every step copies the results so far, so they are gathered in portions.
    """
    def one(acc: Column, item: Column) -> Column:
        return F.struct(advance(acc["state"], item).alias("state"), F.concat(acc["out"], F.array(emit(acc["state"], item))).alias("out"))

    def all_of(items: Column) -> Column:
        none = F.transform(F.slice(items, 1, 0), lambda item: emit(first, item))  # gives the type
        part = lambda acc, at: F.aggregate(F.slice(items, at + 1, portion), F.struct(acc["state"].alias("state"), none.alias("out")), one)
        add = lambda acc, at: let(part(acc, at), lambda done: F.struct(
            done["state"].alias("state"), F.concat(acc["out"], F.array(F.filter(done["out"], lambda x: x.isNotNull()))).alias("out")))
        return F.aggregate(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(portion)),
                           F.struct(first.alias("state"), F.array(none).alias("out")), add, lambda acc: F.flatten(acc["out"]))

    return let(items, all_of)


def pattern_spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 1, with_token: bool = False) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` has ``least`` characters.

    Positions are code points. They follow from the lengths of the matches and
    of the pieces between them. ``with_token`` adds the match itself.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    size = lambda part, name: F.coalesce(F.length(part[name]), F.lit(0))

    def span(at: Column, part: Column) -> Column:
        start = at + size(part, "0")
        fields = [start.alias("start"), F.lit(kind).alias("kind"), (start + size(part, "1")).alias("stop")]
        return F.when(F.length(part["2"]) >= least, F.struct(*fields, *([part["1"].alias("token")] if with_token else [])))

    found = scanned(parts, F.lit(0), lambda at, part: at + size(part, "0") + size(part, "1"), span)
    kind_ = f"array<{TOKEN_SPAN if with_token else SPAN}>"
    return F.when(text.rlike(pattern), found.cast(kind_)).otherwise(F.array().cast(kind_))


def apart(spans: Column, others: Column) -> Column:
    """``spans`` that overlap none of the ``others``, from a sweep in each direction."""
    def sweep(spans: Column, forward: bool) -> Column:
        place = lambda s: s["start"] if forward else -s["start"]
        mark = lambda own: lambda s: F.struct(place(s).alias("at"), F.lit(own).alias("own"), s.alias("span"))
        items = F.array_sort(F.concat(F.transform(others, mark(0)), F.transform(spans, mark(1))))
        edge = lambda edge, i: F.when(i["own"] == 1, edge).otherwise(
            F.greatest(edge, i["span"]["stop"]) if forward else i["span"]["start"])
        free = lambda edge, i: i["span"]["start"] >= edge if forward else i["span"]["stop"] <= edge
        return scanned(items, F.lit(-1 if forward else (1 << 31) - 1), edge, lambda e, i: F.when((i["own"] == 1) & free(e, i), i["span"]))

    return sweep(sweep(spans, True), False)


def outermost(spans: Column) -> Column:
    """``spans`` by start without those inside another one, and equal ones once."""
    items = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["stop"]).alias("back"), s.alias("span"))))
    return scanned(items, F.lit(-1), lambda reach, i: F.greatest(reach, i["span"]["stop"]),
                   lambda reach, i: F.when(i["span"]["stop"] > reach, i["span"]))


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for an empty count."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def random_part(token: Column, window: int = WINDOW) -> Column:
    """First and last position (exclusive) in ``token`` covered by windows over their alphabet's limit.

    The entropy of a window of w characters is log2(w) - sum(c * log2(c)) / w
    over the counts c of its characters, so one step changes two terms.
    """
    limit = F.coalesce(*(F.when(token.rlike(alphabet), bits) for alphabet, bits in LIMITS.items()), F.lit(JOINED_LIMIT))
    #: Candidates hold only characters from '+' (43) to 'z' (122).
    codes = F.transform(F.array_remove(F.split(token, ""), ""), lambda c: F.ascii(c) - 43)
    start = F.struct(F.array_repeat(F.lit(0), 80).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(-1).alias("first"), F.lit(-1).alias("last"))

    def scan(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters = F.get(codes, i)
            leaves = F.when(i >= window, F.get(codes, i - window)).otherwise(-1)
            more = F.get(state["counts"], enters)
            less = F.get(state["counts"], leaves) + F.when(leaves == enters, 1).otherwise(0)
            total = (state["sum"] + _weight(more + 1) - _weight(more)
                     + F.when(leaves >= 0, _weight(less - 1) - _weight(less)).otherwise(0.0))
            counts = F.transform(state["counts"], lambda n, j: n + (j == enters).cast("int") - (j == leaves).cast("int"))
            high = (i >= window - 1) & (F.log2(F.lit(float(window))) - total / window >= limit)
            return F.struct(counts.alias("counts"), total.alias("sum"),
                            F.when(high & (state["first"] < 0), i - window + 1).otherwise(state["first"]).alias("first"),
                            F.when(high, i + 1).otherwise(state["last"]).alias("last"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step,
                           lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))

    return let(codes, scan)


def entropy_spans(text: Column, known: Column) -> Column:
    """Spans of random-looking strings outside the ``known`` spans and the allow list."""
    kind = KINDS.index("entropy")

    def judged(span: Column) -> Column:
        worth = span["token"].rlike("[0-9]") & span["token"].rlike("[A-Za-z]")
        nothing = F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"))
        return let(F.when(worth, random_part(span["token"])).otherwise(nothing), lambda part: F.when(part["first"] >= 0, F.struct(
            (span["start"] + part["first"]).alias("start"), F.lit(kind).alias("kind"), (span["start"] + part["last"]).alias("stop"))))

    def random_spans(runs: Column) -> Column:
        public = F.filter(runs, lambda s: s["token"].rlike(ALLOWED))
        others = F.concat(F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"),
                                                                F.lit("").alias("token"))), public)
        pieces = pattern_spans(text, PIECE, kind, with_token=True)
        return let(others, lambda others: outermost(F.filter(F.transform(
            apart(F.concat(runs, pieces), others), judged), lambda s: s.isNotNull())))

    runs = pattern_spans(text, CANDIDATE, kind, least=WINDOW, with_token=True)
    return F.when(text.rlike(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), let(runs, random_spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(docs: DataFrame, text: str = "text", known: str = "known_secrets", spans: str = "secrets") -> DataFrame:
    """Add two arrays of (start, kind, stop), in order: spans of known formats, and all spans.

    ``kind`` is a position in ``KINDS``. A null or empty text has no spans.
    Equal texts get equal spans; an existing column of either name is replaced.
    """
    body = text_of(text)
    base = F.concat(*(pattern_spans(body, pattern, i, group, least)
                      for i, (pattern, group, least) in enumerate(KNOWN.values())))
    found = docs.withColumn(known, F.array_sort(base))
    return found.withColumn(spans, F.array_sort(F.concat(F.col(known), entropy_spans(body, F.col(known)))))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column, mark: str = "<SECRET>") -> Column:
    """``text`` with each run of ordered, possibly overlapping spans replaced by ``mark``."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    return F.when(F.size(spans) > 0, done).otherwise(text)
