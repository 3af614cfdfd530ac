"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of text slots, each with the chain of elements around it.
Repeats in a stream fold into one repeated group. Aligning a host's streams one
after another gives its wrapper, a regular expression without alternatives: slots
that all pages have, optional ones, and repeated ones. Every slot keeps digests of its
texts. A text that most pages of the host have in a slot belongs to the layout; how
much the other text of each slot comes to shows which part is the article. Its
slots are then read from every page, without the layout's texts.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import small_side, text_of
from shoplens.llm.url_filter import host_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of the same set begins.
SELF_CLOSING = [{"p", "h1", "h2", "h3", "h4", "h5", "h6"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
#: Elements, and words in class, id or role, of what surrounds an article.
AROUND_TAGS = set("aside button dialog footer form head header iframe menu nav noscript object select svg template".split())
AROUND_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related replies reply "
    "responses share sidebar signup social sponsor sponsored subscribe widget".split())
#: Words that may stand beside those in a name.
PLACES = set("area bar block bottom box container inner left list main outer primary right secondary section site top wrap wrapper".split())
#: What is never the article, however much of a page's text it has.
NEVER_MAIN = set(
    "breadcrumb breadcrumbs button comment comments consent cookie cookies disqus footer head iframe menu nav navbar navigation "
    "noscript object related replies reply responses select svg template".split())
MAIN_TAGS, MAIN_SHARE = {"article", "main"}, 0.7
#: Least number of different pages that show a text to be part of the layout.
LAYOUT_PAGES = 3
#: Texts on a smaller share of a batch's pages are not counted further; the layout's are on more than half of all.
RARE = 0.05
#: Stands for one character of the texts that are not counted on their own.
OTHER = "1."
#: Ends a block of text; white space, so that it never shows.
BORDER = "\f"


def _label(tag: str, attributes: str) -> str:
    """The tag and its whole names, without digits: ``div.has-sidebar.layout``."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if "=" in attributes else ""
    words = (re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) for name in names.split())
    return ".".join([tag, *sorted({"-".join(w) for w in words if w})])


@lru_cache(maxsize=10_000)
def _around_words(label: str) -> frozenset[str]:
    """What marks an element as surroundings: its tag, or the listed words of a name that has no others."""
    tag, *names = label.split(".")
    if tag in AROUND_TAGS:
        return frozenset([tag])
    parts = [set(name.split("-")) for name in names]
    if tag == "article":
        return frozenset({"comment", "reply"} & set().union(*parts))
    if tag in ("html", "body", *MAIN_TAGS):
        return frozenset()
    return frozenset(w for p in parts if p <= AROUND_NAMES | PLACES for w in p & AROUND_NAMES)


def slots(page: str) -> Iterator[tuple[str, str]]:
    """(path, text) of every run of text; white space stays as it is, and borders of block elements give ``BORDER``."""
    stack: list[tuple[str, str]] = []
    path = ""
    for m in TOKEN.finditer(page):
        if text := m["text"]:
            yield path, html.unescape(text)
        elif tag := (m["tag"] or "").lower():
            names = m["attributes"]
            if tag in VOID or (tag in INLINE and (m["end"] or not _around_words(_label(tag, names)))):
                if tag not in INLINE:
                    yield path, BORDER
                if not (m["end"] and any(tag == t for t, _ in stack)):
                    continue
            if m["end"]:
                at = max((i for i, (t, _) in enumerate(stack) if t == tag), default=None)
                if at is not None:
                    del stack[at:]
            else:
                family = next((f for f in SELF_CLOSING if tag in f), set())
                if stack and (stack[-1][0] in family or (stack[-1][0] == "p" and tag not in INLINE)):
                    stack.pop()
                if not names.rstrip().endswith("/") or tag not in ("svg", "path"):
                    stack.append((tag, _label(tag, names)))
            yield path, BORDER if tag not in INLINE else ""
            path = "/".join(label for _, label in stack)


def blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of every block with text, in single spaces; inline elements do not divide a block."""
    out: list[tuple[str, str]] = []
    held, at = [], ""

    def end() -> None:
        if text := " ".join("".join(held).split()):
            out.append((at, text))
        held.clear()

    for path, text in slots(page):
        if text == BORDER or path != at:
            end()
            at = path
        held.append(text)
    end()
    return out


def digest(text: str) -> str:
    """Length and checksums of a text."""
    data = text.encode("utf-8", "surrogatepass")
    return f"{len(text)}.{zlib.crc32(data):x}{zlib.adler32(data):x}"


def fold(stream: list[list]) -> list[list]:
    """Turn neighbouring repeats of up to four slots into one repeated group."""
    for size in range(1, 5):
        out: list[list] = []
        for slot in stream:
            out.append(slot)
            last, before = out[-size:], out[-2 * size:-size]
            if len(before) == size and all(a[0] == b[0] for a, b in zip(last, before)):
                for a, b in zip(before, last):
                    a[2], a[3] = True, a[3] + b[3]
                del out[-size:]
        stream = out
    return stream


def characters(texts: dict[str, int]) -> int:
    return sum(n * int(text.split(".")[0]) for text, n in texts.items())


def without(texts: Counter, least: float) -> Counter:
    """``texts`` with those on fewer than ``least`` pages only as characters."""
    often = Counter({t: n for t, n in texts.items() if n >= least and t != OTHER})
    often[OTHER] = characters(texts) - characters(often)
    return often


def stream_of(page: str) -> list[list]:
    """[path, optional, repeated, texts] of every slot with text; ``texts`` counts the page once for each digest."""
    return fold([[path, False, False, Counter([text])] for path, text in dict.fromkeys((p, digest(t)) for p, t in blocks(page))])


def align(wrapper: list[list], stream: list[list]) -> list[list]:
    """The wrapper that fits both: slots that one side lacks become optional."""
    out = []
    matcher = SequenceMatcher(None, [s[0] for s in wrapper], [s[0] for s in stream], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2], x[3] + y[3]] for x, y in zip(wrapper[a:b], stream[c:d])]
        else:
            out += [[x[0], True, *x[2:]] for x in (*wrapper[a:b], *stream[c:d])]
    return fold(out)


def _largest_part(sizes: dict[str, int]) -> list[str]:
    """The paths inside the smallest element that has most of the text."""
    top, total = "", sum(sizes.values())
    while True:  # go down as long as one element has most of the text
        inside: dict[str, int] = {}
        for path, n in sizes.items():
            if path.startswith(top) and (rest := path[len(top):].strip("/")):
                child = f"{top}{rest.split('/')[0]}/"
                inside[child] = inside.get(child, 0) + n * (path + "/" != child)
        best = max(inside, key=lambda c: (inside[c], c), default=None)
        if best is None or inside[best] < MAIN_SHARE * total or not total:
            return [p for p in sizes if f"{p}/".startswith(top)]
        top = best


def main_paths(sizes: dict[str, int]) -> list[str]:
    """Paths of the article's slots, from the characters of every slot.

    An element that looks like surroundings is none if it has most of the text, or
    if the article element lies in it and not outside.
    """
    inside: dict[str, int] = {}
    for path, n in sizes.items():
        for m in re.finditer("/|$", path):
            inside[path[:m.start()]] = inside.get(path[:m.start()], 0) + n
    total = sum(sizes.values())
    free: dict[str, int] = {}
    marked: dict[int, dict[str, int]] = {}  # by the number of surroundings that the article element lies in
    for path, n in sizes.items():
        elements = path.split("/")
        around = []
        for i, element in enumerate(elements):
            words = _around_words(element)
            wraps = words and not words & NEVER_MAIN and inside["/".join(elements[:i + 1])] >= MAIN_SHARE * total
            around.append(bool(words) and not wraps)
        main = next((i for i, e in enumerate(elements) if e.split(".")[0] in MAIN_TAGS and not around[i]), None)
        if not any(around):
            free[path] = n
        if main is not None and not any(around[main:]):
            marked.setdefault(sum(around), {})[path] = n
    if marked:
        best = marked[min(marked)]
        if 0 in marked or sum(best.values()) > sum(free.values()):
            return list(best)
    return _largest_part(free)


def main_slots(wrapper: list[list], pages: int = 1) -> dict[str, list[str]]:
    """Paths of the article's slots, each with the digests of texts that belong to the layout of the ``pages``."""
    texts: dict[str, Counter] = {}
    for path, _, _, found in wrapper:
        texts.setdefault(path, Counter()).update(found)
    layout = {path: [t for t, n in found.items() if t != OTHER and n >= LAYOUT_PAGES and 2 * n > pages] for path, found in texts.items()}
    sizes = {path: characters(found) - characters({t: found[t] for t in layout[path]}) for path, found in texts.items()}
    return {path: layout[path] for path in main_paths(sizes)}


def article(page: str, wanted: dict[str, list[str]]) -> str:
    """The page's text in the given slots but for the layout's, or in its own article if that leaves nothing."""
    found = blocks(page)
    text = " ".join(t for p, t in found if p in wanted and not (wanted[p] and digest(t) in wanted[p]))
    if not text:
        own = main_slots(stream_of(page))
        text = " ".join(t for p, t in found if p in own)
    return text


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, slots): the article's slots for every host as JSON, from rows (host, html).

    Tasks align the pages that they hold, so a host has one wrapper per batch to
    merge however many pages it has. Copies of a page count once in a batch: what
    only they have in common is no layout.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            different: Counter = Counter()
            seen: set[tuple] = set()
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream = stream_of(page.as_py())
                content = (host, hash(tuple(t for s in stream for t in s[3])))
                if content in seen:
                    for slot in stream:
                        slot[3] = without(slot[3], 2)
                else:
                    seen.add(content)
                    different[host] += 1
                if host not in found:
                    found[host] = stream
                elif len(found[host]) == len(stream) and all(a[0] == b[0] for a, b in zip(found[host], stream)):
                    for a, b in zip(found[host], stream):
                        a[2] = a[2] or b[2]
                        a[3].update(b[3])
                else:
                    found[host] = align(found[host], stream)
            wrappers = [json.dumps([[*s[:3], without(s[3], RARE * different[host])] for s in w]) for host, w in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([different[h] for h in found], pa.int64()), pa.array(wrappers, pa.string())],
                ["host", "pages", "wrapper"])

    def merge(key, rows):
        import pandas as pd

        wrapper: list[list] = []
        for i, text in enumerate(sorted(rows["wrapper"])):
            more = [[*s[:3], Counter(s[3])] for s in json.loads(text)]
            wrapper = align(wrapper, more) if i else more
        return pd.DataFrame({"host": [key[0]], "slots": [json.dumps(main_slots(wrapper, int(rows["pages"].sum())))]})

    return pages.select("host", "html").mapInArrow(part, "host string, pages bigint, wrapper string").groupBy("host").applyInPandas(
        merge, "host string, slots string")


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) for every row; a page without an article has an empty text, and so has a null or empty one.

    White space inside the text is single spaces. Pages without a host share a wrapper.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), text_of(page).alias("html"), host_of(F.col(url)).alias("host"))
    wrappers = small_side(infer_wrappers(rows), 100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots_of = {s: json.loads(s or "{}") for s in batch.column(3).unique().to_pylist()}
            texts = [article(p.as_py(), slots_of[s]) for p, s in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["key", "url", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(wrappers, "host", "left").select("key", "url", "html", "slots").mapInArrow(
        run, f"key {kind}, url string, text string").withColumnRenamed("key", key)
