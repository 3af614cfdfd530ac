"""Quality rules for documents: repetition counts and divergence from the language.

Two histograms describe a text: how its characters fall into classes, and how
often it uses the commonest words of its language. The reference of a language is
the median histogram of all its documents. A text whose Jensen-Shannon distances
from the reference are large is not ordinary prose of that language: markup
or symbols among the words, tables, shouting, or word lists. Short texts are
not judged by histograms that small counts would fill with noise.

All of it is column expressions: one small aggregate for the references, then a
scan without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import let, text_of, words_of

#: The commonest function words, by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "with"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des", "auf", "ist", "nicht", "ein"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est", "pour", "dans"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "las", "un", "por", "con", "una", "para"),
}
#: Character classes besides white space; letters and all else make up the rest.
CLASSES = {"capital": "[A-Z]", "digit": "[0-9]", "stop": r"[.,;:'\"()?-]", "symbol": r"[!#*$%&|<>=_{}@^~\\/+]"}
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
MIN_CHARS_FOR_CLASSES, MIN_WORDS_FOR_COMMON = 200, 50
DISTANCE_LIMIT = 0.4
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur twice or more."""
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def twice(s: Column) -> Column:
        same = lambda x, i: x["key"].eqNullSafe(F.get(s, i)["key"])
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, i: F.struct(
            (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n"), (i + 3).alias("end")), lambda s: s["n"])

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(let(placed, twice), covered))

    return F.when(F.size(words) < 4, 0).otherwise(let(let(words, hashes), count)).cast("long")


def common_shares(words: Column, lang: Column) -> Column:
    """Shares of the language's common words; the last bin is the rest, and all of it without a word list."""
    def shares(hits: Column, own: tuple[str, ...]) -> Column:
        found = [F.size(hits) - F.size(F.array_remove(hits, w)) for w in own]
        return F.array(*found, F.lit(0))

    def common(own: tuple[str, ...]) -> Column:
        return let(F.filter(words, lambda w: w.isin(*own)), lambda hits: shares(hits, own))

    size = len(COMMON_WORDS["en"])
    other = F.array(*[F.lit(0)] * (size + 1))
    found = reduce(lambda rest, own: F.when(lang == own[0], common(own[1])).otherwise(rest), COMMON_WORDS.items(), other)
    return _with_rest(found, F.size(words))


def _with_rest(found: Column, total: Column) -> Column:
    """Counts as shares of ``total``; what they leave goes to the last bin."""
    def shares(x: Column) -> Column:
        rest = F.greatest(x["total"] - F.aggregate(x["found"], F.lit(0), lambda a, b: a + b), F.lit(0))
        return let(F.struct(rest.alias("rest"), F.greatest(x["total"], F.lit(1)).alias("all")), lambda y: F.transform(
            x["found"], lambda n, i: F.when(i == F.size(x["found"]) - 1, y["rest"]).otherwise(n) / y["all"]))

    return let(F.struct(found.alias("found"), total.alias("total")), shares)


def measure(docs: DataFrame, text: str = "text", lang: str = "lang", result: str = "quality") -> DataFrame:
    """Add a struct ``result`` with the counts and both histograms of each text; null texts count as empty."""
    own = "quality_words"
    while own in docs.columns:
        own += "_"
    body, words = text_of(text), F.col(own)
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    chars = F.length(F.array_join(words, ""))
    classes = F.array(*(F.regexp_count(body, F.lit(p)) for p in CLASSES.values()), F.length(body) - chars, F.lit(0))
    language = F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise(F.lit("other"))
    return docs.withColumn(own, words_of(body)).withColumn(result, F.struct(
        F.size(words).cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"), F.length(body).alias("n_chars"),
        language.alias("language"), _with_rest(classes, F.length(body)).alias("classes"),
        common_shares(words, language).alias("common"))).drop(own)


def language_references(measured: DataFrame, result: str = "quality") -> DataFrame:
    """The median share of every bin, over all documents with enough text: a row per word list, and one for other languages.

    Medians are not moved by the junk that the references are to tell apart.
    """
    parts = measured.select(f"{result}.*").where(F.col("n_words") >= MIN_WORDS_FOR_COMMON)
    middle = lambda name, size: F.array(*(F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000) for i in range(size)))
    return parts.groupBy(F.col("language").alias("reference_language")).agg(
        middle("classes", len(CLASSES) + 2).alias("reference_classes"),
        middle("common", len(COMMON_WORDS["en"]) + 1).alias("reference_common"))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (half(a, b) + half(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge(measured: DataFrame, references: DataFrame, result: str = "quality") -> DataFrame:
    """Replace the struct of ``measure`` by the counts, both distances, ``base_failed`` and ``kept``.

    Texts under 50 words, and those mostly made of repeated windows, fail outright.
    The others are kept unless the two distances add up to more than the limit. Null and unknown
    languages share one reference; without any reference a distance is null and
    counts as near. No row is dropped, and repeated rows are judged alike.
    """
    others = [F.col(f"`{c}`") for c in measured.columns if c != result]
    q = lambda name: F.col(f"{result}.{name}")
    found = measured.join(F.broadcast(references), q("language") == F.col("reference_language"), "left")  # five rows at most
    by_class = F.when(q("n_chars") >= MIN_CHARS_FOR_CLASSES, js_distance(q("classes"), F.col("reference_classes")))
    by_word = F.when(q("n_words") >= MIN_WORDS_FOR_COMMON, js_distance(q("common"), F.col("reference_common")))
    failed = (q("n_words") < MIN_WORDS) | (100 * q("n_repeat_words") > MAX_REPEAT_PERCENT * q("n_words"))
    far = F.coalesce(by_class, F.lit(0.0)) + F.coalesce(by_word, F.lit(0.0)) > DISTANCE_LIMIT
    return found.select(*others, F.struct(
        *(q(n).alias(n) for n in COUNTS), by_class.alias("class_distance"), by_word.alias("common_distance"),
        failed.alias("base_failed"), (~failed & ~far).alias("kept")).alias(result))
