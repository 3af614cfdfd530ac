"""Allow and block rules for URLs, matched through hashes of host and path parts.

A rule names a host and the start of a path. A URL is expanded into all pairs of
a suffix of its host and a prefix of its path that a rule could name. The pairs
meet the rules in an equi-join on the first bytes of their digests, which keeps
the join key short; the full digests confirm each match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import text_of

PREFIX_HEX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path)."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def host_of(url: Column) -> Column:
    """What follows the first ://, up to a slash, ? or #, in lower case; empty without ://."""
    return F.translate(F.regexp_extract(text_of(url), r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(text_of(url), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. Of several, the rule with most characters wins; between equal
    rules with different verdicts, block. Without a rule, ``rule`` is null and the verdict is
    ``default``; so it is for null and malformed URLs, whose host and path are
    empty. Columns of ``pages`` with one of the four names are replaced. Rules
    with a null host or path are ignored.
    """
    rules = rules.where("host is not null and path is not null").select(
        _digest(F.col("host"), F.col("path")).alias("digest"), F.concat("host", "path").alias("rule"), "verdict")
    rules = rules.withColumn("digest_prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    # Only lengths at which some rule's path ends: no more than the longest path has characters.
    lengths = [r[0] for r in rules.select(F.length(F.regexp_extract("rule", r"^[^/]*(.*)$", 1)).alias("n")).distinct().collect()]
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)),
                        lambda p: p.isNotNull()) if lengths else F.array().cast("array<string>")
    pairs = (judged.where("host <> ''").select("host", "path").distinct()
             .withColumn("suffix", F.explode(suffixes)).withColumn("start", F.explode(prefixes))
             .select("host", "path", _digest(F.col("suffix"), F.col("start")).alias("digest")))
    pairs = pairs.withColumn("digest_prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "block").alias("b"), "rule", "verdict"))
    hits = (pairs.join(rules.withColumnRenamed("digest", "rule_digest"), "digest_prefix")
            .where("digest = rule_digest").groupBy("host", "path").agg(best.alias("best"))
            .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
    return judged.join(hits, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
