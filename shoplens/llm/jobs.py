"""Ready-made corpus jobs: one function of (spark, data_dir) each.

``data_dir`` holds ``documents``, ``pages`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination,
    html_text,
    language_model,
    license_scan,
    packing,
    quality,
    repeated_passages,
    secret_scan,
    sharding,
    simhash_dedup,
    token_alignment,
    url_filter,
)
from shoplens.llm.common import checkpointed, small_side, table, text_of

#: (verdict, host, start of the path)
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

SHARDS = 24
#: Vocabulary file in the tokenizer folder, and the id that ends each document.
VOCABULARY, END_ID = "byte_bpe_50k.tiktoken", 1
#: Tokenizer that the vocabulary is aligned with.
OTHER_VOCABULARY = "piece_bpe_32k.model"
#: One document in so many is kept from the language model, to test it on.
FOLDS, HELD_OUT = 5, 1


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x.as_py(), "<u2").astype("<u4").tobytes()) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names)

    pieces = packing.pack(table(spark, data_dir, "documents"), vocabulary_path(), END_ID)
    names = [*pieces.columns[:-1], "ids_crc32"]
    return pieces.mapInArrow(checksums, ", ".join(f"{n} bigint" for n in names))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets per document, with counts by kind and a digest of the known formats."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda i: F.size(F.filter("known_secrets", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(secret_scan.KNOWN)),
                        F.sha2(secret_scan.span_list(F.col("known_secrets")), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every crawled page, by the longest rule that fits its URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language and the verdict for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = checkpointed(quality.measure(docs).select("doc_id", "quality"))  # a few numbers a document
    return quality.judge(measured, quality.language_references(measured)).select("doc_id", "quality.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash_dedup.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of equal row counts with equal texts kept together."""
    placed = sharding.assign_shards(table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item it covers."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = small_side(decontamination.contaminated_texts(docs, table(spark, data_dir, "benchmark")))
    keyed = docs.select("doc_id", *decontamination.body_key(text_of("text")))
    return keyed.join(found, ["body", "size"]).select("doc_id", "item_id", "coverage")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    found = html_text.extract_articles(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat passages of earlier ones, and a digest of the rest."""
    found = repeated_passages.remove_repeated(table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, with their licence and place."""
    return license_scan.find_licenses(table(spark, data_dir, "documents"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers align in every document, and how usual its links are in the corpus."""
    found = token_alignment.align_tokens(
        table(spark, data_dir, "documents"), vocabulary_path(), vocabulary_path(name=OTHER_VOCABULARY),
        summary=lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return found.withColumnRenamed("groups", "groups_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model learned from four fifths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    scores = language_model.score(docs, *(learned := language_model.learn(docs.where(~held_out))))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(learned[1].total).cast("long").alias("train_tokens"), "base_score", "score")
