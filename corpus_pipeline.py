"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all that the one before kept,
and returns a DataFrame that is written as Parquet before the next one reads it.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, packing, quality, secret_scan, simhash_dedup
from shoplens.llm.common import free_name, small_side, table
from shoplens.llm.jobs import END_ID, vocabulary_path
from shoplens.session import scratch_path
from shoplens.sources import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    The measures are written once: the references and the verdicts both read them.
    """
    result = free_name(docs, "_quality")
    measured = materialize(quality.measure(docs, result=result), "quality-measures")
    references = small_side(quality.language_references(measured, result=result))
    return quality.judge(measured, references, result=result).where(F.col(result)["kept"]).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, in the order of the table's files.

    The numbered rows are written once, as the numbers would change with the number of executors.
    """
    row = free_name(docs, "_row")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = simhash_dedup.near_duplicates(numbered, key=row)
    others = small_side(found.where(F.col(row) != F.col("component")).select(row))
    return numbered.join(others, row, "left_anti").select(*docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return decontamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; ``n_chars`` follows the new text."""
    known, spans = free_name(docs, "_known"), free_name(docs, "_spans")
    found = secret_scan.find_secrets(docs, known=known, spans=spans)
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col(spans)))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into training sequences: one row per piece, with its token ids."""
    return packing.pack(docs, vocabulary_path(), END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated_documents),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is a table in the shared work folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
