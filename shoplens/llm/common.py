"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but these ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` in the checkpoint folder that all executors share.

    The folder is the session's ``spark.checkpoint.dir``; only a session without
    one gets a folder beneath its warehouse. Spark removes the files once the
    result is unreferenced if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        conf = df.sparkSession.conf
        folder = conf.get("spark.checkpoint.dir", None) or f"{conf.get('spark.sql.warehouse.dir')}/checkpoints"
        context.setCheckpointDir(folder)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it.

    A plain column expression would be computed anew for every element of a
    higher-order function that mentions it.
    """
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_of(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, materialised and counted: marked for broadcasting only with at most ``most_rows`` rows."""
    held = checkpointed(df)
    return F.broadcast(held) if held.count() <= most_rows else held
