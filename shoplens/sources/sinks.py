"""Dashboard extracts, views for ad hoc SQL and intermediate tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace a dashboard extract with a headed CSV.

    Aggregated extracts are small and bounded by their grain (months,
    categories, methods) and go out as one file. Customer-grain extracts grow
    with the data; pass ``single_file=False`` to keep their write parallel
    (one headed part file per task in the extract's folder).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def register_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Expose tables to ad hoc ``spark.sql`` as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work area and read it back.

    Used for layers that several branches of one plan read (enriched orders,
    scored customers): the branches then scan the stored table instead of
    each recomputing the cleaning and joins, and a lost executor recovers
    from the table rather than from the whole lineage.
    """
    from shoplens.session import scratch_path

    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
