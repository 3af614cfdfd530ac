"""Load the seven raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS

RAW_TABLES = tuple(RAW_SCHEMAS)


class MissingColumnsError(ValueError):
    """A raw export lacks columns the cleaning job requires."""


def missing_columns(df: DataFrame, expected: tuple[str, ...]) -> list[str]:
    """Required columns absent from ``df`` (a schema check; reads no rows)."""
    present = set(df.columns)
    return [c for c in expected if c not in present]


def read_raw_table(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export; CSV exports are read with a header and no inference."""
    path = f"{raw_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        header_only = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        header_only = spark.read.parquet(path)
    missing = missing_columns(header_only, REQUIRED_COLUMNS[name])
    if missing:
        raise MissingColumnsError(f"{name}: missing required columns {missing}")
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":  # a CSV schema binds by position, so it follows the file's own column order
        known = {f.name: f for f in schema.fields}
        in_file = StructType([known.get(c, StructField(c, StringType())) for c in header_only.columns])
        rows = spark.read.schema(in_file).option("header", True).option("mode", "PERMISSIVE").csv(path)
        return rows.select(*schema.names)
    return spark.read.schema(schema).parquet(path)


def load_raw(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All seven raw tables by name."""
    return {name: read_raw_table(spark, raw_dir, name, fmt) for name in RAW_TABLES}
