"""Versioned tables of a batch pipeline, switched all at once.

Every write goes to a new folder. What counts is the log: one appended entry a finished
stage names the folders that its tables are in from then on. A write or a stage that fails
leaves no entry, so readers keep the tables of the last finished stage. Replaced folders
are left to the storage's expiry rules; ``replaced`` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "entry bigint, run_id string, stage string, finished_at string, tables map<string,string>"
#: Entry of a run that has ended: no later run takes it up again.
DONE = "done"


class LayerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).json(f"{self.root}/log")
        except AnalysisException:  # nothing has finished yet
            return self.spark.createDataFrame([], LOG)

    def new_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}/{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a table to a new folder, which nobody reads before ``finish`` names it."""
        path = self.new_path(name)
        df.write.partitionBy(*partition_by).parquet(path)
        return path

    def finish(self, run_id: str, stage: str, tables: Mapping[str, str]) -> None:
        """Make ``tables`` (name: folder) the current ones, in a single append to the log."""
        last = self.log().agg(F.max("entry")).first()[0] or 0
        row = (last + 1, run_id, stage, datetime.now(timezone.utc).isoformat(), dict(tables))
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").json(f"{self.root}/log")

    def current(self) -> dict[str, str]:
        """Folder of each table as of the last finished stage."""
        named = self.log().select("entry", F.explode("tables").alias("name", "path"))
        return {r["name"]: r["path"] for r in named.groupBy("name").agg(F.max_by("path", "entry").alias("path")).collect()}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current()[name])

    def finished(self, run_id: str) -> set[str]:
        """Stages that a run has finished."""
        return {r["stage"] for r in self.log().where(F.col("run_id") == run_id).select("stage").collect()}

    def open_run(self) -> str | None:
        """The last run, if it stopped before its end."""
        last = self.log().agg(F.max_by(F.struct("run_id", "stage"), "entry").alias("last")).first()["last"]
        return last["run_id"] if last and last["stage"] != DONE else None

    def replaced(self) -> list[str]:
        """Folders of earlier tables, which can be removed once nobody reads them any more."""
        every = {r["path"] for r in self.log().select(F.explode("tables").alias("name", "path")).collect()}
        return sorted(every - set(self.current().values()))


def store_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str) -> None:
    """Store tables in the session's catalog under fixed names, where later sessions find them.

    Each table is written whole before its name is moved to the new folder; other tables of
    the database stay as they are. The catalog must be a persistent one, such as a Hive
    metastore, for the names to outlive the application.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    paths = {name: f"{root}/{database}-tables/{name}/{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(paths[name])
    for name, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")


def stored_tables(spark: SparkSession, names: Sequence[str], database: str) -> DataFrame:
    """(table_name, row_count, column_count) of stored tables as a new session finds them."""
    session = spark.newSession()
    found = [(name, session.table(f"{database}.{name}")) for name in names]
    return spark.createDataFrame([(name, df.count(), len(df.columns)) for name, df in found],
                                 "table_name string, row_count bigint, column_count int")
