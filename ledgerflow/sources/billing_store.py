"""Billing rows stored so that the rows of a few runs can be read alone.

Runs are dealt to a fixed number of folders by a hash of their id, and rows are
sorted by run within a folder. A reader of some runs opens their folders and
skips the files' row groups that hold others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import materialize

FOLDERS = 1024
FOLDER = "run_folder"


def _folder(run_id: Column) -> Column:
    return F.pmod(F.xxhash64(run_id), F.lit(FOLDERS)).cast("int")


def store_billing(billing: DataFrame, path: str) -> None:
    """Adds billing rows to the store; the rows of a run must be added together."""
    placed = billing.withColumn(FOLDER, _folder(F.col("run_id")))
    placed.repartitionByRange(FOLDER, "run_id", "src_row").sortWithinPartitions(FOLDER, "run_id").write.mode(
        "append").partitionBy(FOLDER).parquet(path)


def read_stored_billing(spark: SparkSession, path: str, runs: Sequence[str]) -> DataFrame:
    """The stored rows of some runs.

    Few runs are looked up by name. More runs than there are folders lie in nearly
    all of them, so the whole store is read and joined with their names.
    """
    names = spark.createDataFrame([(run,) for run in runs], "run_id string")
    stored = spark.read.parquet(path)
    if len(runs) > FOLDERS:
        return stored.join(materialize(names, "names"), "run_id", "left_semi").select(*(c for c in stored.columns if c != FOLDER))
    folders = [row[0] for row in names.select(_folder(F.col("run_id"))).distinct().collect()]
    return stored.where(F.col(FOLDER).isin(folders) & F.col("run_id").isin(list(runs))).drop(FOLDER)
