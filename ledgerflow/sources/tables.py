"""Reading the billing tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import BILLING_VALUE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def billing_as_text(billing: DataFrame) -> DataFrame:
    """The billing table with every value column as text, as sheets are read."""
    cols = [F.col("run_id").cast("string").alias("run_id"), F.col("src_row").cast("long").alias("src_row")]
    cols += [F.col(c).cast("string").alias(c) for c in BILLING_VALUE_COLUMNS]
    return billing.select(*cols)


def read_billing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed billing table of ``table`` runs, every value column as text."""
    return billing_as_text(read_table(spark, tables_dir, "billing_lines"))


def read_billing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_runs")


def read_gl_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gl_accounts")
