"""A journal table keyed by (entity, period) that later submissions replace.

The table is a folder with two parts: ``lines``, the latest journal of every
applied run, and ``applied``, one record per application of a run.
The current journal of an (entity, period) is the lines of its applied run
with the latest (received_at, run_id). Applying a run writes its whole
journal in one job (it replaces the run's earlier one as a unit) before its record
is appended, so a voucher is never partly replaced, and applying a run
again, or a whole sequence again, leaves the current journal unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.runs import table_runs
from ledgerflow.plans.journals import CLOSE_COLUMNS, journals_by_profile, runs_with_profile
from ledgerflow.sources.journal_table import read_journal, write_journal
from ledgerflow.sources.tables import read_billing_runs

APPLIED_SCHEMA = "entity string, period string, run_id string, received_at timestamp_ntz"


def _paths(table_dir: str) -> tuple[str, str]:
    return os.path.join(table_dir, "lines"), os.path.join(table_dir, "applied")


def apply_runs(spark: SparkSession, tables_dir: str, table_dir: str, runs: DataFrame) -> None:
    """Merge the journals of ``runs`` (billing run rows) into the table."""
    lines_path, applied_path = _paths(table_dir)
    chosen = runs_with_profile(runs).select("entity", "period", "run_id", "received_at", "profile")
    journal = journals_by_profile(spark, tables_dir, chosen)
    write_journal(journal, lines_path, chosen)
    records = chosen.select("entity", "period", "run_id", F.col("received_at").cast("timestamp_ntz"))
    records.write.mode("append").parquet(applied_path)


def current_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The applied run of every (entity, period) that the table currently holds."""
    _, applied_path = _paths(table_dir)
    applied = spark.read.schema(APPLIED_SCHEMA).parquet(applied_path).distinct()
    w = Window.partitionBy("entity", "period").orderBy(F.col("received_at").desc(), F.col("run_id").desc())
    return applied.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def current_journal(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's journal: the lines of each (entity, period)'s current run."""
    lines_path, _ = _paths(table_dir)
    lines = read_journal(spark, lines_path)
    return lines.join(current_runs(spark, table_dir).select("run_id"), "run_id", "left_semi").select(
        *CLOSE_COLUMNS)


def journal_upsert_query(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply every table run to a fresh journal table and return its journal."""
    from ledgerflow.session import new_work_dir

    table_dir = table_dir or new_work_dir(spark, "journal_table")
    runs = table_runs(read_billing_runs(spark, tables_dir))
    apply_runs(spark, tables_dir, table_dir, runs)
    return current_journal(spark, table_dir)
