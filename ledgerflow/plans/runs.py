"""Queries about billing runs: settings, registry, file names and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.accounts import accounts_from_table
from ledgerflow.operators.checks import empty_runs, stage_counts
from ledgerflow.operators.runs import export_file_name, resolved_settings, run_registry, table_runs
from ledgerflow.sources.tables import read_billing_lines, read_billing_runs, read_gl_accounts


def run_settings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's posting settings with defaults filled in, and its header text."""
    return resolved_settings(read_billing_runs(spark, tables_dir))


def export_naming_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's upload file name from its month label."""
    settings = resolved_settings(read_billing_runs(spark, tables_dir))
    return settings.select("run_id", export_file_name(settings["month_label"]).alias("file_name"))


def run_registry_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with lateness in days and whether a later version supersedes it."""
    return run_registry(read_billing_runs(spark, tables_dir))


def stage_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and lines at each stage of every table run, engine rules."""
    runs = table_runs(read_billing_runs(spark, tables_dir))
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    return stage_counts(runs, read_billing_lines(spark, tables_dir), accounts)


def empty_run_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table runs that would produce no voucher, with the reason."""
    runs = table_runs(read_billing_runs(spark, tables_dir))
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    return empty_runs(runs, read_billing_lines(spark, tables_dir), accounts=accounts)
