"""Journal jobs over a folder of billing tables.

Each ``*_query`` function takes a session and the folder holding the tables
and returns the result as a DataFrame. The ``write_*`` jobs build the same
results and write them as tables; journals are read back with ``read_journal``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.config import ENGINE, SCRIPT, JournalRules
from ledgerflow.operators.accounts import accounts_from_table
from ledgerflow.operators.checks import journal_invoice_summary, journal_voucher_findings
from ledgerflow.operators.runs import latest_runs, resolved_settings, table_runs
from ledgerflow.operators.vouchers import JOURNAL_COLUMNS, build_journal, held_back_vouchers
from ledgerflow.sources.journal_table import read_journal, write_journal
from ledgerflow.sources.tables import billing_as_text, read_billing_lines, read_billing_runs, read_gl_accounts

CLOSE_COLUMNS: tuple[str, ...] = ("entity", "period", "profile", *JOURNAL_COLUMNS)


def journal_for(spark: SparkSession, tables_dir: str, rules: JournalRules,
                billing: DataFrame | None = None) -> DataFrame:
    billing = billing if billing is not None else read_billing_lines(spark, tables_dir)
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    return build_journal(billing, rules, accounts)


def journal_engine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table run's billing rows as balanced vouchers under the engine rules."""
    return journal_for(spark, tables_dir, ENGINE)


def journal_script_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table run's billing rows as vouchers under the script rules."""
    return journal_for(spark, tables_dir, SCRIPT)


def held_back_vouchers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vouchers whose total is too large to post; the engine journal holds back their runs, so that all others post."""
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    return held_back_vouchers(read_billing_lines(spark, tables_dir), ENGINE, accounts)


def runs_with_profile(runs: DataFrame) -> DataFrame:
    settings = resolved_settings(runs).select("run_id", "profile")
    return runs.drop("profile").join(settings, "run_id")


def journals_by_profile(spark: SparkSession, tables_dir: str, chosen: DataFrame, carry: tuple[str, ...] = (),
                        billing: DataFrame | None = None) -> DataFrame:
    """Journals of the chosen runs, each built under its own profile, in one pass.

    ``chosen`` has one row per run with entity, period and resolved profile.
    Billing rows are restricted to the chosen runs by a join with that run
    table, which also gives every row its run's columns; the rules then
    follow each row's profile, so runs of both rule sets share every stage.
    ``carry`` names further columns of ``chosen`` to add to every line.
    ``billing`` are the rows to use instead of the whole billing table.
    """
    billing = read_billing_lines(spark, tables_dir) if billing is None else billing_as_text(billing)
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    run_columns = ("entity", "period", "profile", *carry)
    rows = billing.join(chosen.select("run_id", *run_columns), "run_id")
    return build_journal(rows, None, accounts, carry=run_columns).select(*CLOSE_COLUMNS, *carry)


def monthly_close_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen run of every (entity, period): its highest-version table run."""
    runs = runs_with_profile(table_runs(read_billing_runs(spark, tables_dir)))
    return latest_runs(runs).select("entity", "period", "run_id", "version", "received_at", "profile")


def journal_monthly_close_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end journal: the latest table run of each entity and period, own profile."""
    return journals_by_profile(spark, tables_dir, monthly_close_runs(spark, tables_dir))


def all_runs_by_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals of every table run, each under its own profile (all versions)."""
    runs = runs_with_profile(table_runs(read_billing_runs(spark, tables_dir)))
    return journals_by_profile(spark, tables_dir, runs)


def empty_chosen_runs(chosen: DataFrame, journal: DataFrame) -> DataFrame:
    """Chosen runs that yield no voucher."""
    return chosen.join(journal.select("run_id").distinct(), "run_id", "left_anti")


def write_engine_journal(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Engine journal job: the journal by run, the runs without a voucher and the vouchers that hold back theirs."""
    from ledgerflow.operators.checks import empty_runs

    journal = journal_engine_query(spark, tables_dir)
    paths = {name: os.path.join(out_dir, name) for name in ("journal", "empty_runs", "held_back")}
    held_back_vouchers_query(spark, tables_dir).write.mode("overwrite").parquet(paths["held_back"])
    runs = table_runs(read_billing_runs(spark, tables_dir))
    write_journal(journal, paths["journal"], runs)
    written = read_journal(spark, paths["journal"])
    empty_runs(runs, read_billing_lines(spark, tables_dir), written).write.mode("overwrite").parquet(
        paths["empty_runs"])
    return paths


def write_script_journal(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Script journal job: the journal, findings per voucher and the offset summary.

    Findings never block the journal: it is written first, and the checks
    read the written table.
    """
    return write_checked_journal(journal_script_query(spark, tables_dir), table_runs(read_billing_runs(spark, tables_dir)), out_dir)


def write_checked_journal(journal: DataFrame, built: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes a journal of the ``built`` runs, then its findings per voucher and its offset summary."""
    paths = {name: os.path.join(out_dir, name) for name in ("journal", "findings", "invoice_summary")}
    write_journal(journal, paths["journal"], built)
    written = read_journal(journal.sparkSession, paths["journal"])
    journal_voucher_findings(written).write.mode("overwrite").parquet(paths["findings"])
    journal_invoice_summary(written).write.mode("overwrite").parquet(paths["invoice_summary"])
    return paths


def write_monthly_close(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Month-end job: the journal, replacing the result of each entity and period that
    has a chosen run; the chosen runs; and chosen runs without a voucher."""
    chosen = monthly_close_runs(spark, tables_dir)
    journal = journals_by_profile(spark, tables_dir, chosen)
    paths = {name: os.path.join(out_dir, name) for name in ("journal", "chosen_runs", "empty_runs")}
    write_journal(journal, paths["journal"], chosen, ("entity", "period"))
    chosen.write.mode("overwrite").parquet(paths["chosen_runs"])
    written = read_journal(spark, paths["journal"])
    empty_chosen_runs(chosen, written).write.mode("overwrite").parquet(paths["empty_runs"])
    return paths
