"""From a folder of billing workbooks to upload workbooks, each run under its own rules and settings."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import ENGINE, SCRIPT
from ledgerflow.operators.accounts import accounts_from_table
from ledgerflow.operators.checks import journal_voucher_findings
from ledgerflow.operators.layout import sheet_layout
from ledgerflow.operators.mapping import resolved_mapping
from ledgerflow.operators.runs import settings_for
from ledgerflow.operators.sheets import sheet_layouts
from ledgerflow.operators.vouchers import build_journal
from ledgerflow.plans.sheets import script_billing, workbook_billing
from ledgerflow.plans.uploads import LINE_VALUES, export_workbooks
from ledgerflow.session import local_path, materialize
from ledgerflow.sources.tables import read_billing_runs, read_gl_accounts, read_table
from ledgerflow.sources.workbooks import readable_runs, scan_workbooks, unreadable_files, workbook_rows


def upload_workbooks(spark: SparkSession, workbooks: str, tables_dir: str, out_dir: str,
                     overrides: Mapping[str, object] | None = None) -> dict[str, str]:
    """Posts every workbook of a folder and writes upload workbooks, with a report on every run.

    ``overrides`` are settings that hold for all runs (``month_label``,
    ``month_end_date``, ``company_code``). Each call writes to a new folder
    below ``out_dir``, so a rerun never mixes with files of an earlier attempt.
    Returns the folders of the upload ``files``, the ``manifest``, the
    ``unreadable`` workbooks and the ``findings`` on script journals.
    """
    folder = os.path.join(local_path(out_dir), f"upload-{uuid.uuid4().hex[:12]}")
    paths = {name: os.path.join(folder, name) for name in ("files", "manifest", "unreadable", "findings")}
    scanned = materialize(scan_workbooks(spark, workbooks), "scanned")
    unreadable_files(scanned).write.parquet(paths["unreadable"])
    sheets = workbook_rows(scanned)
    found = materialize(readable_runs(scanned), "runs")
    runs = read_billing_runs(spark, tables_dir)
    settings = materialize(settings_for(found, runs, overrides), "settings")
    is_script = F.col("profile") == F.lit("script")
    scripted = sheets.join(settings.where(is_script), "run_id", "left_semi")
    others = sheets.join(settings.where(is_script), "run_id", "left_anti")

    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    asked = found.join(runs.select("run_id", "discovery").dropDuplicates(["run_id"]), "run_id", "left").select(
        "run_id", F.lit("workbook").alias("source_kind"), F.coalesce("discovery", F.lit(False)).alias("discovery"))
    mapping = resolved_mapping(asked, read_table(spark, tables_dir, "mapping_replies"), sheets)
    # Written first, since the journal's range partition reads its rows twice and sheets take long to parse.
    billing = [materialize(rows, "billing") for rows in (workbook_billing(others, mapping, accounts), script_billing(scripted, accounts))]
    engine, script = (materialize(build_journal(rows, rules, accounts), "journal") for rows, rules in zip(billing, (ENGINE, SCRIPT)))
    journal_voucher_findings(script).write.parquet(paths["findings"])

    def layout(journal: DataFrame, formula_in_spacer: bool = False) -> DataFrame:
        return sheet_layout(journal, lambda df: materialize(df, "parts"), values=LINE_VALUES, formula_in_spacer=formula_in_spacer)

    written = export_workbooks(layout(engine), settings, paths["files"]).unionByName(
        export_workbooks(layout(script, formula_in_spacer=True), settings, paths["files"], script_format=True))
    written = materialize(written, "written")
    readable = F.when(is_script, F.col("layout") == F.lit("direct")).otherwise(F.col("layout") != F.lit("error"))
    silent = settings.join(written, "run_id", "left_anti").join(sheet_layouts(sheets), "run_id", "left").select(
        "run_id", F.lit(0).alias("file_part"), "profile",
        F.when(F.coalesce(readable, F.lit(False)), F.lit("empty")).otherwise(F.lit("layout_error")).alias("outcome"),
        F.lit(None).cast("string").alias("file_name"), F.lit(0).cast("long").alias("sheet_rows"),
        F.lit(0).cast("long").alias("vouchers"), F.lit(0).cast("decimal(18,2)").alias("control_total"))
    report = written.join(settings.select("run_id", "profile"), "run_id").withColumn("outcome", F.lit("written"))
    report.select(*silent.columns).unionByName(silent).write.parquet(paths["manifest"])
    return paths
