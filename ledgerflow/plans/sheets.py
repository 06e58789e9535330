"""Queries and jobs over raw billing sheets of workbook runs."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import ENGINE, MAPPED_FIELDS, SCRIPT, SCRIPT_POSITIONS
from ledgerflow.operators.accounts import Account, accounts_from_table
from ledgerflow.operators.mapping import reply_audit, resolved_mapping
from ledgerflow.operators.sheets import (
    cell_at,
    data_rows,
    deduplicated_headers,
    derived_amount,
    derived_dimensions,
    derived_gl_amounts,
    direct_vs_derived,
    header_cells,
    positional_fields,
    sheet_layouts,
    sheet_samples,
    with_optional_defaults,
)
from ledgerflow.operators.vouchers import build_journal
from ledgerflow.plans.journals import write_checked_journal
from ledgerflow.sources.journal_table import write_journal
from ledgerflow.sources.tables import read_billing_runs, read_gl_accounts, read_table


def _sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def resolved_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_mapping(read_billing_runs(spark, tables_dir), read_table(spark, tables_dir, "mapping_replies"),
                            _sheets(spark, tables_dir))


def header_promote_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row 3 of every raw sheet as its column headers, one row per position."""
    return header_cells(_sheets(spark, tables_dir)).select("run_id", F.col("pos").cast("int"), "header")


def header_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names made unique the way column discovery sees them."""
    return deduplicated_headers(_sheets(spark, tables_dir))


def sheet_sample_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three data rows of every sheet as name and value pairs."""
    return sheet_samples(_sheets(spark, tables_dir))


def amount_layout_dispatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet: width and whether amounts are read, derived, or the layout is wrong."""
    return sheet_layouts(_sheets(spark, tables_dir))


def mapping_fallback_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook run: field positions from its discovery reply or the standard layout."""
    return resolved_positions(spark, tables_dir)


def mapping_reply_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook run: why its discovery reply was used or rejected."""
    audit = reply_audit(read_billing_runs(spark, tables_dir), read_table(spark, tables_dir, "mapping_replies"),
                        _sheets(spark, tables_dir))
    return audit.select("run_id", "attempts", "outcome", "used")


def positional_project_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine text fields of every data row at the run's resolved positions."""
    return positional_fields(_sheets(spark, tables_dir), resolved_positions(spark, tables_dir))


def optional_field_defaults_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional fields with defaults for the fields the mapping does not place."""
    mapping = resolved_positions(spark, tables_dir)
    return with_optional_defaults(positional_fields(_sheets(spark, tables_dir), mapping), mapping)


def derive_gl_amounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six amounts of narrow sheets as sums of their cost components."""
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    return derived_gl_amounts(_sheets(spark, tables_dir), accounts)


def derive_dimensions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, IC code, invoice and references of narrow sheets by the derivation rules."""
    sheets = _sheets(spark, tables_dir)
    layouts = sheet_layouts(sheets)
    derived = layouts.where(F.col("layout") == F.lit("derived")).select("run_id", "width")
    mapping = resolved_positions(spark, tables_dir)
    rows = data_rows(sheets).join(derived.select("run_id"), "run_id", "left_semi").join(
        mapping.select("run_id", "workday_id", "cap_center").withColumnsRenamed(
            {"workday_id": "_p_wd", "cap_center": "_p_cc"}), "run_id")
    rows = rows.select("run_id", "src_row", "cells", cell_at(F.col("_p_wd")).alias("workday_id"),
                       cell_at(F.col("_p_cc")).alias("cap_center"))
    return derived_dimensions(rows, derived)


def derived_vs_direct_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On full-width sheets, stated amounts that differ from their components' sum."""
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    return direct_vs_derived(_sheets(spark, tables_dir), accounts)


def workbook_billing(sheets: DataFrame, mapping: DataFrame, accounts: Sequence[Account]) -> DataFrame:
    """Data rows of workbook runs in the shape of the billing table (text values).

    Fields come from the resolved positions with defaults; on narrow sheets
    the derivation rules override status, IC code, invoice and references,
    and amounts are component sums. Sheets with a layout error give no rows.
    Layouts and positions have one row per run, so they are sent to the sheet
    rows, which are wide and would otherwise be moved, a whole run into one task.
    """
    layouts = sheet_layouts(sheets).where(F.col("layout") != F.lit("error"))
    positions = mapping.select("run_id", *[F.col(f).alias(f"_p_{f}") for f in MAPPED_FIELDS])
    rows = data_rows(sheets).join(F.broadcast(layouts), "run_id").join(F.broadcast(positions), "run_id")
    fields = {f: cell_at(F.col(f"_p_{f}")) for f in MAPPED_FIELDS}
    defaults = {
        "billed_status": F.lit("Billed"), "ic_code": F.lit("UNKNOWN"), "invoice_no": F.lit(""),
        "emp_no_ref": fields["workday_id"], "cap_center_ref": fields["cap_center"],
    }
    for f, d in defaults.items():
        fields[f] = F.when(F.col(f"_p_{f}").isNotNull(), fields[f]).otherwise(d)
    derived = F.col("layout") == F.lit("derived")
    width = F.col("width")
    overrides = {
        "billed_status": F.lit("Billed"),
        "ic_code": F.when(width > 80, F.get(F.col("cells"), F.lit(80))).otherwise(F.lit("UNKNOWN")),
        "invoice_no": F.when(width > 82, F.get(F.col("cells"), F.lit(82))).otherwise(F.lit("")),
        "emp_no_ref": fields["workday_id"],
        "cap_center_ref": fields["cap_center"],
    }
    for f, o in overrides.items():
        fields[f] = F.when(derived, o).otherwise(fields[f])
    amounts = [
        F.when(derived, derived_amount(a).cast("string"))
        .otherwise(F.get(F.col("cells"), F.lit(a.direct_pos))).alias(a.amount_column)
        for a in accounts
    ]
    return rows.select("run_id", "src_row", *[fields[f].alias(f) for f in MAPPED_FIELDS], *amounts)


def workbook_journal_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine journal vouchers of every workbook run, from its raw sheet."""
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    billing = workbook_billing(_sheets(spark, tables_dir), resolved_positions(spark, tables_dir), accounts)
    return build_journal(billing, ENGINE, accounts)


def write_workbook_journal(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Workbook journal job: mappings, quarantined layouts and the journal by run."""
    sheets = _sheets(spark, tables_dir)
    paths = {n: os.path.join(out_dir, n) for n in ("mapping", "quarantine", "journal")}
    resolved_positions(spark, tables_dir).write.mode("overwrite").parquet(paths["mapping"])
    mapping = spark.read.parquet(paths["mapping"])
    sheet_layouts(sheets).where(F.col("layout") == F.lit("error")).write.mode("overwrite").parquet(
        paths["quarantine"])
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    write_journal(build_journal(workbook_billing(sheets, mapping, accounts), ENGINE, accounts), paths["journal"],
                  sheets.select("run_id"))
    return paths


def script_billing(sheets: DataFrame, accounts: Sequence[Account]) -> DataFrame:
    """The 21 fields of the script rules from every data row of full-width sheets.

    Fields sit at fixed positions whatever the headers say. Narrower sheets
    give no rows, since these rules never derive amounts.
    """
    full = sheet_layouts(sheets).where(F.col("layout") == F.lit("direct"))
    return data_rows(sheets).join(F.broadcast(full), "run_id", "left_semi").select(
        "run_id", "src_row", *[cell_at(pos).alias(name) for name, pos in SCRIPT_POSITIONS.items()],
        *[cell_at(a.direct_pos).alias(a.amount_column) for a in accounts])


def script_workbook_journal_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script journal vouchers of every workbook run, from its raw sheet."""
    accounts = accounts_from_table(read_gl_accounts(spark, tables_dir))
    return build_journal(script_billing(_sheets(spark, tables_dir), accounts), SCRIPT, accounts)


def write_script_workbook_journal(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Script workbook job: runs with a layout error, the journal, its findings and its offset summary."""
    sheets = _sheets(spark, tables_dir)
    runs = sheets.select("run_id").distinct()
    full = sheet_layouts(sheets).where(F.col("layout") == F.lit("direct"))
    quarantine = os.path.join(out_dir, "quarantine")
    runs.join(full, "run_id", "left_anti").write.mode("overwrite").parquet(quarantine)
    return {"quarantine": quarantine} | write_checked_journal(script_workbook_journal_query(spark, tables_dir), runs, out_dir)


def column_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the nine text fields in every sheet from headers and sample values."""
    from ledgerflow.operators.discovery import column_matches

    return column_matches(_sheets(spark, tables_dir)).select("run_id", "field", "pos", "score", "header")


def column_role_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field roles of the columns of moved sheets, learned from standard-layout sheets."""
    from ledgerflow.operators.discovery import learned_roles

    return learned_roles(_sheets(spark, tables_dir))


def workbook_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook runs held back or posted on fallback positions, with the reason.

    One row per workbook run whose sheet has a layout error (its data rows
    post nothing) or whose requested discovery reply was rejected (its rows
    post on the standard layout instead): the sheet width and layout, the
    reply outcome, the data rows, and how many of them were withheld.
    """
    sheets = _sheets(spark, tables_dir)
    audit = reply_audit(read_billing_runs(spark, tables_dir), read_table(spark, tables_dir, "mapping_replies"),
                        sheets).select("run_id", "outcome")
    layouts = sheet_layouts(sheets)
    counts = data_rows(sheets).groupBy("run_id").agg(F.count(F.lit(1)).alias("data_rows"))
    out = audit.join(layouts, "run_id", "left").join(counts, "run_id", "left").fillna(0, ["data_rows"])
    error = F.coalesce(F.col("layout") == F.lit("error"), F.lit(True))
    rejected = F.col("outcome").isin("not_json", "missing_field", "bad_position", "no_reply")
    reason = (F.when(error & rejected, F.lit("layout_error_and_reply_rejected"))
              .when(error, F.lit("layout_error")).when(rejected, F.lit("reply_rejected")))
    return out.select(
        "run_id", "width", "layout", F.col("outcome").alias("reply_outcome"), reason.alias("reason"),
        F.col("data_rows").cast("long"),
        F.when(error, F.col("data_rows")).otherwise(F.lit(0)).cast("long").alias("withheld_rows"),
    ).where(F.col("reason").isNotNull())


def reply_consistency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of used discovery replies that the sheet's own evidence contradicts.

    A well-formed reply can still swap two fields. For every workbook run
    whose reply is used, each replied position is compared with the position
    that headers and sample values point to (``column_match``); one row per
    field where they differ, with both headers, so the run can be held back
    before posting.
    """
    from ledgerflow.config import MAPPED_FIELDS
    from ledgerflow.operators.discovery import column_matches

    sheets = _sheets(spark, tables_dir)
    audit = reply_audit(read_billing_runs(spark, tables_dir), read_table(spark, tables_dir, "mapping_replies"),
                        sheets).where(F.col("used"))
    replied = audit.select("run_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("replied_pos")) for f in MAPPED_FIELDS])))
    replied = replied.where(F.col("replied_pos").isNotNull())
    found = column_matches(sheets).select("run_id", "field", F.col("pos").alias("evidence_pos"))
    headers = header_cells(sheets).select("run_id", F.col("pos").cast("int").alias("pos"), "header")
    out = replied.join(found, ["run_id", "field"]).where(F.col("replied_pos") != F.col("evidence_pos"))
    out = out.join(headers.withColumnsRenamed({"pos": "replied_pos", "header": "replied_header"}),
                   ["run_id", "replied_pos"], "left")
    out = out.join(headers.withColumnsRenamed({"pos": "evidence_pos", "header": "evidence_header"}),
                   ["run_id", "evidence_pos"], "left")
    return out.select("run_id", "field", "replied_pos", "replied_header", "evidence_pos", "evidence_header")
