"""Checks on journals: balance, line limit, control totals and run coverage.

Received upload sheets (``journal_uploads``) and journals built here are
checked the same way: a voucher is a (file or run, serial) group, spacer rows
belong to no voucher, and every finding is a row, never a printed message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import BALANCE_TOLERANCE, DETAILS_PER_VOUCHER, ENGINE, MAX_LINES_PER_VOUCHER
from ledgerflow.functions import clean_text, coerce_amount, is_parsable_amount
from ledgerflow.functions.amounts import CENTS, total_cents
from ledgerflow.operators.accounts import DEFAULT_ACCOUNTS, Account
from ledgerflow.operators.billing import keep_condition


def voucher_stats(lines: DataFrame, file_col: str, ref_col: str) -> DataFrame:
    """Sum (nulls as 0, rounded to cents; null if beyond any amount) and line count of every voucher."""
    return (
        lines.where(F.col(ref_col).isNotNull())
        .groupBy(file_col, ref_col)
        .agg(
            total_cents(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast(CENTS)))).alias("difference"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .withColumn("unbalanced", F.coalesce(F.abs("difference") > F.lit(BALANCE_TOLERANCE).cast(CENTS), F.lit(True)))
        .withColumn("too_long", F.col("line_count") > F.lit(MAX_LINES_PER_VOUCHER))
    )


def balance_findings(uploads: DataFrame) -> DataFrame:
    """Received vouchers whose amounts do not sum to zero within five cents."""
    stats = voucher_stats(uploads, "file_name", "reference")
    return stats.where("unbalanced").select("file_name", "reference", "difference")


def line_limit_findings(uploads: DataFrame) -> DataFrame:
    """Received vouchers with more than 999 rows."""
    stats = voucher_stats(uploads, "file_name", "reference")
    return stats.where("too_long").select("file_name", "reference", "line_count")


def control_totals(uploads: DataFrame) -> DataFrame:
    """Per file: total of all amounts and the formula cell that shows it."""
    out = uploads.groupBy("file_name").agg(
        total_cents(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast(CENTS)))).alias("control_total"),
        F.max(F.when(F.col("amount").isNotNull(), F.col("sheet_row"))).cast("long").alias("last_amount_row"),
    )
    formula = F.concat(F.lit("=ROUND(SUM(J4:J"), F.col("last_amount_row").cast("string"), F.lit("),2)"))
    return out.withColumn("formula", formula)


def file_verdicts(uploads: DataFrame) -> DataFrame:
    """One verdict per received file: counts of findings and the control total."""
    stats = voucher_stats(uploads, "file_name", "reference")
    per_file = stats.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.count_if("unbalanced").alias("unbalanced"),
        F.count_if("too_long").alias("too_long"),
    )
    totals = uploads.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        total_cents(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast(CENTS)))).alias("control_total"),
    )
    out = totals.join(per_file, "file_name", "left").select(
        "file_name", "row_count",
        F.coalesce("vouchers", F.lit(0)).cast("long").alias("vouchers"),
        F.coalesce("unbalanced", F.lit(0)).cast("long").alias("unbalanced"),
        F.coalesce("too_long", F.lit(0)).cast("long").alias("too_long"),
        "control_total",
    )
    out = out.withColumn("findings", F.col("unbalanced") + F.col("too_long"))
    return out.select("file_name", "row_count", "vouchers", "unbalanced", "too_long", "findings",
                      (F.col("findings") == 0).alias("passed"), "control_total")


def voucher_findings(uploads: DataFrame) -> DataFrame:
    """Per received voucher with a finding: its sum, line count and which checks fail."""
    stats = voucher_stats(uploads, "file_name", "reference")
    return stats.where(F.col("unbalanced") | F.col("too_long"))


def offset_summary(uploads: DataFrame) -> DataFrame:
    """Every received offset line: invoice, IC code and balancing amount."""
    return uploads.where(F.col("posting_key") == F.lit("40")).select(
        "file_name", "sheet_row", "reference", F.col("assignment_number").alias("invoice"),
        F.col("ref_key_1").alias("ic_code"), F.col("amount").alias("total_credit"),
    )


def journal_voucher_findings(journal: DataFrame) -> DataFrame:
    """Findings of a built journal, per (run, serial)."""
    stats = voucher_stats(journal, "run_id", "serial")
    return stats.where(F.col("unbalanced") | F.col("too_long"))


def journal_invoice_summary(journal: DataFrame) -> DataFrame:
    """One row per offset line of a built journal."""
    return journal.where(F.col("line_type") == F.lit("offset")).select(
        "run_id", "serial", "invoice_no", F.col("ref_key_1").alias("ic_code"), F.col("amount").alias("total_credit"),
    )


def run_line_stats(billing_text: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Per run, engine rules: rows loaded, dropped, kept; invoices, lines, vouchers
    and amount-cell counts. Two aggregations, no numbering of lines."""
    amount_cols = [a.amount_column for a in accounts]
    text = ["workday_id", "classification", "billed_status", "invoice_no", *amount_cols]
    clean = billing_text.select("run_id", *[clean_text(c).alias(c) for c in text])
    kept = keep_condition(ENGINE)
    posted = sum((F.abs(coerce_amount(c)) >= F.lit(0.01)).cast("long") for c in amount_cols)
    negative = sum((coerce_amount(c) < F.lit(0)).cast("long") for c in amount_cols)
    unparsable = sum(((F.col(c) != F.lit("")) & ~is_parsable_amount(c)).cast("long") for c in amount_cols)
    per_invoice = (
        clean.select(
            "run_id", "invoice_no",
            (F.col("workday_id") == F.lit("")).alias("blank_id"),
            kept.alias("kept"),
            F.when(kept, posted).otherwise(F.lit(0)).alias("lines"),
            F.when(kept, negative).otherwise(F.lit(0)).alias("negative"),
            F.when(kept, unparsable).otherwise(F.lit(0)).alias("unparsable"),
        )
        .groupBy("run_id", "invoice_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("blank_id").alias("blank"),
            F.count_if("kept").alias("kept"),
            F.sum("lines").alias("lines"),
            F.sum("negative").alias("negative"),
            F.sum("unparsable").alias("unparsable"),
        )
    )
    vouchers = F.expr(f"(lines + {DETAILS_PER_VOUCHER - 1}) div {DETAILS_PER_VOUCHER}")
    return per_invoice.groupBy("run_id").agg(
        F.sum("rows").alias("rows_loaded"),
        F.sum("blank").alias("rows_blank_id"),
        F.sum("kept").alias("rows_kept"),
        F.count_if(F.col("kept") > 0).alias("invoices"),
        F.sum("lines").alias("detail_lines"),
        F.sum(vouchers).alias("vouchers"),
        F.sum("negative").alias("negative_amounts"),
        F.sum("unparsable").alias("unparsable_amounts"),
    )


STAGE_COLUMNS = ("rows_loaded", "rows_blank_id", "rows_filtered", "rows_kept", "invoices", "detail_lines",
                 "vouchers", "negative_amounts", "unparsable_amounts", "journal_rows")


def stage_counts(runs: DataFrame, billing_text: DataFrame,
                 accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Per table run, rows and lines at each stage (runs without rows give zeros)."""
    stats = run_line_stats(billing_text, accounts)
    out = runs.select("run_id").join(stats, "run_id", "left").na.fill(0)
    out = out.withColumn("rows_filtered", F.col("rows_loaded") - F.col("rows_blank_id") - F.col("rows_kept"))
    out = out.withColumn("journal_rows", F.col("detail_lines") + F.lit(2) * F.col("vouchers"))
    return out.select("run_id", *[F.col(c).cast("long").alias(c) for c in STAGE_COLUMNS])


def empty_runs(runs: DataFrame, billing_text: DataFrame, journal: DataFrame | None = None,
               accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Table runs that yield no voucher under the engine rules, with the reason."""
    stats = run_line_stats(billing_text, accounts)
    out = runs.select("run_id").join(stats, "run_id", "left")
    reason = (
        F.when(F.col("rows_loaded").isNull(), F.lit("no_rows"))
        .when(F.col("rows_kept") == 0, F.lit("all_filtered"))
        .when(F.col("detail_lines") == 0, F.lit("no_lines"))
    )
    return out.select("run_id", reason.alias("reason")).where(F.col("reason").isNotNull())
