"""Each step of the journal rules as its own query over a folder of tables.

These expose the intermediate tables of ``operators.vouchers`` so that every
rule (cleaning, filtering, ordering, rounding, batching, numbering) can be
inspected and tested on whole runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import ENGINE, SCRIPT
from ledgerflow.functions import clean_text, coerce_amount
from ledgerflow.operators.accounts import accounts_from_table
from ledgerflow.operators.billing import (
    SCRIPT_BLANK_REFS,
    amount_struct_array,
    clean_billing,
    drop_blank_ids,
    keep_condition,
    normalize_billing,
)
from ledgerflow.operators.ranking import row_rank
from ledgerflow.operators.vouchers import (
    account_lines,
    detail_candidates,
    detail_journal_lines,
    invoice_ic_codes,
    numbered_details,
    offset_journal_lines,
    posting_rows,
    serials_of_invoices,
    voucher_totals,
)
from ledgerflow.sources.tables import read_billing_lines, read_gl_accounts


def _billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_billing_lines(spark, tables_dir)


def _accounts(spark: SparkSession, tables_dir: str):
    return accounts_from_table(read_gl_accounts(spark, tables_dir))


def normalize_missing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells and missing tokens of the billing table as empty text."""
    return normalize_billing(_billing(spark, tables_dir))


def strip_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean text of every billing value: missing tokens emptied, then stripped."""
    return clean_billing(_billing(spark, tables_dir))


def coerce_amount_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount cell of every billing row parsed to a double (unparsable as 0)."""
    billing = _billing(spark, tables_dir)
    accounts = _accounts(spark, tables_dir)
    raw = F.array(*[F.col(a.amount_column) for a in accounts])
    clean = billing.select("run_id", "src_row", raw.alias("raw"),
                           *[clean_text(a.amount_column).alias(a.amount_column) for a in accounts])
    lines = clean.select("run_id", "src_row", "raw", F.inline(amount_struct_array(accounts, parsed=True)))
    return lines.select(
        "run_id", "src_row", F.col("gl_pos").cast("int").alias("gl_pos"), F.col("account").cast("int").alias("account"),
        F.get(F.col("raw"), F.col("gl_pos")).alias("raw_text"), "amount", "parsed",
    )


def drop_blank_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing rows that carry an employee id (clean text not empty)."""
    clean = clean_billing(_billing(spark, tables_dir), ["workday_id"])
    return drop_blank_ids(clean).select("run_id", "src_row", "workday_id")


def billable_billed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows under the engine rules: an id, exactly 'Billable' and 'Billed'."""
    clean = clean_billing(_billing(spark, tables_dir),
                          ["workday_id", "classification", "billed_status", "invoice_no", "ic_code"])
    return clean.where(keep_condition(ENGINE)).select("run_id", "src_row", "invoice_no", "workday_id", "ic_code")


def require_invoice_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows under the script rules, which also need an invoice."""
    clean = clean_billing(_billing(spark, tables_dir),
                          ["workday_id", "classification", "billed_status", "invoice_no"])
    return clean.where(keep_condition(SCRIPT)).select("run_id", "src_row", "invoice_no", "workday_id")


def employee_ref_fallback_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script kept rows with a blank employee reference replaced by the id."""
    clean = clean_billing(_billing(spark, tables_dir),
                          ["workday_id", "classification", "billed_status", "invoice_no", "emp_no_ref"])
    rows = clean.where(keep_condition(SCRIPT))
    blank = F.col("emp_no_ref").isin(*SCRIPT_BLANK_REFS)
    return rows.select("run_id", "src_row",
                       F.when(blank, F.col("workday_id")).otherwise(F.col("emp_no_ref")).alias("emp_no_ref"),
                       blank.alias("from_workday"))


def billing_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows of each run ranked by invoice, employee id, then sheet row."""
    clean = clean_billing(_billing(spark, tables_dir), ["workday_id", "classification", "billed_status", "invoice_no"])
    rows = clean.where(keep_condition(ENGINE)).select("run_id", "src_row", "invoice_no", "workday_id")
    ranked = row_rank(rows, ["run_id"], ["invoice_no", "workday_id", "src_row"], "row_rank")
    return ranked.select("run_id", "row_rank", "src_row", "invoice_no", "workday_id")


def _amount_lines(spark: SparkSession, tables_dir: str, rules) -> DataFrame:
    accounts = _accounts(spark, tables_dir)
    return account_lines(posting_rows(_billing(spark, tables_dir), rules, accounts), accounts)


def round_half_up_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine detail amounts in cents: shortest decimal form, ties away from zero."""
    accounts = _accounts(spark, tables_dir)
    lines = detail_candidates(posting_rows(_billing(spark, tables_dir), ENGINE, accounts), ENGINE, accounts)
    return lines.select("run_id", "src_row", F.col("gl_pos").cast("int").alias("gl_pos"), "amount", "cents")


def round_binary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script detail amounts in cents: exact binary value, ties to even."""
    accounts = _accounts(spark, tables_dir)
    lines = detail_candidates(posting_rows(_billing(spark, tables_dir), SCRIPT, accounts), SCRIPT, accounts)
    return lines.select("run_id", "src_row", F.col("gl_pos").cast("int").alias("gl_pos"), "amount", "cents")


def unpivot_gl_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six account lines per kept row with the unrounded amount."""
    lines = _amount_lines(spark, tables_dir, ENGINE)
    return lines.select("run_id", "src_row", "invoice_no", F.col("gl_pos").cast("int").alias("gl_pos"),
                        F.col("account").cast("int").alias("account"), "amount")


def skip_small_amounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine account lines whose unrounded amount is at least one cent in size."""
    return unpivot_gl_query(spark, tables_dir).where(F.abs("amount") >= F.lit(0.01))


def detail_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine detail lines with cents and reference keys.

    Rows get their invoice's IC code block by block, so that no task holds all
    lines of a very large invoice.
    """
    return _details(spark, tables_dir).select(
        "run_id", "src_row", F.col("gl_pos").cast("int").alias("gl_pos"), "invoice_no",
        F.col("account").cast("int").alias("account"), F.col("cents").alias("amount"),
        F.lit("50").alias("posting_key"), F.col("invoice_ic_code").alias("ref_key_1"),
        F.col("cap_center_ref").alias("ref_key_2"), F.col("emp_no_ref").alias("ref_key_3"),
    )


def invoice_ic_code_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's IC code, taken from its first kept row in billing order."""
    rows = posting_rows(_billing(spark, tables_dir), ENGINE, _accounts(spark, tables_dir))
    return invoice_ic_codes(rows).select("run_id", "invoice_no", F.col("invoice_ic_code").alias("ic_code"))


def invoice_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's invoices in voucher order with kept-row and detail-line counts."""
    accounts = _accounts(spark, tables_dir)
    rows = posting_rows(_billing(spark, tables_dir), ENGINE, accounts)
    posted = sum((F.abs(coerce_amount(a.amount_column)) >= F.lit(0.01)).cast("long") for a in accounts)
    groups = rows.groupBy("run_id", "invoice_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(posted).alias("n_lines"))
    ranked = row_rank(groups, ["run_id"], ["invoice_no"], "invoice_rank")
    return ranked.select("run_id", "invoice_no", "invoice_rank", "n_rows", F.col("n_lines").cast("long"))


def _details(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts = _accounts(spark, tables_dir)
    rows = posting_rows(_billing(spark, tables_dir), ENGINE, accounts)
    return numbered_details(rows, ENGINE, accounts)


def batch_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's ordered detail lines cut into batches of at most 998."""
    d = _details(spark, tables_dir)
    return d.select("run_id", "invoice_no", "line_seq", "batch", "line_no", "src_row",
                    F.col("gl_pos").cast("int").alias("gl_pos"))


def voucher_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each voucher's detail count and exact total of its rounded details."""
    t = voucher_totals(_details(spark, tables_dir))
    return t.select("run_id", "invoice_no", "batch", "detail_count", "total")


def voucher_serials_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free serials 1..N per run in invoice, then batch order."""
    accounts = _accounts(spark, tables_dir)
    lines = detail_candidates(posting_rows(_billing(spark, tables_dir), ENGINE, accounts), ENGINE, accounts)
    return serials_of_invoices(lines.groupBy("run_id", "invoice_no").agg(F.count(F.lit(1)).alias("n_lines")))


def attach_serial_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail lines stamped with their voucher's serial and place in it."""
    d = detail_journal_lines(_details(spark, tables_dir), ENGINE)
    return d.select("run_id", "serial", "line_no", "src_row", "gl_pos", "account", "amount")


def offset_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One balancing line per voucher."""
    o = offset_journal_lines(voucher_totals(_details(spark, tables_dir)))
    return o.select("run_id", "serial", "line_no", "invoice_no", "posting_key", "account", "amount",
                    "ref_key_1", "ref_key_2", "ref_key_3")

