"""Cleaning and filtering of billing rows, under either rule set.

Every value column is cleaned the way spreadsheet cells are read: missing
tokens become empty text and Unicode white space is stripped at both ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import BILLING_VALUE_COLUMNS, ENGINE, JournalRules
from ledgerflow.functions import clean_text, coerce_amount, normalize_missing
from ledgerflow.operators.accounts import DEFAULT_ACCOUNTS, Account

# Texts that the script rules treat as a missing id, invoice or reference.
SCRIPT_BLANK_IDS = ("nan", "None")
SCRIPT_BLANK_INVOICES = ("", "nan", "None")
SCRIPT_BLANK_REFS = ("", "nan", "None", "NaN")


def _value_columns(df: DataFrame) -> list[str]:
    return [c for c in BILLING_VALUE_COLUMNS if c in df.columns]


def normalize_billing(billing: DataFrame) -> DataFrame:
    """Null and missing-token cells of every value column become ''."""
    keys = [c for c in ("run_id", "src_row") if c in billing.columns]
    return billing.select(*keys, *[normalize_missing(c).alias(c) for c in _value_columns(billing)])


def clean_billing(billing: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean text of the chosen value columns (all by default).

    Keys and any other non-value column (such as a run's profile) are kept.
    """
    wanted = list(columns) if columns is not None else _value_columns(billing)
    others = [c for c in billing.columns if c not in BILLING_VALUE_COLUMNS]
    return billing.select(*others, *[clean_text(c).alias(c) for c in wanted])


PROFILE = "profile"


def by_rules(rules: JournalRules | None, pick) -> Column:
    """An expression of one rule set, or, when ``rules`` is None, chosen per row
    by the row's ``profile`` column ('script' or else 'engine')."""
    if rules is not None:
        return pick(rules)
    from ledgerflow.config import SCRIPT

    return F.when(F.col(PROFILE) == F.lit("script"), pick(SCRIPT)).otherwise(pick(ENGINE))


def keep_condition(rules: JournalRules | None) -> Column:
    """The row filter of a rule set (or of each row's profile), over clean text."""
    if rules is None:
        return by_rules(None, keep_condition)
    cond = (F.col("workday_id") != F.lit("")) & (F.col("classification") == F.lit("Billable")) & (
        F.col("billed_status") == F.lit("Billed")
    )
    if rules.require_invoice:
        cond = cond & ~F.col("workday_id").isin(*SCRIPT_BLANK_IDS) & ~F.col("invoice_no").isin(*SCRIPT_BLANK_INVOICES)
    return cond


def drop_blank_ids(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("workday_id") != F.lit(""))


def kept_rows(clean: DataFrame, rules: JournalRules | None = ENGINE) -> DataFrame:
    """Rows that post under the rule set, with the script's reference fallback."""
    rows = clean.where(keep_condition(rules))
    ref = by_rules(rules, lambda r: resolved_emp_ref() if r.ref_fallback else F.col("emp_no_ref"))
    return rows.withColumn("emp_no_ref", ref)


def resolved_emp_ref() -> Column:
    """The script rules' employee reference: the id when the reference is blank."""
    return F.when(F.col("emp_no_ref").isin(*SCRIPT_BLANK_REFS), F.col("workday_id")).otherwise(F.col("emp_no_ref"))


def amount_struct_array(accounts: Sequence[Account] = DEFAULT_ACCOUNTS, parsed: bool = False) -> Column:
    """One struct per account (gl_pos, account, amount[, raw_text, parsed])."""
    items = []
    for a in accounts:
        fields = [
            F.lit(a.gl_pos).alias("gl_pos"),
            F.lit(a.gl_code).alias("account"),
            coerce_amount(F.col(a.amount_column)).alias("amount"),
        ]
        if parsed:
            from ledgerflow.functions import is_parsable_amount

            fields.append(is_parsable_amount(F.col(a.amount_column)).alias("parsed"))
            fields.append(F.col(a.amount_column).alias("clean_text"))
        items.append(F.struct(*fields))
    return F.array(*items)
