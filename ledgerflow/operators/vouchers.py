"""From kept billing rows to balanced vouchers.

Each kept row is unpivoted into one line per GL account; lines are numbered
within their invoice in billing order, cut into vouchers of at most 998
details, given gap-free serials per run, and every voucher gets one offset
line that carries the exact sum of its rounded details.

Numbering uses ``ranking.prefix_blocks``, so a very large invoice is spread
over many tasks rather than held by one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import (
    DETAIL_POSTING_KEY,
    DETAILS_PER_VOUCHER,
    ENGINE,
    MAX_LINES_PER_VOUCHER,
    OFFSET_ACCOUNT,
    OFFSET_POSTING_KEY,
    JournalRules,
)
from ledgerflow.functions import coerce_amount, round_binary_cents, round_half_up_cents
from ledgerflow.functions.amounts import total_cents
from ledgerflow.operators.accounts import DEFAULT_ACCOUNTS, Account
from ledgerflow.operators.billing import PROFILE, amount_struct_array, by_rules, clean_billing, kept_rows
from ledgerflow.operators.ranking import BEFORE, BLOCK, BLOCK_WEIGHT, LOCAL, exclusive_prefix_sum, prefix_blocks
from ledgerflow.session import materialize

JOURNAL_COLUMNS: tuple[str, ...] = (
    "run_id", "serial", "line_no", "line_type", "invoice_no", "posting_key", "account",
    "amount", "ref_key_1", "ref_key_2", "ref_key_3", "src_row", "gl_pos",
)
JOURNAL_SCHEMA = (
    "run_id string, serial bigint, line_no int, line_type string, invoice_no string, "
    "posting_key string, account int, amount decimal(18,2), ref_key_1 string, ref_key_2 string, "
    "ref_key_3 string, src_row bigint, gl_pos int"
)

SORT = "sort_key"


def posting_rows(billing_text: DataFrame, rules: JournalRules | None = ENGINE,
                 accounts: Sequence[Account] = DEFAULT_ACCOUNTS, carry: Sequence[str] = ()) -> DataFrame:
    """Kept rows under ``rules`` with the columns that voucher building needs.

    ``sort_key`` is the second ordering key of the rule set (after the
    invoice); the clean reference columns are carried for the detail lines.
    With ``rules`` None, each row follows its own ``profile`` column. ``carry``
    names further columns to keep.
    """
    needed = ["workday_id", "classification", "billed_status", "ic_code", "invoice_no",
              "emp_no_ref", "cap_center_ref", *[a.amount_column for a in accounts]]
    rows = kept_rows(clean_billing(billing_text, needed), rules)
    extra = dict.fromkeys([PROFILE, *carry] if rules is None else carry)
    return rows.select(
        "run_id", "src_row", *extra, "invoice_no", by_rules(rules, lambda r: F.col(r.sort_key)).alias(SORT),
        "workday_id", "ic_code", "cap_center_ref", "emp_no_ref", *[a.amount_column for a in accounts],
    )


def invoice_ic_codes(rows: DataFrame) -> DataFrame:
    """IC code of each invoice: the code of its first row in billing order."""
    return rows.groupBy("run_id", "invoice_no").agg(
        F.min_by("ic_code", F.struct(SORT, "src_row")).alias("invoice_ic_code")
    )


def account_lines(rows: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Six lines per row (one per account) with the unrounded amount."""
    keep = [c for c in rows.columns if c not in {a.amount_column for a in accounts}]
    return rows.select(*keep, F.inline(amount_struct_array(accounts)))


def rounded_cents(amount: Column, rules: JournalRules | None) -> Column:
    return by_rules(rules, lambda r: round_binary_cents(amount) if r.rounding == "binary"
                    else round_half_up_cents(amount))


def detail_candidates(rows: DataFrame, rules: JournalRules | None = ENGINE,
                      accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Account lines that post, with their cents; not yet numbered."""
    lines = account_lines(rows, accounts).where(posts(F.col("amount"), rules))
    return lines.withColumn("cents", rounded_cents(F.col("amount"), rules))


def posts(amount: Column, rules: JournalRules | None) -> Column:
    """Whether an account amount gives a detail line under the rule set."""
    return by_rules(rules, lambda r: F.abs(amount) >= F.lit(0.01) if r.skip_small else F.lit(True))


def with_amounts(rows: DataFrame, rules: JournalRules | None, accounts: Sequence[Account]) -> DataFrame:
    """Rows with the parsed amounts as flat columns ``amount_<gl_pos>`` and the
    number of lines the row posts (``n_lines``)."""
    amounts = {f"amount_{a.gl_pos}": coerce_amount(F.col(a.amount_column)) for a in accounts}
    out = rows.select(*[c for c in rows.columns if c not in {a.amount_column for a in accounts}],
                      *[v.alias(k) for k, v in amounts.items()])
    n_lines = sum(posts(F.col(k), rules).cast("int") for k in amounts)
    return out.withColumn("n_lines", n_lines)


def numbered_rows(rows: DataFrame, rules: JournalRules | None = ENGINE,
                  accounts: Sequence[Account] = DEFAULT_ACCOUNTS,
                  partitions: int | None = None) -> DataFrame:
    """Kept rows with their posting lines and where those lines start.

    Rows (not lines) are what moves: every row carries its six parsed
    amounts and is ranked by the number of lines before it in its invoice
    (``row_before``). Invoices are numbered from the block table: the
    invoices whose first line falls in one block are few, so their voucher
    counts are summed locally, and block totals give each block its offset.
    ``serial_before`` is the number of vouchers of earlier invoices in the run.
    """
    with_lines = with_amounts(rows, rules, accounts)
    row_part, blocks = prefix_blocks(with_lines, ["run_id", "invoice_no"], [SORT, "src_row"],
                                     F.col("n_lines"), partitions)
    n = DETAILS_PER_VOUCHER
    invoices = blocks.where(F.col(BLOCK_WEIGHT) > 0).groupBy("run_id", "invoice_no").agg(
        F.sum(BLOCK_WEIGHT).alias("n_lines"), F.min(BLOCK).alias("first_blk"))
    invoices = invoices.withColumn("n_batches", F.expr(f"(n_lines + {n - 1}) div {n}"))
    local = Window.partitionBy("first_blk", "run_id").orderBy("invoice_no").rowsBetween(
        Window.unboundedPreceding, -1)
    invoices = invoices.withColumn("_inv_local", F.coalesce(F.sum("n_batches").over(local), F.lit(0).cast("long")))
    first_blocks = invoices.groupBy("first_blk", "run_id").agg(F.sum("n_batches").alias("_blk_batches"))
    earlier = Window.partitionBy("run_id").orderBy("first_blk").rowsBetween(Window.unboundedPreceding, -1)
    first_blocks = first_blocks.withColumn(
        "_blk_before", F.coalesce(F.sum("_blk_batches").over(earlier), F.lit(0).cast("long")))
    invoices = invoices.join(first_blocks.drop("_blk_batches"), ["first_blk", "run_id"]).join(
        invoice_ic_codes(row_part), ["run_id", "invoice_no"])
    invoices = invoices.select("run_id", "invoice_no", "invoice_ic_code",
                               (F.col("_inv_local") + F.col("_blk_before")).alias("serial_before"))
    block_info = blocks.drop(BLOCK_WEIGHT).join(invoices, ["run_id", "invoice_no"])
    return (
        row_part.where(F.col("n_lines") > 0).join(block_info, [BLOCK, "run_id", "invoice_no"])
        .withColumn("row_before", F.col(LOCAL) + F.col(BEFORE))
        .drop(BLOCK, LOCAL, BEFORE)
    )


def explode_details(numbered: DataFrame, rules: JournalRules | None = ENGINE,
                    accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """One row per detail line of numbered rows, with line_seq, batch, line_no, serial.

    A line's place within its row is the number of the row's posting lines
    in earlier accounts.
    """
    n = DETAILS_PER_VOUCHER
    amount_cols = [f"amount_{a.gl_pos}" for a in accounts]
    keep = [c for c in numbered.columns if c not in (*amount_cols, "n_lines")]
    items, before = [], F.lit(0)
    for a, col in zip(accounts, amount_cols):
        flag = posts(F.col(col), rules)
        items.append(F.struct(F.lit(a.gl_pos).alias("gl_pos"), F.lit(a.gl_code).alias("account"),
                              F.col(col).alias("amount"), flag.alias("_posts"), before.alias("_k")))
        before = before + flag.cast("int")
    lines = numbered.select(*keep, F.inline(F.array(*items))).where(F.col("_posts"))
    return lines.select(
        *[c for c in keep if c != "row_before"], "gl_pos", "account", "amount",
        rounded_cents(F.col("amount"), rules).alias("cents"),
        (F.col("row_before") + F.col("_k") + F.lit(1)).alias("line_seq"),
    ).withColumn("batch", F.expr(f"cast((line_seq - 1) div {n} as int)")).withColumn(
        "line_no", F.expr(f"cast((line_seq - 1) % {n} + 1 as int)")).withColumn(
        "serial", F.col("serial_before") + F.col("batch") + F.lit(1)).drop("serial_before")


def numbered_details(rows: DataFrame, rules: JournalRules | None = ENGINE,
                     accounts: Sequence[Account] = DEFAULT_ACCOUNTS,
                     partitions: int | None = None) -> DataFrame:
    """Detail lines with line_seq, batch, line_no and serial."""
    return explode_details(numbered_rows(rows, rules, accounts, partitions), rules, accounts)


def detail_journal_lines(details: DataFrame, rules: JournalRules | None = ENGINE, carry: Sequence[str] = ()) -> DataFrame:
    """Numbered details in journal columns, then the ``carry`` columns."""
    ref1 = by_rules(rules, lambda r: F.col("ic_code") if r.detail_ic_from_row else F.col("invoice_ic_code"))
    return details.select(
        "run_id", "serial", "line_no", F.lit("detail").alias("line_type"), "invoice_no",
        F.lit(DETAIL_POSTING_KEY).alias("posting_key"), F.col("account").cast("int").alias("account"),
        F.col("cents").alias("amount"), ref1.alias("ref_key_1"), F.col("cap_center_ref").alias("ref_key_2"),
        F.col("emp_no_ref").alias("ref_key_3"), "src_row", F.col("gl_pos").cast("int").alias("gl_pos"), *carry,
    )


def voucher_totals(details: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per voucher: serial, invoice, batch, detail count and exact total.

    ``carry`` names columns that are the same on all lines of a run.
    """
    return details.groupBy("run_id", "serial", "invoice_no", "batch", "invoice_ic_code", *carry).agg(
        F.count(F.lit(1)).alias("detail_count"),
        total_cents(-F.sum("cents")).alias("total"),
    )


def may_exceed(accounts: Sequence[Account]) -> Column:
    """True for rows with an amount so large that a voucher of such amounts could exceed a posted one."""
    limit = F.lit(float(10 ** 16 // MAX_LINES_PER_VOUCHER))
    large = [(F.col(f"amount_{a.gl_pos}") >= limit) | (F.col(f"amount_{a.gl_pos}") <= -limit) for a in accounts]
    return reduce(Column.__or__, large)


def oversized_vouchers(numbered: DataFrame, rules: JournalRules | None, accounts: Sequence[Account]) -> DataFrame:
    """Vouchers whose balancing amount no posted amount can hold, with their exact totals.

    Only runs with very large amounts are totalled, so there is mostly nothing to do.
    """
    runs = numbered.where(may_exceed(accounts)).select("run_id").distinct()
    details = explode_details(numbered.join(runs, "run_id", "left_semi"), rules, accounts)
    totals = details.groupBy("run_id", "serial", "invoice_no").agg(
        F.count(F.lit(1)).alias("detail_count"), (-F.sum("cents")).cast("decimal(28,2)").alias("total"))
    return totals.where(total_cents(F.col("total")).isNull())


def held_back_vouchers(billing_text: DataFrame, rules: JournalRules | None = ENGINE,
                       accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """The vouchers for which ``build_journal`` holds back their whole run."""
    rows = posting_rows(billing_text, rules, accounts)
    suspects = materialize(with_amounts(rows, rules, accounts).where(may_exceed(accounts)).select("run_id").distinct(), "suspects")
    numbered = materialize(numbered_rows(rows.join(suspects, "run_id", "left_semi"), rules, accounts), "numbered")
    return oversized_vouchers(numbered, rules, accounts)


def serials_of_invoices(invoices: DataFrame) -> DataFrame:
    """Serial of every voucher from the line count (``n_lines``) of every invoice alone."""
    counted = invoices.withColumn("n_batches", F.ceil(F.col("n_lines") / F.lit(DETAILS_PER_VOUCHER)).cast("int"))
    counted = exclusive_prefix_sum(counted.where("n_batches > 0"), ["run_id"], ["invoice_no"], "before", weight=F.col("n_batches"))
    batches = counted.select("run_id", "invoice_no", "before", F.explode(F.sequence(F.lit(0), F.col("n_batches") - 1)).alias("batch"))
    return batches.select("run_id", (F.col("before") + F.col("batch") + F.lit(1)).alias("serial"), "invoice_no", "batch")


def offset_journal_lines(totals: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One balancing line per voucher, in journal columns, then the ``carry`` columns."""
    return totals.select(
        "run_id", "serial", F.lit(0).alias("line_no"), F.lit("offset").alias("line_type"), "invoice_no",
        F.lit(OFFSET_POSTING_KEY).alias("posting_key"), F.lit(OFFSET_ACCOUNT).alias("account"),
        F.col("total").alias("amount"), F.col("invoice_ic_code").alias("ref_key_1"),
        F.lit(None).cast("string").alias("ref_key_2"), F.lit(None).cast("string").alias("ref_key_3"),
        F.lit(None).cast("long").alias("src_row"), F.lit(None).cast("int").alias("gl_pos"), *carry,
    )


def build_journal(billing_text: DataFrame, rules: JournalRules | None = ENGINE,
                  accounts: Sequence[Account] = DEFAULT_ACCOUNTS,
                  partitions: int | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """The journal of every run in ``billing_text`` under ``rules``.

    One row per line: per voucher an offset line (line_no 0) and its
    details (line_no 1..998). Runs without posting lines give no rows, nor do runs
    with a voucher whose total is too large to post: ``held_back_vouchers`` lists
    those, and all other runs post. With
    ``rules`` None every row follows its run's ``profile`` column, so runs of
    both rule sets are built in one pass. The
    numbered rows are written once to the shared folder, and both the detail
    lines and the voucher totals are read from that table. ``carry`` names
    columns of the run that every line keeps.
    """
    rows = posting_rows(billing_text, rules, accounts, carry)
    numbered = materialize(numbered_rows(rows, rules, accounts, partitions), "numbered")
    if not numbered.where(may_exceed(accounts)).isEmpty():
        held_back = materialize(oversized_vouchers(numbered, rules, accounts).select("run_id").distinct(), "held_back")
        numbered = numbered.join(held_back, "run_id", "left_anti")
    details = explode_details(numbered, rules, accounts)
    offsets = offset_journal_lines(voucher_totals(details, carry), carry)
    return detail_journal_lines(details, rules, carry).unionByName(offsets)
