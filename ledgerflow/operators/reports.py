"""Reports over billing rows and posted lines.

Totals per invoice, account, period or employee only need the posted detail
amounts, not their voucher numbers, so these reports aggregate detail lines
directly (partial aggregation before every shuffle) and never rank lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import BILLING_VALUE_COLUMNS, DETAILS_PER_VOUCHER, ENGINE, SCRIPT, JournalRules
from ledgerflow.functions import coerce_amount, is_parsable_amount
from ledgerflow.functions.amounts import CENTS, is_too_large, total_cents
from ledgerflow.operators.accounts import DEFAULT_ACCOUNTS, Account
from ledgerflow.operators.billing import clean_billing, keep_condition
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.vouchers import invoice_ic_codes, numbered_details, posting_rows, posts, rounded_cents
from ledgerflow.session import materialize

# Relative standard error of the distinct-count sketch (0.4%: five standard
# errors inside a 2% tolerance).
DISTINCT_RSD = 0.004
# Rank accuracy of the quantile sketch: 1/10000 of n, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def invoice_totals(details: DataFrame, keys: Sequence[str] = ("run_id", "invoice_no")) -> DataFrame:
    """Sum of the offsets of every invoice: the absolute sum of its detail cents, of any size."""
    return details.groupBy(*keys).agg((-F.sum("cents")).alias("total"))


def rule_differences(billing_text: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Invoices whose offset totals differ between the engine and the script rules.

    Both totals come from one pass over the rows; a rule set that keeps no row
    of an invoice posts 0.00. A total too large for a posted amount is null.
    """
    clean = clean_billing(billing_text, ["workday_id", "classification", "billed_status", "invoice_no",
                                         *[a.amount_column for a in accounts]])
    rows = clean.select("run_id", "invoice_no", keep_condition(ENGINE).alias("engine"), keep_condition(SCRIPT).alias("script"),
                        *[coerce_amount(a.amount_column).alias(a.amount_column) for a in accounts])

    def total(rules: JournalRules) -> Column:
        zero = F.lit(0).cast(CENTS)
        sums = [F.sum(F.when(F.col(rules.name) & posts(F.col(a.amount_column), rules), rounded_cents(F.col(a.amount_column), rules))
                      .otherwise(zero)) for a in accounts]
        return -sum(sums[1:], sums[0])

    totals = rows.where("engine or script").groupBy("run_id", "invoice_no").agg(
        total(ENGINE).alias("engine_total"), total(SCRIPT).alias("script_total"))
    differing = totals.withColumn("difference", F.col("engine_total") - F.col("script_total")).where("difference != 0")
    return differing.select("run_id", "invoice_no", *[total_cents(F.col(c)).alias(c) for c in ("engine_total", "script_total", "difference")])


def detail_quantiles(details: DataFrame) -> DataFrame:
    """Per account: p50, p90 and p99 of the absolute detail amount."""
    q = F.percentile_approx(F.abs("cents"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = details.groupBy(F.col("account").cast("int").alias("account")).agg(q.alias("q"))
    return out.select("account", *[F.col("q")[i].cast(CENTS).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def distinct_employees(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimated distinct clean employee ids per key (HyperLogLog++)."""
    return rows.groupBy(*keys).agg(
        F.approx_count_distinct("workday_id", DISTINCT_RSD).cast("double").alias("employees"))


def invoice_line_shares(details: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Invoices holding at least ``min_share`` of all detail lines.

    Counts are exact (partial aggregation per invoice) and written once; the
    total is one scalar summed from them.
    """
    counts = materialize(details.groupBy("run_id", "invoice_no").agg(F.count(F.lit(1)).alias("n")), "invoice_lines")
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return counts.select("run_id", "invoice_no", F.lit(0.0).alias("share")).where(F.lit(False))
    shares = counts.select("run_id", "invoice_no", (F.col("n") / F.lit(float(total))).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def ic_code_conflicts(rows: DataFrame) -> DataFrame:
    """Invoices whose kept rows carry two or more IC codes, with the chosen one."""
    codes = rows.groupBy("run_id", "invoice_no").agg(
        F.array_sort(F.collect_set("ic_code")).alias("codes"), F.count(F.lit(1)).alias("n_rows"))
    chosen = invoice_ic_codes(rows).withColumnRenamed("invoice_ic_code", "chosen")
    return codes.where(F.size("codes") >= 2).join(chosen, ["run_id", "invoice_no"]).select(
        "run_id", "invoice_no", "codes", "chosen", "n_rows")


def duplicate_charges(billing_text: DataFrame) -> DataFrame:
    """Kept rows of a run that agree on every clean value: charges posted twice.

    Rows are first counted by a hash of their values, so only those that may
    have a copy are grouped by the values themselves.
    """
    clean = clean_billing(billing_text)
    rows = clean.where(keep_condition(ENGINE))
    values = [c for c in BILLING_VALUE_COLUMNS if c in rows.columns]
    rows = rows.withColumn("charge", F.xxhash64(*values))
    copied = rows.groupBy("run_id", "charge").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run_id", "charge")
    groups = rows.join(copied, ["run_id", "charge"], "left_semi").groupBy("run_id", *values).agg(
        F.min("src_row").alias("first_src_row"), F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("src_row")).alias("src_rows"))
    return groups.where(F.col("n_rows") >= 2).select(
        "run_id", "first_src_row", "workday_id", "invoice_no", "n_rows", "src_rows")


def _amount_texts(rows: DataFrame, accounts: Sequence[Account], chosen: Callable[[Column], Column]) -> DataFrame:
    items = [F.struct(F.lit(a.gl_code).alias("account"), F.col(a.amount_column).alias("clean_text"))
             for a in accounts]
    cells = rows.select("run_id", F.inline(F.array(*items)))
    return cells.where(chosen(F.col("clean_text"))).groupBy(
        "run_id", F.col("account").cast("int").alias("account"), "clean_text").agg(F.count(F.lit(1)).alias("occurrences"))


def unparsable_amount_texts(rows: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Distinct non-empty amount texts that do not parse, per run and account."""
    return _amount_texts(rows, accounts, lambda text: (text != F.lit("")) & ~is_parsable_amount(text))


def oversized_amount_texts(rows: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Distinct amount texts that parse but are too large to post, per run and account."""
    return _amount_texts(rows, accounts, lambda text: is_too_large(coerce_amount(text)))


def billable_total_mismatches(rows: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Kept rows whose six amounts do not add up to the stated billable total."""
    terms = [coerce_amount(a.amount_column) for a in accounts]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    out = rows.select("run_id", "src_row", total.alias("amount_sum"),
                      coerce_amount("total_billable").alias("total_billable"))
    out = out.withColumn("difference", F.col("amount_sum") - F.col("total_billable"))
    return out.where(F.abs("difference") >= F.lit(0.01))


def voucher_size_profile(details: DataFrame) -> DataFrame:
    """Per run: vouchers, full vouchers, smallest and largest voucher, lines.

    Derived from per-invoice line counts: an invoice of n lines makes
    n div 998 full vouchers and one of n mod 998 lines when that is not 0.
    """
    n = DETAILS_PER_VOUCHER
    inv = details.groupBy("run_id", "invoice_no").agg(F.count(F.lit(1)).alias("n"))
    rest = F.col("n") % F.lit(n)
    inv = inv.select(
        "run_id", "n",
        F.floor(F.col("n") / F.lit(n)).cast("long").alias("full"),
        F.when(rest > 0, F.lit(1)).otherwise(F.lit(0)).alias("partial"),
        F.when(rest > 0, rest).otherwise(F.lit(n)).alias("smallest"),
        F.when(F.col("n") >= F.lit(n), F.lit(n)).otherwise(F.col("n")).alias("largest"),
    )
    out = inv.groupBy("run_id").agg(
        (F.sum("full") + F.sum("partial")).cast("long").alias("vouchers"),
        F.sum("full").cast("long").alias("full_vouchers"),
        F.min("smallest").cast("long").alias("min_lines"),
        F.max("largest").cast("long").alias("max_lines"),
        F.sum("n").cast("long").alias("detail_lines"),
    )
    return out


def latest_and_previous(runs: DataFrame) -> DataFrame:
    """Per (entity, period) with two or more runs: the highest version and the next."""
    w = Window.partitionBy("entity", "period").orderBy(F.col("version").desc(), F.col("received_at").desc(),
                                                       F.col("run_id").desc())
    ranked = runs.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= 2)
    return ranked.groupBy("entity", "period").agg(
        F.max(F.when(F.col("_k") == 1, F.col("run_id"))).alias("latest_run"),
        F.max(F.when(F.col("_k") == 2, F.col("run_id"))).alias("previous_run"),
    ).where(F.col("previous_run").isNotNull())


def compare_totals(left: DataFrame, right: DataFrame, keys: Sequence[str], left_name: str,
                   right_name: str) -> DataFrame:
    """Full outer join of two total tables on ``keys``; absent totals are 0.00."""
    zero = F.lit(0).cast(CENTS)
    joined = left.withColumnRenamed("total", left_name).join(
        right.withColumnRenamed("total", right_name), list(keys), "full_outer")
    return joined.select(*keys, F.coalesce(left_name, zero).alias(left_name),
                         F.coalesce(right_name, zero).alias(right_name))


def connected_employee_groups(billing_text: DataFrame) -> DataFrame:
    """Components of the graph linking employee ids through shared employee numbers.

    Every id of a number is linked with the smallest id of that number, so a
    number that very many ids share gives one link for each of them.
    """
    clean = clean_billing(billing_text, ["workday_id", "emp_no"]).where(F.col("workday_id") != F.lit(""))
    pairs = materialize(clean.select("workday_id", "emp_no").distinct(), "identities")
    numbered = pairs.where(F.col("emp_no") != F.lit(""))
    lowest = numbered.groupBy("emp_no").agg(F.min("workday_id").alias("lowest"))
    groups = connected_components(numbered.join(lowest, "emp_no"), "workday_id", "lowest")
    labels = pairs.select("workday_id").distinct().join(
        groups.withColumnRenamed("node", "workday_id"), "workday_id", "left").select(
        "workday_id", F.coalesce("component", "workday_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("workday_id", "group_id", "group_size")


def status_case_losses(billing_text: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Charges that miss the journal only because a status is written in another letter case.

    Per run and pair of statuses: the rows, and what they would add to the
    run's offset lines under the engine rules.
    """
    clean = clean_billing(billing_text, ["workday_id", "classification", "billed_status", *[a.amount_column for a in accounts]])

    def in_lower_case(name: str) -> Column:
        return F.translate(name, ascii_uppercase, ascii_lowercase)

    lost = clean.where((F.col("workday_id") != F.lit("")) & ~keep_condition(ENGINE)
                       & (in_lower_case("classification") == F.lit("billable"))
                       & (in_lower_case("billed_status") == F.lit("billed")))
    zero = F.lit(0).cast(CENTS)
    sizes = [F.sum(F.when(posts(coerce_amount(a.amount_column), ENGINE), F.abs(rounded_cents(coerce_amount(a.amount_column), ENGINE)))
                   .otherwise(zero)) for a in accounts]
    return lost.groupBy("run_id", "classification", "billed_status").agg(
        F.count(F.lit(1)).alias("n_rows"), total_cents(sum(sizes[1:], sizes[0])).alias("amount"))


def posting_trace(billing_text: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """Every amount of every billing row with the journal line that posts it, or why none does.

    Lines come from the engine numbering itself, so each copy of a repeated
    row keeps its own. All other amounts are explained from the clean row.
    """
    lines = numbered_details(posting_rows(billing_text, ENGINE, accounts), ENGINE, accounts)
    posted = lines.select(
        "run_id", "src_row", F.col("account").cast("int").alias("account"), F.col("amount").alias("stated"),
        F.when(is_too_large(F.col("amount")), F.lit("too_large")).otherwise(F.lit("posted")).alias("fate"),
        F.col("serial").cast("long").alias("serial"), F.col("line_no").cast("int").alias("line_no"),
        F.col("cents").cast(CENTS).alias("posted"))
    clean = clean_billing(billing_text, ["workday_id", "classification", "billed_status", *[a.amount_column for a in accounts]])
    why = (F.when(F.col("workday_id") == F.lit(""), F.lit("blank_id"))
           .when(F.col("classification") != F.lit("Billable"), F.lit("not_billable"))
           .when(F.col("billed_status") != F.lit("Billed"), F.lit("not_billed")))
    cells = clean.select("run_id", "src_row", why.alias("why"), F.inline(F.array(*[
        F.struct(F.lit(a.gl_code).cast("int").alias("account"), F.col(a.amount_column).alias("text")) for a in accounts])))
    cells = cells.withColumn("stated", coerce_amount("text")).where(F.col("why").isNotNull() | ~posts(F.col("stated"), ENGINE))
    unparsable = (F.col("text") != F.lit("")) & ~is_parsable_amount("text")
    unposted = cells.select(
        "run_id", "src_row", "account", "stated",
        F.coalesce("why", F.when(unparsable, F.lit("unparsable")).otherwise(F.lit("below_cent"))).alias("fate"),
        F.lit(None).cast("long").alias("serial"), F.lit(None).cast("int").alias("line_no"), F.lit(None).cast(CENTS).alias("posted"))
    return posted.unionByName(unposted)


# Unrounded amounts are summed exactly as decimals with six places, taken from
# each amount's shortest decimal form, so the sum does not depend on order.
BILLED = "decimal(24,6)"


def account_reconciliation(lines: DataFrame) -> DataFrame:
    """Per run and account: billed lines and amounts of the kept rows against
    what was posted, so that nothing is lost between billing and journal.

    ``lines`` are the account lines of kept rows (posting or not) with
    ``posted`` and, for posted lines, ``cents``. Amounts too large to post, which
    post 0.00, are counted in ``oversized_lines`` and left out of the totals. A
    total that its column can't hold is null.
    """
    fits = F.col("posted") & ~is_too_large(F.col("amount"))
    return lines.groupBy("run_id", F.col("account").cast("int").alias("account")).agg(
        F.count(F.lit(1)).alias("billed_lines"),
        F.count_if("posted").alias("posted_lines"),
        F.count_if(~F.col("posted") & (F.col("amount") != 0)).alias("skipped_lines"),
        F.count_if(F.col("posted") & is_too_large(F.col("amount"))).alias("oversized_lines"),
        F.sum(F.when(fits, F.abs("amount").cast(BILLED))).try_cast(BILLED).alias("billed_amount"),
        total_cents(-F.sum(F.when(fits, F.col("cents")))).alias("posted_total"),
    ).withColumn("rounding_gap", (F.col("posted_total") - F.col("billed_amount")).try_cast(BILLED))


def overstated_invoices(details: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Invoices with credits: billed amounts below zero that are posted like charges.

    ``net_total`` is what the invoice would come to if its credits lowered it.
    """
    credit = (F.col("amount") < 0) & (F.col("cents") != 0)
    totals = details.groupBy(*keys).agg(
        F.count_if(credit).alias("credit_lines"), (-F.sum(F.when(credit, F.col("cents")))).alias("credit_total"),
        (-F.sum("cents")).alias("posted_total"))
    return totals.where("credit_lines > 0").withColumn("net_total", F.col("posted_total") - 2 * F.col("credit_total"))


def billing_gaps(details: DataFrame, submitted: DataFrame) -> DataFrame:
    """Months without billing between two billed months of an employee.

    ``details`` are the posted lines and ``submitted`` all rows, both with
    ``workday_id`` and ``period`` (YYYY-MM; others are ignored). An employee has one
    row a month after the first aggregation, so the windows are short.
    """
    months = details.select("workday_id", "period", F.lit(1).alias("billed"), F.lit(0).alias("rows")).union(
        submitted.select("workday_id", "period", F.lit(0), F.lit(1)))
    months = months.where(F.col("period").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")).groupBy("workday_id", "period").agg(
        F.max("billed").alias("billed"), F.sum("rows").alias("rows"))
    by_month = Window.partitionBy("workday_id").orderBy("period")
    # A billed month and the months up to the next one form a stretch.
    stretches = months.withColumn("stretch", F.sum("billed").over(by_month)).where("stretch > 0").groupBy("workday_id", "stretch").agg(
        F.min("period").alias("last_billed"), F.sum(F.when(F.col("billed") == 0, F.col("rows")).otherwise(0)).alias("unposted_rows"))
    following = F.lead("last_billed").over(Window.partitionBy("workday_id").orderBy("stretch"))

    def month_number(period: str) -> Column:
        return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")

    missing = month_number("next_billed") - month_number("last_billed") - 1
    return stretches.withColumn("next_billed", following).withColumn("months_missing", missing).where("months_missing > 0").select(
        "workday_id", "last_billed", "next_billed", "months_missing", F.col("unposted_rows").cast("long").alias("unposted_rows"))
