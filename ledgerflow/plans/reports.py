"""Report queries over billing runs and the lines they post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import ENGINE
from ledgerflow.functions.amounts import total_cents
from ledgerflow.operators import reports
from ledgerflow.operators.accounts import accounts_from_table
from ledgerflow.operators.billing import clean_billing, keep_condition
from ledgerflow.operators.runs import latest_runs, table_runs
from ledgerflow.operators.vouchers import detail_candidates, posting_rows
from ledgerflow.plans.journals import monthly_close_runs
from ledgerflow.sources.tables import read_billing_lines, read_billing_runs, read_gl_accounts


def _accounts(spark: SparkSession, tables_dir: str):
    return accounts_from_table(read_gl_accounts(spark, tables_dir))


def details_for(spark: SparkSession, tables_dir: str, rules=ENGINE, billing: DataFrame | None = None,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Posted detail lines (cents, not numbered) of every run under one rule set."""
    billing = billing if billing is not None else read_billing_lines(spark, tables_dir)
    accounts = _accounts(spark, tables_dir)
    return detail_candidates(posting_rows(billing, rules, accounts, carry), rules, accounts)


def close_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail lines of the month-end journal: each chosen run under its own profile."""
    chosen = monthly_close_runs(spark, tables_dir).select("run_id", "entity", "period", "profile")
    rows = read_billing_lines(spark, tables_dir).join(chosen, "run_id")
    return details_for(spark, tables_dir, None, rows, carry=("entity", "period"))


def amount_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of posted detail amounts per GL account."""
    return reports.detail_quantiles(details_for(spark, tables_dir))


def approx_distinct_employees_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employees billed per entity and period (latest table run)."""
    latest = latest_runs(table_runs(read_billing_runs(spark, tables_dir))).select("run_id", "entity", "period")
    clean = clean_billing(read_billing_lines(spark, tables_dir), ["workday_id", "classification", "billed_status"])
    rows = clean.where(keep_condition(ENGINE)).join(latest, "run_id")
    return reports.distinct_employees(rows, ["entity", "period"])


def top_invoices_by_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices holding at least 1% of all detail lines."""
    return reports.invoice_line_shares(details_for(spark, tables_dir))


def ic_code_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose kept rows carry more than one IC code."""
    rows = posting_rows(read_billing_lines(spark, tables_dir), ENGINE, _accounts(spark, tables_dir))
    return reports.ic_code_conflicts(rows)


def duplicate_charges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges that appear more than once within a run."""
    return reports.duplicate_charges(read_billing_lines(spark, tables_dir))


def unparsable_amounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct amount texts that silently count as zero, per run and account."""
    accounts = _accounts(spark, tables_dir)
    rows = posting_rows(read_billing_lines(spark, tables_dir), ENGINE, accounts)
    return reports.unparsable_amount_texts(rows, accounts)


def oversized_amounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct amount texts that post as zero because a posted amount cannot hold them, per run and account."""
    accounts = _accounts(spark, tables_dir)
    rows = posting_rows(read_billing_lines(spark, tables_dir), ENGINE, accounts)
    return reports.oversized_amount_texts(rows, accounts)


def total_billable_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows whose six amounts do not add up to the stated billable total."""
    accounts = _accounts(spark, tables_dir)
    columns = ["workday_id", "classification", "billed_status", "total_billable", *[a.amount_column for a in accounts]]
    clean = clean_billing(read_billing_lines(spark, tables_dir), columns)
    return reports.billable_total_mismatches(clean.where(keep_condition(ENGINE)), accounts)


def voucher_size_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: how many vouchers it needs and how full they are."""
    return reports.voucher_size_profile(details_for(spark, tables_dir))


def profile_diff_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: where the engine and script rules post different totals."""
    return reports.rule_differences(read_billing_lines(spark, tables_dir), _accounts(spark, tables_dir))


def resubmission_diff_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: how the latest submission changes totals against the one before."""
    runs = table_runs(read_billing_runs(spark, tables_dir))
    pairs = reports.latest_and_previous(runs)
    involved = pairs.select(F.col("latest_run").alias("run_id")).union(pairs.select(F.col("previous_run")))
    billing = read_billing_lines(spark, tables_dir).join(involved, "run_id", "left_semi")
    totals = reports.invoice_totals(details_for(spark, tables_dir, ENGINE, billing))
    latest = pairs.join(totals.withColumnRenamed("run_id", "latest_run"), "latest_run").select(
        "entity", "period", "invoice_no", "total")
    previous = pairs.join(totals.withColumnRenamed("run_id", "previous_run"), "previous_run").select(
        "entity", "period", "invoice_no", "total")
    keys = ["entity", "period", "invoice_no"]
    both = reports.compare_totals(latest, previous, keys, "latest_total", "previous_total")
    both = both.join(pairs, ["entity", "period"])
    amounts = {"latest_total": F.col("latest_total"), "previous_total": F.col("previous_total"),
               "change": F.col("latest_total") - F.col("previous_total")}
    return both.select("entity", "period", "invoice_no", "latest_run", "previous_run",
                       *[total_cents(amount).alias(name) for name, amount in amounts.items()])


def _close_totals(spark: SparkSession, tables_dir: str, keys: list) -> DataFrame:
    details = close_details(spark, tables_dir)
    return details.groupBy(*keys).agg(
        total_cents(F.sum("cents")).alias("amount_total"), F.count(F.lit(1)).alias("detail_lines"))


def gl_account_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end detail postings per period, entity and GL account."""
    out = _close_totals(spark, tables_dir, ["period", "entity", F.col("account").cast("int").alias("account")])
    return out


def cost_by_capability_center_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end detail postings per period, capability-centre reference and account."""
    return _close_totals(spark, tables_dir, ["period", F.col("cap_center_ref").alias("ref_key_2"),
                                             F.col("account").cast("int").alias("account")])


def employee_period_costs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's posted cost per period and GL account at month end."""
    return _close_totals(spark, tables_dir, ["period", "workday_id", F.col("account").cast("int").alias("account")])


def employee_identity_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids linked through shared employee numbers, across all runs."""
    return reports.connected_employee_groups(read_billing_lines(spark, tables_dir))


def status_case_losses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed charges lost to the letter case of a status, per run and spelling."""
    return reports.status_case_losses(read_billing_lines(spark, tables_dir), _accounts(spark, tables_dir))


def posting_trace_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every billed amount with its journal line, or the reason why it has none."""
    return reports.posting_trace(read_billing_lines(spark, tables_dir), _accounts(spark, tables_dir))


def journal_reconciliation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and GL account under the engine rules: billed versus posted amounts.

    Billed lines are all account lines of kept rows; posted lines are those
    of at least one cent. The posted total is the exact sum of the details,
    the billed amount the unrounded sum of the same lines, and the gap
    between them is rounding alone.
    """
    from ledgerflow.operators.vouchers import account_lines, posts, rounded_cents

    accounts = _accounts(spark, tables_dir)
    rows = posting_rows(read_billing_lines(spark, tables_dir), ENGINE, accounts)
    lines = account_lines(rows, accounts).withColumn("posted", posts(F.col("amount"), ENGINE))
    lines = lines.withColumn("cents", F.when(F.col("posted"), rounded_cents(F.col("amount"), ENGINE)))
    return reports.account_reconciliation(lines)
