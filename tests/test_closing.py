"""Late runs, corrections, the posting trace and statuses in another letter case."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import rows_of
from ledgerflow.config import BILLING_VALUE_COLUMNS, GL_COLUMNS, SCRIPT_POSITIONS
from ledgerflow.operators.reports import connected_employee_groups, posting_trace, status_case_losses
from ledgerflow.plans import closing, journals, sheets
from ledgerflow.operators.accounts import DEFAULT_ACCOUNTS


def billing(spark, *rows):
    """Billing rows made up for the test: billable, billed and without amounts unless said otherwise."""
    usual = {"run_id": "R1", "workday_id": "W1", "classification": "Billable", "billed_status": "Billed", "invoice_no": "I1"}
    fields = ["run_id", "src_row", *BILLING_VALUE_COLUMNS]
    data = [tuple((usual | {"src_row": i} | row).get(f) for f in fields) for i, row in enumerate(rows, 1)]
    return spark.createDataFrame(data, "run_id string, src_row long, " + ", ".join(f"{c} string" for c in BILLING_VALUE_COLUMNS))


def test_statuses_in_another_case(spark):
    first, second = GL_COLUMNS[:2]
    found = status_case_losses(billing(
        spark, {"classification": "BILLABLE", first: "10.005", second: "-2"}, {"classification": " BILLABLE ", first: "0.009"},
        {"classification": "Non Billable", first: "5"}, {"billed_status": "bılled", first: "5"}, {first: "7"},
        {"billed_status": "billed", "workday_id": "nan", first: "5"}, {"billed_status": "billed", second: "tbd"}))
    assert {tuple(r) for r in found.collect()} == {
        ("R1", "BILLABLE", "Billed", 2, Decimal("12.01")), ("R1", "Billable", "billed", 1, Decimal("0.00"))}


def test_every_amount_is_explained(spark):
    first, second, third = GL_COLUMNS[:3]
    repeated = {"src_row": 9, first: "3", second: "tbd", third: "1e20"}
    found = posting_trace(billing(
        spark, repeated, repeated, {"src_row": 1, "workday_id": None, "classification": "x"},
        {"src_row": 2, "classification": "billable"}, {"src_row": 3, "billed_status": "Accruals"}))
    codes = {a.amount_column: a.gl_code for a in DEFAULT_ACCOUNTS}
    rows = found.collect()
    assert len(rows) == 30
    own = sorted((r.line_no, r.account, r.fate, r.posted) for r in rows if r.serial is not None)
    assert own == [(1, codes[first], "posted", Decimal("-3.00")), (2, codes[third], "too_large", Decimal("0.00")),
                   (3, codes[first], "posted", Decimal("-3.00")), (4, codes[third], "too_large", Decimal("0.00"))]
    others = {(r.src_row, r.fate) for r in rows if r.serial is None}
    assert others == {(9, "unparsable"), (9, "below_cent"), (1, "blank_id"), (2, "not_billable"), (3, "not_billed")}


def test_trace_matches_the_journal(spark, small_tables):
    from ledgerflow.plans.reports import posting_trace_query

    columns = ["run_id", "serial", "line_no", "account", "src_row"]
    traced = posting_trace_query(spark, small_tables).where("serial is not null").select(*columns, F.col("posted").alias("amount"))
    details = journals.journal_engine_query(spark, small_tables).where("line_type = 'detail'").select(*columns, "amount")
    assert rows_of(traced) == rows_of(details)


def test_identities_link_over_a_long_chain(spark):
    links = [{"workday_id": f"W{i + k:03}", "emp_no": f"E{i}"} for i in range(60) for k in (0, 1)]
    found = connected_employee_groups(billing(spark, *links, {"workday_id": "X", "emp_no": ""}, {"workday_id": "", "emp_no": "E1"}))
    assert {tuple(r) for r in found.collect()} == {(f"W{i:03}", "W000", 61) for i in range(61)} | {("X", "X", 1)}


def write_late_tables(spark, folder):
    """Two entities of one closed period, made up for the test; one resubmits late, the other first arrives late."""
    close = datetime(2026, 2, 3, 18)
    runs = [("A1", "A", "2026-01", 1, close), ("A2", "A", "2026-01", 2, datetime(2026, 3, 1)),
            ("B1", "B", "2026-01", 1, datetime(2026, 2, 4)), ("C1", "C", "2026-02", 1, datetime(2026, 6, 1))]
    kinds = "profile string, month_label string, month_end_date string, company_code int, currency string, doc_type string, cost_center string, profit_center string"
    spark.createDataFrame([(*r[:1], "table", *r[1:], *[None] * 8) for r in runs],
                          f"run_id string, source_kind string, entity string, period string, version int, received_at timestamp, {kinds}"
                          ).write.parquet(f"{folder}/billing_runs.parquet")
    spark.createDataFrame([("2026-01", close), ("2026-02", None)], "period string, closed_at timestamp").write.parquet(
        f"{folder}/period_closes.parquet")
    amount = GL_COLUMNS[0]
    billing(spark, {"run_id": "A1", amount: "10"}, {"run_id": "A2", amount: "12.5"}, {"run_id": "B1", amount: "4"},
            {"run_id": "C1", amount: "99"}).write.parquet(f"{folder}/billing_lines.parquet")


def test_late_runs_worked_by_hand(spark, small_tables, tmp_path):
    folder = str(tmp_path)
    write_late_tables(spark, folder)
    spark.read.parquet(f"{small_tables}/gl_accounts.parquet").write.parquet(f"{folder}/gl_accounts.parquet")
    account = DEFAULT_ACCOUNTS[0].gl_code
    impact = {tuple(r) for r in closing.late_run_impact_query(spark, folder).collect()}
    assert impact == {("2026-01", "INR", account, Decimal("-10.00"), Decimal("-16.50"), Decimal("-6.50"), 2),
                      ("2026-01", "INR", 500003, Decimal("10.00"), Decimal("16.50"), Decimal("6.50"), 2)}
    lines = {(r.run_id, r.kind, r.posting_key, r.account, str(r.amount))
             for r in closing.post_close_corrections_query(spark, folder).collect()}
    assert lines == {("A1", "reversal", "40", account, "10.00"), ("A1", "reversal", "50", 500003, "-10.00"),
                     ("A2", "posting", "50", account, "-12.50"), ("A2", "posting", "40", 500003, "12.50"),
                     ("B1", "posting", "50", account, "-4.00"), ("B1", "posting", "40", 500003, "4.00")}


def test_corrections_add_up_to_the_impact(spark, tables):
    impact = closing.late_run_impact_query(spark, tables)
    settings = spark.read.parquet(f"{tables}/billing_runs.parquet").select("run_id", F.coalesce("currency", F.lit("INR")).alias("currency"))
    sums = closing.post_close_corrections_query(spark, tables).join(settings.distinct(), "run_id").groupBy(
        "period", "currency", "account").agg(F.sum("amount").cast("decimal(18,2)").alias("change")).where("change != 0")
    assert rows_of(sums) == rows_of(impact.select("period", "currency", "account", "change"))


def test_script_fields_come_from_fixed_positions(spark):
    cells = [str(i) for i in range(91)]
    table = spark.createDataFrame([("R", 3, ["any"] * 91), ("R", 4, cells), ("N", 3, ["any"] * 90), ("N", 4, cells), ("M", 4, cells)],
                                  "run_id string, src_row long, cells array<string>")
    rows = sheets.script_billing(table, DEFAULT_ACCOUNTS).collect()
    assert len(rows) == 1 and len(rows[0]) == 2 + 21
    assert all(rows[0][name] == str(pos) for name, pos in SCRIPT_POSITIONS.items())
    assert [rows[0][a.amount_column] for a in DEFAULT_ACCOUNTS] == ["85", "86", "87", "88", "89", "90"]
