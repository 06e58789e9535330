"""Amounts near and beyond the largest posted amount, on made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import BILLING_VALUE_COLUMNS, ENGINE, SCRIPT
from ledgerflow.operators.checks import balance_findings
from ledgerflow.operators.reports import account_reconciliation, invoice_totals, rule_differences
from ledgerflow.operators.vouchers import (
    account_lines, build_journal, detail_candidates, held_back_vouchers, posting_rows, posts, rounded_cents)


@pytest.fixture(scope="module")
def billing(spark):
    """Run big has one voucher of 1.8e16; odd has one unpostable amount; fine is an everyday run."""
    amounts = [("big", "1", "9e15"), ("big", "1", "9e15"), ("big", "2", "5"), ("odd", "1", "1e20"), ("odd", "1", "2.50"),
               ("fine", "1", "10.005"), ("edge", "1", "-4e15"), ("edge", "1", "4e15")]
    base = {"workday_id": "W", "classification": "Billable", "billed_status": "Billed"}
    rows = [(run, i, *({**base, "invoice_no": invoice, "gl_742234": amount}.get(c) for c in BILLING_VALUE_COLUMNS))
            for i, (run, invoice, amount) in enumerate(amounts)]
    return spark.createDataFrame(rows, "run_id string, src_row long, " + ", ".join(f"{c} string" for c in BILLING_VALUE_COLUMNS))


@pytest.mark.parametrize("rules, details", [(ENGINE, 1), (SCRIPT, 6)])
def test_only_the_run_with_the_large_total_is_held_back(billing, rules, details):
    journal = build_journal(billing, rules).collect()
    offsets = {(r.run_id, r.invoice_no): r.amount for r in journal if r.line_type == "offset"}
    assert offsets == {("odd", "1"): Decimal("2.50"), ("fine", "1"): Decimal("10.01"),
                       ("edge", "1"): Decimal("8000000000000000.00")}
    assert sum(r.run_id == "fine" for r in journal) == details + 1
    held = held_back_vouchers(billing, rules).collect()
    assert [(r.run_id, r.serial, r.invoice_no, r.total) for r in held] == [("big", 1, "1", Decimal("18000000000000000.00"))]


def test_reports_go_on(billing):
    rows = posting_rows(billing)
    totals = {(r.run_id, r.invoice_no): r.total for r in invoice_totals(detail_candidates(rows)).collect()}
    assert totals["big", "1"] == Decimal("1.8e16") and totals["fine", "1"] == Decimal("10.01")
    assert rule_differences(billing).count() == 0
    amount = F.col("amount")
    lines = account_lines(rows).withColumns({"posted": posts(amount, ENGINE), "cents": rounded_cents(amount, ENGINE)})
    found = {r.run_id: r for r in account_reconciliation(lines).where("account = 742234").collect()}
    assert (found["odd"].oversized_lines, found["odd"].posted_total, found["odd"].billed_amount) == (1, Decimal("2.50"), Decimal("2.5"))
    assert found["big"].posted_total is None and found["fine"].rounding_gap == Decimal("0.005")


def test_a_received_voucher_beyond_any_amount_is_unbalanced(spark):
    largest = Decimal("9999999999999999.99")
    uploads = spark.createDataFrame([("f", 1, largest), ("f", 1, largest), ("f", 2, largest), ("f", 2, -largest)],
                                    "file_name string, reference long, amount decimal(18,2)")
    assert [(r.reference, r.difference) for r in balance_findings(uploads).collect()] == [(1, None)]
