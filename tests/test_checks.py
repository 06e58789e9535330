"""Checks of received journals: the DuckDB statements and hand-worked cases."""

from decimal import Decimal

import pytest
from helpers import duck, rows_of, sql_rows

from ledgerflow.operators.checks import balance_findings, file_verdicts, line_limit_findings, voucher_findings
from ledgerflow.plans import received


@pytest.mark.parametrize("query,sql", [
    (received.balance_check_query, received.BALANCE_FINDINGS_SQL),
    (received.line_limit_check_query, received.LINE_LIMIT_FINDINGS_SQL),
    (received.control_total_query, received.CONTROL_TOTALS_SQL),
    (received.journal_validation_query, received.FILE_VERDICTS_SQL),
    (received.invoice_summary_query, received.OFFSET_SUMMARY_SQL),
])
def test_received_checks_match_sql(spark, tables, query, sql):
    assert rows_of(query(spark, tables)) == sql_rows(duck(tables), sql)


UPLOAD_SCHEMA = "file_name string, sheet_row bigint, reference bigint, amount decimal(18,2)"


def voucher(file_name, reference, amounts, start):
    return [(file_name, start + i, reference, None if a is None else Decimal(a)) for i, a in enumerate(amounts)]


def test_hand_worked_findings(spark):
    rows = []
    rows += voucher("f", 1, ["10.05", "-10.00"], 4)                     # sums to 0.05: passes
    rows += voucher("f", 2, ["10.06", "-10.00"], 10)                    # 0.06: unbalanced
    rows += voucher("f", 3, ["-10.06", "10.00"], 20)                    # -0.06: unbalanced
    rows += voucher("f", 4, ["998.00"] + ["-1.00"] * 998, 30)           # 999 lines: passes
    rows += voucher("f", 5, ["999.00"] + ["-1.00"] * 999, 1100)         # 1,000 lines: too long
    rows += voucher("f", 6, ["999.06"] + ["-1.00"] * 999, 2200)         # both findings
    rows += voucher("f", 7, ["5.00", None, "-5.00"], 3300)              # null amount counts 0
    rows += [("f", 3400, None, None), ("f", 3401, None, None)]          # spacer rows only
    df = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    assert sorted((r.reference, str(r.difference)) for r in balance_findings(df).collect()) == [
        (2, "0.06"), (3, "-0.06"), (6, "0.06")]
    assert sorted((r.reference, r.line_count) for r in line_limit_findings(df).collect()) == [(5, 1000), (6, 1000)]
    verdict = file_verdicts(df).collect()[0]
    assert (verdict.vouchers, verdict.unbalanced, verdict.too_long, verdict.findings, verdict.passed) == (
        7, 3, 2, 5, False)
    assert verdict.row_count == len(rows)
    assert voucher_findings(df).count() == 4
