"""The close over all kinds of runs, its credits and gaps, and mended upload files."""

from collections import defaultdict
from decimal import Decimal
from pyspark.sql import functions as F

from ledgerflow.operators.reports import billing_gaps, overstated_invoices
from ledgerflow.operators.repair import mended_uploads
from ledgerflow.sources.tables import read_table


def test_credits(spark):
    rows = [("r", "1", -5.0, "-5.00"), ("r", "1", 7.0, "-7.00"), ("r", "1", -0.001, "0.00"), ("r", "2", 3.0, "-3.00"), ("s", "", -4.0, "-4.00")]
    details = spark.createDataFrame([(r, i, a, Decimal(c)) for r, i, a, c in rows], "run_id string, invoice_no string, amount double, cents decimal(18,2)")
    found = {(r.run_id, r.invoice_no): tuple(map(str, r[2:])) for r in overstated_invoices(details, ["run_id", "invoice_no"]).collect()}
    assert found == {("r", "1"): ("1", "5.00", "12.00", "2.00"), ("s", ""): ("1", "4.00", "4.00", "-4.00")}


def test_gaps(spark):
    """Made-up months: A misses three with two rows, then one; B bills in succession; C has rows but no later billing."""
    billed = [("A", "2025-11"), ("A", "2025-11"), ("A", "2026-03"), ("A", "2026-05"), ("B", "2025-12"), ("B", "2026-01"), ("C", "2025-07"), ("A", "?")]
    submitted = billed + [("A", "2025-12"), ("A", "2026-02"), ("A", "2025-10"), ("A", "2026-06"), ("C", "2025-09")]
    tables = [spark.createDataFrame(rows, "workday_id string, period string") for rows in (billed, submitted)]
    assert sorted(map(tuple, billing_gaps(*tables).collect())) == [("A", "2025-11", "2026-03", 3, 2), ("A", "2026-03", "2026-05", 1, 0)]


def test_mended_uploads(spark, tables):
    uploads = read_table(spark, tables, "journal_uploads")
    # A made-up voucher with 2,000 details and no amount on its offset line.
    long = spark.range(4, 2005).select(
        F.lit("long").alias("file_name"), F.col("id").alias("sheet_row"), F.lit(7).cast("long").alias("reference"),
        F.when(F.col("id") == 4, "40").otherwise("50").alias("posting_key"), F.when(F.col("id") > 4, -F.col("id")).cast("decimal(18,2)").alias("amount"))
    uploads = uploads.unionByName(long, allowMissingColumns=True)
    rows = {(r.file_name, r.sheet_row): r for r in uploads.collect() if r.reference is not None}
    vouchers = defaultdict(list)
    for _, row in sorted(rows.items()):
        vouchers[row.file_name, row.reference].append(row)
    expected, last = [], defaultdict(int)
    for (file, reference), lines in sorted(vouchers.items()):
        offsets, details = ([r for r in lines if r.posting_key == key] for key in ("40", "50"))
        if len(offsets) != 1 or not details or len(lines) != len(details) + 1 or any(r.amount is None for r in details):
            continue
        parts = [details[i:i + 998] for i in range(0, len(details), 998)]
        change = "split" if len(parts) > 1 else "none" if offsets[0].amount == -sum(r.amount for r in details) else "offset"
        for part in parts:
            last[file] += 1
            amounts = [-sum(r.amount for r in part), *(r.amount for r in part)]
            expected += [(file, last[file], i, reference, r.sheet_row, change, r.item_text, str(amount))
                         for i, (r, amount) in enumerate(zip([offsets[0], *part], amounts))]
    found = mended_uploads(uploads).collect()
    assert {"split", "offset", "none"} == {r.change for r in found}
    assert sorted((r.file_name, r.reference, r.line_no, r.source_reference, r.source_row, r.change, r.item_text, str(r.amount))
                  for r in found) == sorted(expected)
