"""Reports checked against brute-force computations over the built journals."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import ENGINE, SCRIPT
from ledgerflow.operators.billing import clean_billing, keep_condition
from ledgerflow.operators.checks import empty_runs
from ledgerflow.operators.vouchers import build_journal
from ledgerflow.plans import reports, runs
from ledgerflow.plans.journals import journal_for
from ledgerflow.session import materialize
from ledgerflow.sources.tables import billing_as_text, read_billing_lines, read_billing_runs


@pytest.fixture(scope="module")
def engine_journal(spark, tables):
    return materialize(journal_for(spark, tables, ENGINE), "journal")


def test_quantiles_within_rank_tolerance(spark, tables, engine_journal):
    details = engine_journal.where("line_type = 'detail'").select("account", F.abs("amount").alias("a"))
    values = defaultdict(list)
    for r in details.collect():
        values[r.account].append(r.a)
    got = {r.account: r for r in reports.amount_quantiles_query(spark, tables).collect()}
    assert set(got) == set(values)
    for account, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = getattr(got[account], name)
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - rank) for k in ranks) <= 0.01 * n


def test_distinct_employees_within_two_percent(spark, tables):
    got = {(r.entity, r.period): r.employees for r in reports.approx_distinct_employees_query(spark, tables).collect()}
    latest = {}
    for r in read_billing_runs(spark, tables).where("source_kind = 'table'").collect():
        key = (r.entity, r.period)
        if key not in latest or r.version > latest[key][0]:
            latest[key] = (r.version, r.run_id)
    clean = clean_billing(read_billing_lines(spark, tables), ["workday_id", "classification", "billed_status"])
    kept = clean.where(keep_condition(ENGINE)).groupBy("run_id").agg(F.countDistinct("workday_id").alias("n"))
    exact = {r.run_id: r.n for r in kept.collect()}
    expected = {k: exact[v[1]] for k, v in latest.items() if v[1] in exact}
    assert set(got) == set(expected)
    for key, n in expected.items():
        assert abs(got[key] - n) <= 0.02 * n


def test_top_invoice_shares(spark, tables, engine_journal):
    counts = engine_journal.where("line_type = 'detail'").groupBy("run_id", "invoice_no").count().collect()
    total = sum(r["count"] for r in counts)
    expected = {(r.run_id, r.invoice_no): r["count"] / total for r in counts if r["count"] / total >= 0.01}
    got = {(r.run_id, r.invoice_no): r.share for r in reports.top_invoices_by_lines_query(spark, tables).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) <= 0.001 for k in got)


def test_identity_groups_match_union_find(spark, tables):
    clean = clean_billing(read_billing_lines(spark, tables), ["workday_id", "emp_no"]).select(
        "workday_id", "emp_no").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in clean:
        if r.workday_id:
            find(("w", r.workday_id))
            if r.emp_no:
                parent[find(("w", r.workday_id))] = find(("e", r.emp_no))
    members = defaultdict(list)
    for node in list(parent):
        if node[0] == "w":
            members[find(node)].append(node[1])
    expected = {}
    for ids in members.values():
        for i in ids:
            expected[i] = (min(ids), len(ids))
    got = {r.workday_id: (r.group_id, r.group_size) for r in reports.employee_identity_groups_query(
        spark, tables).collect()}
    assert got == expected


def test_counts_agree_with_the_journal(spark, tables, engine_journal):
    per_run = {r.run_id: r for r in engine_journal.groupBy("run_id").agg(
        F.count_if(F.col("line_type") == "detail").alias("details"),
        F.count_if(F.col("line_type") == "offset").alias("vouchers")).collect()}
    stages = {r.run_id: r for r in runs.stage_counts_query(spark, tables).collect()}
    for run_id, s in stages.items():
        assert s.rows_loaded == s.rows_blank_id + s.rows_filtered + s.rows_kept
        j = per_run.get(run_id)
        assert s.detail_lines == (j.details if j else 0) and s.vouchers == (j.vouchers if j else 0)
        assert s.journal_rows == s.detail_lines + 2 * s.vouchers
    sizes = engine_journal.where("line_type = 'detail'").groupBy("run_id", "serial").count()
    expected = {r.run_id: (r.v, r.full, r.lo, r.hi, r.n) for r in sizes.groupBy("run_id").agg(
        F.count("*").alias("v"), F.count_if(F.col("count") == 998).alias("full"), F.min("count").alias("lo"),
        F.max("count").alias("hi"), F.sum("count").alias("n")).collect()}
    got = {r.run_id: (r.vouchers, r.full_vouchers, r.min_lines, r.max_lines, r.detail_lines)
           for r in reports.voucher_size_profile_query(spark, tables).collect()}
    assert got == expected


def test_profile_and_resubmission_totals(spark, tables, engine_journal):
    script = build_journal(read_billing_lines(spark, tables), SCRIPT)

    def totals(journal):
        rows = journal.where("line_type = 'offset'").groupBy("run_id", "invoice_no").agg(F.sum("amount").alias("t"))
        return {(r.run_id, r.invoice_no): r.t for r in rows.collect()}

    e, s = totals(engine_journal), totals(script)
    expected = {}
    for key in set(e) | set(s):
        a, b = e.get(key, 0), s.get(key, 0)
        if a != b:
            expected[key] = (a, b, a - b)
    got = {(r.run_id, r.invoice_no): (r.engine_total, r.script_total, r.difference)
           for r in reports.profile_diff_query(spark, tables).collect()}
    assert got == expected
    diff = reports.resubmission_diff_query(spark, tables).collect()
    for r in diff:
        assert r.latest_total == e.get((r.latest_run, r.invoice_no), 0)
        assert r.previous_total == e.get((r.previous_run, r.invoice_no), 0)
        assert r.change == r.latest_total - r.previous_total


BILLING = ("run_id string, src_row bigint, workday_id string, emp_no string, emp_name string, cap_center string, "
           "client string, legal_entity string, classification string, billed_status string, ic_code string, "
           "customer_code string, invoice_no string, emp_no_ref string, cap_center_ref string, total_billable "
           "string, gl_742234 string, gl_742238 string, gl_742235 string, gl_742236 string, gl_742237 string, "
           "gl_842028 string")


def test_empty_run_reasons(spark):
    def row(run, status, amount):
        return (run, 4, "W1", None, None, None, None, None, "Billable", status, "IC", None, "INV", None, None, None,
                amount, None, None, None, None, None)

    billing = billing_as_text(spark.createDataFrame(
        [row("filtered", "Unbilled", "5"), row("tiny", "Billed", "0.004"), row("fine", "Billed", "5")], BILLING))
    run_ids = spark.createDataFrame([("filtered",), ("tiny",), ("fine",), ("missing",)], "run_id string")
    got = {r.run_id: r.reason for r in empty_runs(run_ids, billing).collect()}
    assert got == {"filtered": "all_filtered", "tiny": "no_lines", "missing": "no_rows"}


def test_reconciliation_agrees_with_the_journal(spark, tables, engine_journal):
    posted = {(r.run_id, r.account): (r.n, r.t) for r in engine_journal.where("line_type = 'detail'").groupBy(
        "run_id", "account").agg(F.count("*").alias("n"), (-F.sum("amount")).alias("t")).collect()}
    got = reports.journal_reconciliation_query(spark, tables).collect()
    for r in got:
        n, t = posted.get((r.run_id, r.account), (0, None))
        assert r.posted_lines == n
        assert (r.posted_total if r.posted_lines else None) == t
        assert r.billed_lines >= r.posted_lines + r.skipped_lines
        if r.posted_lines:
            assert abs(r.rounding_gap) <= 0.005 * r.posted_lines
    assert {(r.run_id, r.account) for r in got if r.posted_lines} == set(posted)
