"""Journals: the DuckDB statement of the rules, hand-worked cases and laws."""

import os

import pytest
from helpers import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from ledgerflow.config import BILLING_VALUE_COLUMNS, ENGINE, SCRIPT
from ledgerflow.operators.vouchers import build_journal
from ledgerflow.plans.journal_sql import ENGINE_JOURNAL_SQL, SCRIPT_JOURNAL_SQL
from ledgerflow.sources.tables import billing_as_text, read_billing_lines

BILLING_SCHEMA = "run_id string, src_row bigint, " + ", ".join(f"{c} string" for c in BILLING_VALUE_COLUMNS)


def billing_rows(spark, rows):
    """Billing rows from dicts; unset fields are null."""
    data = [tuple([r.get("run_id", "R1"), r["src_row"]] + [r.get(c) for c in BILLING_VALUE_COLUMNS]) for r in rows]
    return billing_as_text(spark.createDataFrame(data, BILLING_SCHEMA))


@pytest.mark.parametrize("rules,sql", [(ENGINE, ENGINE_JOURNAL_SQL), (SCRIPT, SCRIPT_JOURNAL_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_journal_matches_sql(spark, data_root, rules, sql, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.exists(tables):
        pytest.skip(f"no {folder} tables")
    got = rows_of(build_journal(read_billing_lines(spark, tables), rules))
    assert got == sql_rows(duck(tables), sql)


# Invented billing rows covering padding, blanks, ties and sub-cent amounts.
G1 = [
    dict(src_row=4, workday_id="W2", classification="Billable", billed_status="Billed", ic_code="IC_B",
         invoice_no="INV-2", emp_no_ref="E1", gl_742234="100", gl_742238="2.675"),
    dict(src_row=5, workday_id="W1", classification=" Billable ", billed_status="Billed", ic_code="IC_A",
         invoice_no="INV-2", emp_no_ref="", gl_742234="-50", gl_742238="0.125", gl_742235="0.009",
         gl_742236="tbd"),
    dict(src_row=6, workday_id="W3", classification="Billable", billed_status="Billed", ic_code="IC_C",
         invoice_no="INV-10", emp_no_ref="E3", gl_742234="1.005"),
    dict(src_row=7, workday_id="W4", classification="Non Billable", billed_status="Billed", ic_code="IC_A",
         invoice_no="INV-2", emp_no_ref="E4", gl_742234="9"),
    dict(src_row=8, workday_id="W5", classification="Billable", billed_status="Unbilled", ic_code="IC_A",
         invoice_no="INV-2", emp_no_ref="E5", gl_742234="9"),
    dict(src_row=9, workday_id="", classification="Billable", billed_status="Billed", ic_code="IC_A",
         invoice_no="INV-2", emp_no_ref="E9", gl_742234="9"),
    dict(src_row=10, workday_id="W6", classification="Billable", billed_status="Billed", ic_code="IC_D",
         invoice_no="", emp_no_ref="E6", gl_742234="7"),
    dict(src_row=11, workday_id="W7", classification="Billable", billed_status="Billed", ic_code="IC_E",
         invoice_no="INV-15", emp_no_ref="E7", gl_742234="0"),
    dict(src_row=12, workday_id="W8", classification="billable", billed_status="Billed", ic_code="IC_A",
         invoice_no="INV-2", emp_no_ref="E8", gl_742234="9"),
]


def voucher_table(journal):
    offsets = journal.where("line_type = 'offset'").select("serial", "invoice_no", "ref_key_1", "amount")
    details = journal.where("line_type = 'detail'").groupBy("serial").agg(F.count(F.lit(1)).alias("n"))
    rows = offsets.join(details, "serial").orderBy("serial").collect()
    return [(r.serial, r.invoice_no, r.ref_key_1, str(r.amount), r.n) for r in rows]


def test_hand_worked_profiles(spark):
    billing = billing_rows(spark, G1)
    engine = build_journal(billing, ENGINE)
    assert voucher_table(engine) == [
        (1, "", "IC_D", "7.00", 1), (2, "INV-10", "IC_C", "1.01", 1), (3, "INV-2", "IC_A", "152.81", 4)]
    inv2 = engine.where("serial = 3 and line_type = 'detail'").orderBy("line_no").collect()
    assert [str(r.amount) for r in inv2] == ["-50.00", "-0.13", "-100.00", "-2.68"]
    assert {r.ref_key_1 for r in inv2} == {"IC_A"}
    script = build_journal(billing, SCRIPT)
    assert voucher_table(script) == [
        (1, "INV-10", "IC_C", "1.00", 6), (2, "INV-15", "IC_E", "0.00", 6), (3, "INV-2", "IC_B", "152.80", 12)]
    inv2s = script.where("serial = 3 and line_type = 'detail'").orderBy("line_no").collect()
    assert [str(r.amount) for r in inv2s if str(r.amount) != "0.00"] == ["-100.00", "-2.67", "-50.00", "-0.12",
                                                                        "-0.01"]
    assert [r.ref_key_1 for r in inv2s] == ["IC_B"] * 6 + ["IC_A"] * 6
    assert {r.ref_key_3 for r in inv2s if r.src_row == 5} == {"W1"}


@pytest.mark.parametrize("lines,expected", [
    (0, []), (998, [998]), (999, [998, 1]), (1002, [998, 4]), (1996, [998, 998]), (1997, [998, 998, 1]),
])
def test_batch_edges(spark, lines, expected):
    rows = []
    for i in range(lines // 6):
        rows.append(dict(src_row=4 + i, workday_id=f"W{i:05d}", classification="Billable", billed_status="Billed",
                         ic_code="IC", invoice_no="INV-1", **{c: "1" for c in BILLING_VALUE_COLUMNS[-6:]}))
    extra = lines % 6
    if extra:
        amounts = {c: ("1" if k < extra else "0") for k, c in enumerate(BILLING_VALUE_COLUMNS[-6:])}
        rows.append(dict(src_row=100000, workday_id="W99999", classification="Billable", billed_status="Billed",
                         ic_code="IC", invoice_no="INV-1", **amounts))
    if not rows:
        rows.append(dict(src_row=4, workday_id="W1", classification="Billable", billed_status="Billed",
                         ic_code="IC", invoice_no="INV-1", gl_742234="0.004"))
    journal = build_journal(billing_rows(spark, rows), ENGINE)
    got = journal.where("line_type = 'detail'").groupBy("serial").count().orderBy("serial").collect()
    assert [r["count"] for r in got] == expected
    if lines == 1002:
        split = journal.where("src_row = 4 + 166").groupBy("serial").count().orderBy("serial").collect()
        assert [r["count"] for r in split] == [2, 4]


def test_journal_laws(spark, tables):
    billing = read_billing_lines(spark, tables)
    journal = build_journal(billing, ENGINE)
    per_voucher = journal.groupBy("run_id", "serial").agg(
        F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("line_type") == "offset").alias("o"),
        F.countDistinct("invoice_no").alias("i"))
    bad = per_voucher.where("s != 0 or n < 2 or n > 999 or o != 1 or i != 1").count()
    assert bad == 0
    gaps = per_voucher.groupBy("run_id").agg(F.max("serial").alias("m"), F.count(F.lit(1)).alias("c"))
    assert gaps.where("m != c").count() == 0
    assert journal.groupBy("run_id", "serial", "line_no").count().where("count > 1").count() == 0
    shuffled = build_journal(billing.repartition(5, "src_row").orderBy(F.rand(3)), ENGINE)
    assert rows_of(shuffled) == rows_of(journal)


def test_monthly_close_follows_each_runs_profile(spark, tables):
    from ledgerflow.plans.journals import journal_monthly_close_query, monthly_close_runs

    chosen = {r.run_id: r for r in monthly_close_runs(spark, tables).collect()}
    got = rows_of(journal_monthly_close_query(spark, tables).drop("entity", "period", "profile"))
    expected = []
    for name, rules in (("engine", ENGINE), ("script", SCRIPT)):
        ids = [k for k, r in chosen.items() if r.profile == name]
        journal = build_journal(read_billing_lines(spark, tables), rules).where(F.col("run_id").isin(ids))
        expected += rows_of(journal)
    assert got == sorted(expected, key=repr)
    assert {r.profile for r in chosen.values()} == {"engine", "script"}


def test_hot_invoice_spread_over_blocks_matches_sql(spark):
    import random

    import duckdb

    rng = random.Random(5)
    rows = []
    for i in range(3000):
        hot = rng.random() < 0.9
        amounts = {c: (f"{rng.uniform(-500, 5000):.3f}" if rng.random() < 0.8 else rng.choice(["0", "tbd", ""]))
                   for c in BILLING_VALUE_COLUMNS[-6:]}
        rows.append(dict(run_id="R1", src_row=4 + i, workday_id=f"W{rng.randint(0, 400)}",
                         classification="Billable", billed_status="Billed", ic_code=f"IC{rng.randint(0, 3)}",
                         invoice_no="INV-HOT" if hot else f"INV-{rng.randint(0, 30)}",
                         emp_no_ref=f"E{rng.randint(0, 50)}", cap_center_ref="R-1", **amounts))
    rows += rows[:40]  # exact repeats of the first rows
    billing = billing_rows(spark, rows)
    got = rows_of(build_journal(billing, ENGINE, partitions=6))
    con = duckdb.connect()
    pdf = billing.toPandas()
    con.register("billing_lines", pdf)
    assert got == sql_rows(con, ENGINE_JOURNAL_SQL)
    hot = [r for r in got if r[4] == "INV-HOT" and r[3] == "offset"]
    assert len(hot) > 5
