"""Reference SQL (DuckDB dialect) for the journals, used by tests as an oracle.

The statements restate the rules with plain single-node SQL: a window per
invoice ranks its rows (repeated copies of a row take consecutive ranks), the
lines of each row follow in account order, and a window per run numbers the
vouchers. They read
the views ``billing_lines`` and ``gl_accounts``.
"""

from __future__ import annotations

from ledgerflow.config import (
    DETAILS_PER_VOUCHER,
    GL_ACCOUNTS,
    MISSING_TOKENS,
    NUMBER_PATTERN,
    OFFSET_ACCOUNT,
    WHITESPACE,
)


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
_TOKENS = ", ".join(_sql_text(t) for t in MISSING_TOKENS)


def clean_sql(col: str) -> str:
    """Clean text of a column: missing tokens to '', then stripped."""
    return f"trim(CASE WHEN {col} IS NULL OR {col} IN ({_TOKENS}) THEN '' ELSE {col} END, {_WS})"


def amount_sql(clean: str) -> str:
    """Parsed amount of clean text; unparsable or infinite text is 0.0."""
    return (
        f"CASE WHEN regexp_full_match({clean}, {_sql_text(NUMBER_PATTERN)}) "
        f"AND isfinite(TRY_CAST({clean} AS DOUBLE)) THEN TRY_CAST({clean} AS DOUBLE) ELSE 0.0 END"
    )


def parsed_sql(clean: str) -> str:
    return (
        f"coalesce(regexp_full_match({clean}, {_sql_text(NUMBER_PATTERN)}) "
        f"AND isfinite(TRY_CAST({clean} AS DOUBLE)), false)"
    )


HALF_UP_SQL = "-CAST(CAST(abs(amount) AS VARCHAR) AS DECIMAL(18,2))"
BINARY_SQL = "-CAST(printf('%.2f', abs(amount)) AS DECIMAL(18,2))"

_TEXT = ("workday_id", "classification", "billed_status", "ic_code", "invoice_no", "emp_no_ref", "cap_center_ref")


def clean_billing_sql(source: str = "billing_lines") -> str:
    cols = ", ".join(f"{clean_sql(c)} AS {c}" for c in _TEXT)
    amts = ", ".join(f"{amount_sql(clean_sql(a[1]))} AS {a[1]}" for a in GL_ACCOUNTS)
    return f"SELECT run_id, src_row, {cols}, {amts} FROM {source}"


ENGINE_KEEP = "workday_id <> '' AND classification = 'Billable' AND billed_status = 'Billed'"
SCRIPT_KEEP = (
    ENGINE_KEEP + " AND workday_id NOT IN ('nan', 'None') AND invoice_no NOT IN ('', 'nan', 'None')"
)


def _lines_sql(source: str) -> str:
    parts = [
        f"SELECT run_id, src_row, row_rank, invoice_no, sort_key, workday_id, ic_code, cap_center_ref, emp_no_ref, "
        f"{a[0]} AS gl_pos, {a[2]} AS account, {a[1]} AS amount FROM {source}"
        for a in GL_ACCOUNTS
    ]
    return " UNION ALL ".join(parts)


def journal_with(profile: str = "engine", source: str = "billing_lines") -> str:
    """The stages of a journal as a WITH clause.

    Stages: ``r`` kept rows with ``sort_key`` and ``row_rank``, ``ic`` invoice
    IC codes, ``d`` posted detail lines with cents, ``b`` numbered lines with
    batch and line_no, ``v`` voucher totals, ``s`` vouchers with serials.
    """
    engine = profile == "engine"
    keep = ENGINE_KEEP if engine else SCRIPT_KEEP
    ref3 = (
        "emp_no_ref" if engine
        else "CASE WHEN emp_no_ref IN ('', 'nan', 'None', 'NaN') THEN workday_id ELSE emp_no_ref END"
    )
    sort_key = "workday_id" if engine else "emp_no_ref"
    skip = "WHERE abs(amount) >= 0.01" if engine else ""
    cents = HALF_UP_SQL if engine else BINARY_SQL
    n = DETAILS_PER_VOUCHER
    return f"""
WITH c AS ({clean_billing_sql(source)}),
k0 AS (SELECT * FROM c WHERE {keep}),
k AS (SELECT * REPLACE ({ref3} AS emp_no_ref) FROM k0),
r0 AS (SELECT *, {sort_key} AS sort_key FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, invoice_no ORDER BY sort_key, src_row) AS row_rank FROM r0),
ic AS (SELECT run_id, invoice_no, first(ic_code ORDER BY sort_key, src_row) AS invoice_ic_code
       FROM r GROUP BY run_id, invoice_no),
l AS ({_lines_sql('r')}),
d AS (SELECT *, {cents} AS cents FROM l {skip}),
n AS (SELECT *, row_number() OVER (PARTITION BY run_id, invoice_no ORDER BY row_rank, gl_pos) AS line_seq
      FROM d),
b AS (SELECT *, CAST((line_seq - 1) // {n} AS INTEGER) AS batch,
             CAST((line_seq - 1) % {n} + 1 AS INTEGER) AS line_no FROM n),
v AS (SELECT run_id, invoice_no, batch, CAST(-sum(cents) AS DECIMAL(18,2)) AS total, count(*) AS detail_count
      FROM b GROUP BY run_id, invoice_no, batch),
s AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY invoice_no, batch) AS serial FROM v)
"""


def journal_sql(profile: str = "engine", source: str = "billing_lines") -> str:
    """The whole journal of every run under one rule set."""
    ref1 = "ic.invoice_ic_code" if profile == "engine" else "b.ic_code"
    return journal_with(profile, source) + f"""
SELECT b.run_id, CAST(s.serial AS BIGINT) AS serial, b.line_no, 'detail' AS line_type, b.invoice_no,
       '50' AS posting_key, CAST(b.account AS INTEGER) AS account, b.cents AS amount,
       {ref1} AS ref_key_1, b.cap_center_ref AS ref_key_2, b.emp_no_ref AS ref_key_3,
       CAST(b.src_row AS BIGINT) AS src_row, CAST(b.gl_pos AS INTEGER) AS gl_pos
FROM b JOIN s USING (run_id, invoice_no, batch) JOIN ic USING (run_id, invoice_no)
UNION ALL
SELECT s.run_id, CAST(s.serial AS BIGINT), 0, 'offset', s.invoice_no, '40', {OFFSET_ACCOUNT}, s.total,
       ic.invoice_ic_code, NULL, NULL, NULL, NULL
FROM s JOIN ic USING (run_id, invoice_no)
"""


ENGINE_JOURNAL_SQL = journal_sql("engine")
SCRIPT_JOURNAL_SQL = journal_sql("script")

_ENGINE = journal_with("engine")

BATCH_SPLIT_SQL = _ENGINE + """
SELECT run_id, invoice_no, CAST(line_seq AS BIGINT) AS line_seq, batch, line_no, CAST(src_row AS BIGINT) AS src_row,
       CAST(gl_pos AS INTEGER) AS gl_pos FROM b
"""
VOUCHER_TOTALS_SQL = _ENGINE + "SELECT run_id, invoice_no, batch, detail_count, total FROM v"
VOUCHER_SERIALS_SQL = _ENGINE + "SELECT run_id, CAST(serial AS BIGINT) AS serial, invoice_no, batch FROM s"
ATTACH_SERIAL_SQL = _ENGINE + """
SELECT b.run_id, CAST(s.serial AS BIGINT) AS serial, b.line_no, CAST(b.src_row AS BIGINT) AS src_row,
       CAST(b.gl_pos AS INTEGER) AS gl_pos, CAST(b.account AS INTEGER) AS account, b.cents AS amount
FROM b JOIN s USING (run_id, invoice_no, batch)
"""
OFFSET_LINES_SQL = _ENGINE + f"""
SELECT s.run_id, CAST(s.serial AS BIGINT) AS serial, 0 AS line_no, s.invoice_no, '40' AS posting_key,
       {OFFSET_ACCOUNT} AS account, s.total AS amount, ic.invoice_ic_code AS ref_key_1,
       CAST(NULL AS VARCHAR) AS ref_key_2, CAST(NULL AS VARCHAR) AS ref_key_3
FROM s JOIN ic USING (run_id, invoice_no)
"""
DETAIL_LINES_SQL = _ENGINE + """
SELECT d.run_id, CAST(d.src_row AS BIGINT) AS src_row, CAST(d.gl_pos AS INTEGER) AS gl_pos, d.invoice_no,
       CAST(d.account AS INTEGER) AS account, d.cents AS amount, '50' AS posting_key,
       ic.invoice_ic_code AS ref_key_1, d.cap_center_ref AS ref_key_2, d.emp_no_ref AS ref_key_3
FROM d JOIN ic USING (run_id, invoice_no)
"""
INVOICE_GROUPS_SQL = _ENGINE + """
, g AS (SELECT run_id, invoice_no, count(*) AS n_rows FROM r GROUP BY run_id, invoice_no),
  dl AS (SELECT run_id, invoice_no, count(*) AS n_lines FROM d GROUP BY run_id, invoice_no)
SELECT g.run_id, g.invoice_no, row_number() OVER (PARTITION BY g.run_id ORDER BY g.invoice_no) AS invoice_rank,
       g.n_rows, coalesce(dl.n_lines, 0) AS n_lines
FROM g LEFT JOIN dl USING (run_id, invoice_no)
"""
VOUCHER_SIZE_PROFILE_SQL = _ENGINE + f"""
SELECT run_id, count(*) AS vouchers, count(*) FILTER (WHERE detail_count = {DETAILS_PER_VOUCHER}) AS full_vouchers,
       min(detail_count) AS min_lines, max(detail_count) AS max_lines, sum(detail_count) AS detail_lines
FROM v GROUP BY run_id
"""
TOP_INVOICES_SQL = _ENGINE + """
, t AS (SELECT count(*) AS total FROM d)
SELECT run_id, invoice_no, count(*) / any_value(t.total) AS share
FROM d, t GROUP BY run_id, invoice_no HAVING count(*) / any_value(t.total) >= 0.01
"""
IC_CODE_CONFLICTS_SQL = _ENGINE + """
SELECT r.run_id, r.invoice_no, list(DISTINCT r.ic_code ORDER BY r.ic_code) AS codes,
       any_value(ic.invoice_ic_code) AS chosen, count(*) AS n_rows
FROM r JOIN ic USING (run_id, invoice_no) GROUP BY r.run_id, r.invoice_no HAVING count(DISTINCT r.ic_code) >= 2
"""

_PROFILE_TOTALS = """
SELECT run_id, invoice_no, sum(amount) AS total FROM ({journal}) WHERE line_type = 'offset'
GROUP BY run_id, invoice_no
"""
PROFILE_DIFF_SQL = f"""
WITH e AS ({_PROFILE_TOTALS.format(journal=journal_sql("engine"))}),
sc AS ({_PROFILE_TOTALS.format(journal=journal_sql("script"))}),
j AS (SELECT run_id, invoice_no, coalesce(e.total, 0) AS engine_total, coalesce(sc.total, 0) AS script_total
      FROM e FULL OUTER JOIN sc USING (run_id, invoice_no))
SELECT run_id, invoice_no, CAST(engine_total AS DECIMAL(18,2)) AS engine_total,
       CAST(script_total AS DECIMAL(18,2)) AS script_total,
       CAST(engine_total - script_total AS DECIMAL(18,2)) AS difference
FROM j WHERE engine_total <> script_total
"""

CHOSEN_RUNS_SQL = """
SELECT run_id, entity, period, coalesce(profile, 'engine') AS profile FROM (
  SELECT *, row_number() OVER (PARTITION BY entity, period ORDER BY version DESC, received_at DESC, run_id DESC) AS k
  FROM billing_runs WHERE source_kind = 'table') WHERE k = 1
"""


def _close_part(profile: str) -> str:
    source = (f"(SELECT * FROM billing_lines WHERE run_id IN (SELECT run_id FROM ({CHOSEN_RUNS_SQL}) "
              f"WHERE profile = '{profile}'))")
    return journal_sql(profile, source)


MONTHLY_CLOSE_SQL = f"""
SELECT c.entity, c.period, c.profile, j.*
FROM (SELECT * FROM ({_close_part("engine")}) UNION ALL SELECT * FROM ({_close_part("script")})) j
JOIN ({CHOSEN_RUNS_SQL}) c USING (run_id)
"""
GL_ACCOUNT_TOTALS_SQL = f"""
SELECT period, entity, account, CAST(sum(amount) AS DECIMAL(18,2)) AS amount_total, count(*) AS detail_lines
FROM ({MONTHLY_CLOSE_SQL}) WHERE line_type = 'detail' GROUP BY period, entity, account
"""
COST_BY_CAPABILITY_CENTER_SQL = f"""
SELECT period, ref_key_2, account, CAST(sum(amount) AS DECIMAL(18,2)) AS amount_total, count(*) AS detail_lines
FROM ({MONTHLY_CLOSE_SQL}) WHERE line_type = 'detail' GROUP BY period, ref_key_2, account
"""


def _close_details(profile: str) -> str:
    source = (f"(SELECT * FROM billing_lines WHERE run_id IN (SELECT run_id FROM ({CHOSEN_RUNS_SQL}) "
              f"WHERE profile = '{profile}'))")
    return journal_with(profile, source) + "SELECT run_id, workday_id, account, cents FROM d"


EMPLOYEE_PERIOD_COSTS_SQL = f"""
SELECT c.period, d.workday_id, CAST(d.account AS INTEGER) AS account,
       CAST(sum(d.cents) AS DECIMAL(18,2)) AS amount_total, count(*) AS detail_lines
FROM (SELECT * FROM ({_close_details("engine")}) UNION ALL SELECT * FROM ({_close_details("script")})) d
JOIN ({CHOSEN_RUNS_SQL}) c USING (run_id)
GROUP BY c.period, d.workday_id, d.account
"""

_ALL_RUNS_SQL = """
SELECT run_id, entity, period, coalesce(profile, 'engine') AS profile FROM billing_runs WHERE source_kind = 'table'
"""


def _runs_part(profile: str) -> str:
    source = (f"(SELECT * FROM billing_lines WHERE run_id IN (SELECT run_id FROM ({_ALL_RUNS_SQL}) "
              f"WHERE profile = '{profile}'))")
    return journal_sql(profile, source)


ALL_RUNS_JOURNAL_SQL = f"""
SELECT c.entity, c.period, c.profile, j.*
FROM (SELECT * FROM ({_runs_part("engine")}) UNION ALL SELECT * FROM ({_runs_part("script")})) j
JOIN ({_ALL_RUNS_SQL}) c USING (run_id)
"""

RESUBMISSION_DIFF_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity, period ORDER BY version DESC, received_at DESC, run_id DESC) AS k
  FROM billing_runs WHERE source_kind = 'table'),
pairs AS (SELECT entity, period, max(CASE WHEN k = 1 THEN run_id END) AS latest_run,
                 max(CASE WHEN k = 2 THEN run_id END) AS previous_run
          FROM ranked WHERE k <= 2 GROUP BY entity, period HAVING count(*) = 2),
t AS (SELECT run_id, invoice_no, sum(amount) AS total FROM ({ENGINE_JOURNAL_SQL}) WHERE line_type = 'offset'
      GROUP BY run_id, invoice_no),
lt AS (SELECT p.entity, p.period, t.invoice_no, t.total FROM pairs p JOIN t ON t.run_id = p.latest_run),
pt AS (SELECT p.entity, p.period, t.invoice_no, t.total FROM pairs p JOIN t ON t.run_id = p.previous_run),
j AS (SELECT entity, period, invoice_no, coalesce(lt.total, 0) AS latest_total, coalesce(pt.total, 0) AS previous_total
      FROM lt FULL OUTER JOIN pt USING (entity, period, invoice_no))
SELECT j.entity, j.period, j.invoice_no, p.latest_run, p.previous_run,
       CAST(j.latest_total AS DECIMAL(18,2)) AS latest_total, CAST(j.previous_total AS DECIMAL(18,2)) AS previous_total,
       CAST(j.latest_total - j.previous_total AS DECIMAL(18,2)) AS change
FROM j JOIN pairs p USING (entity, period)
"""

JOURNAL_ORDER_SQL = f"""
WITH j AS ({ENGINE_JOURNAL_SQL}),
rows AS (SELECT run_id, line_type, serial, line_no, serial AS o1, line_no AS o2 FROM j
         UNION ALL
         SELECT run_id, 'spacer', CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), serial, 1000000 FROM j
         WHERE line_type = 'offset')
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY o1, o2) AS journal_pos, line_type, serial, line_no
FROM rows
"""

RECONCILIATION_SQL = journal_with("engine") + """,
sized AS (SELECT *, abs(amount) >= 0.01 AS posted, abs(amount) >= 1e16 AS oversized FROM l),
exact AS (SELECT *, CASE WHEN posted AND NOT oversized THEN CAST(CAST(abs(amount) AS VARCHAR) AS DECIMAL(24,6)) END AS billed,
                 CASE WHEN posted AND NOT oversized THEN -(""" + HALF_UP_SQL + """) END AS cents FROM sized)
SELECT run_id, CAST(account AS INTEGER) AS account, count(*) AS billed_lines,
       count(*) FILTER (WHERE posted) AS posted_lines,
       count(*) FILTER (WHERE NOT posted AND amount <> 0) AS skipped_lines,
       count(*) FILTER (WHERE oversized) AS oversized_lines,
       CAST(sum(billed) AS DECIMAL(24,6)) AS billed_amount, CAST(sum(cents) AS DECIMAL(18,2)) AS posted_total,
       CAST(CAST(sum(cents) AS DECIMAL(18,2)) - sum(billed) AS DECIMAL(24,6)) AS rounding_gap
FROM exact GROUP BY run_id, account
"""

_SETTINGS = """
SELECT run_id, coalesce(month_end_date, '28022026') AS month_end_date, coalesce(doc_type, 'SA') AS doc_type,
       coalesce(company_code, 6000) AS company_code, coalesce(currency, 'INR') AS currency,
       coalesce(cost_center, '682490C510') AS cost_center, coalesce(profit_center, '682490C5') AS profit_center,
       'Revenue Reclass ' || coalesce(month_label, 'Feb''26') AS header_text
FROM billing_runs
"""

UPLOAD_COLUMNS_SQL = f"""
WITH j AS ({ENGINE_JOURNAL_SQL}), o AS ({JOURNAL_ORDER_SQL})
SELECT o.run_id, o.journal_pos,
       j.serial AS "Reference", CASE WHEN j.run_id IS NOT NULL THEN st.month_end_date END AS "Document Date",
       CASE WHEN j.run_id IS NOT NULL THEN st.doc_type END AS "Document Type",
       CASE WHEN j.run_id IS NOT NULL THEN st.company_code END AS "Company Code",
       CASE WHEN j.run_id IS NOT NULL THEN st.month_end_date END AS "Posting Date",
       j.invoice_no AS "Reference.1", CASE WHEN j.run_id IS NOT NULL THEN st.header_text END AS "Document Header Text",
       CASE WHEN j.run_id IS NOT NULL THEN st.currency END AS "Currency", CAST(NULL AS VARCHAR) AS "Exchange rate",
       j.amount AS "Amount", j.posting_key AS "Posting Key", j.account AS "Account",
       CAST(NULL AS VARCHAR) AS "Special G/L ind.", CASE WHEN j.run_id IS NOT NULL THEN st.cost_center END
       AS "Cost Center", CAST(NULL AS VARCHAR) AS "Internal Order",
       CASE WHEN j.run_id IS NOT NULL THEN st.profit_center END AS "Profit Center",
       CAST(NULL AS VARCHAR) AS "Business Area", j.invoice_no AS "Assignment Number (20)",
       CASE WHEN j.run_id IS NOT NULL THEN st.header_text END AS "Item Text (50)", j.ref_key_1 AS "Ref Key 1",
       j.ref_key_2 AS "Ref Key 2", j.ref_key_3 AS "Ref Key 3 (20)",
       """ + ", ".join(f'CAST(NULL AS VARCHAR) AS "{c}"' for c in (
    "Material", "Trading Partner", "Tax Code", "Withholding tax code",
    "Withholding tax base amount in document currency", "Customer", "Contracts", "Revenue Period",
    "Core Consultant", "Revenue Month", "Reversal Date", "LEDGER", "WT CODE1", "WT Amount")) + f""",
       CASE WHEN j.run_id IS NOT NULL THEN st.month_end_date END AS "Inovice Receipt Date"
FROM o LEFT JOIN j ON o.run_id = j.run_id AND o.serial = j.serial AND o.line_no = j.line_no
JOIN ({_SETTINGS}) st ON st.run_id = o.run_id
"""

# File parts: greedy packing of whole vouchers (lines + spacer) into parts of
# at most 1,048,572 journal rows, walked voucher by voucher per run.
SHEET_LAYOUT_SQL = f"""
WITH RECURSIVE
o AS ({JOURNAL_ORDER_SQL}),
v AS (SELECT run_id, serial, count(*) + 1 AS size,
             row_number() OVER (PARTITION BY run_id ORDER BY serial) AS k
      FROM ({ENGINE_JOURNAL_SQL}) GROUP BY run_id, serial),
walk(run_id, k, serial, size, part, used, part_start, rows_before) AS (
  SELECT run_id, k, serial, size, 1, size, 0, 0 FROM v WHERE k = 1
  UNION ALL
  SELECT v.run_id, v.k, v.serial, v.size,
         CASE WHEN w.used + v.size > 1048572 THEN w.part + 1 ELSE w.part END,
         CASE WHEN w.used + v.size > 1048572 THEN v.size ELSE w.used + v.size END,
         CASE WHEN w.used + v.size > 1048572 THEN w.rows_before + w.size ELSE w.part_start END,
         w.rows_before + w.size
  FROM walk w JOIN v ON v.run_id = w.run_id AND v.k = w.k + 1),
parts AS (SELECT run_id, part, min(part_start) AS part_start, max(rows_before + size) AS part_end
          FROM walk GROUP BY run_id, part),
body AS (
  SELECT o.run_id, CAST(w.part AS INTEGER) AS file_part, 3 + o.journal_pos - w.part_start AS sheet_row,
         o.line_type AS row_kind, o.serial, o.line_no, CAST(NULL AS VARCHAR) AS formula
  FROM o JOIN walk w ON w.run_id = o.run_id
   AND o.journal_pos > w.rows_before AND o.journal_pos <= w.rows_before + w.size),
frame AS (
  SELECT run_id, CAST(part AS INTEGER) AS file_part, r.sheet_row, r.row_kind, CAST(NULL AS BIGINT) AS serial,
         CAST(NULL AS INTEGER) AS line_no,
         CASE WHEN r.row_kind = 'formula'
              THEN '=ROUND(SUM(J4:J' || CAST(3 + part_end - part_start - 1 AS VARCHAR) || '),2)' END AS formula
  FROM parts, (SELECT 1 AS sheet_row, 'label' AS row_kind UNION ALL SELECT 2, 'blank' UNION ALL SELECT 3, 'names'
               UNION ALL SELECT -1, 'formula') r0,
       LATERAL (SELECT CASE WHEN r0.sheet_row = -1 THEN 3 + part_end - part_start + 1 ELSE r0.sheet_row END
                       AS sheet_row, r0.row_kind) r)
SELECT run_id, file_part, CAST(sheet_row AS BIGINT) AS sheet_row, row_kind, CAST(serial AS BIGINT) AS serial,
       CAST(line_no AS INTEGER) AS line_no, formula FROM body
UNION ALL
SELECT run_id, file_part, CAST(sheet_row AS BIGINT), row_kind, serial, line_no, formula FROM frame
"""

EXPORT_MANIFEST_SQL = f"""
WITH lay AS ({SHEET_LAYOUT_SQL}),
j AS ({ENGINE_JOURNAL_SQL}),
amounts AS (SELECT l.run_id, l.file_part, j.amount FROM lay l JOIN j
            ON l.run_id = j.run_id AND l.serial = j.serial AND l.line_no = j.line_no),
names AS (SELECT run_id, 'SAP_JV_Upload_' || replace(replace(coalesce(month_label, 'Feb''26'), '''', ''), ' ', '_')
                 AS stem FROM billing_runs)
SELECT l.run_id, l.file_part, n.stem || '_' || l.run_id || '_part' || CAST(l.file_part AS VARCHAR) || '.xlsx'
       AS file_name, count(*) AS sheet_rows, count(*) FILTER (WHERE l.row_kind = 'offset') AS vouchers,
       CAST(coalesce((SELECT sum(a.amount) FROM amounts a WHERE a.run_id = l.run_id AND a.file_part = l.file_part), 0)
            AS DECIMAL(18,2)) AS control_total
FROM lay l JOIN names n USING (run_id) GROUP BY l.run_id, l.file_part, n.stem
"""
